"""The command line runs the batch job on a folder of CSV files."""

import json
import os

from tradeflows.__main__ import main
from fixtures import write_release


def test_command_line_run(spark, scratch, capsys):
    folder = write_release()
    out = os.path.join(scratch, "out", "flows.csv")
    main([folder, out, "--format", "csv", "--fraction", "0.5", "--seed", "4"])
    manifest = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert manifest["file_format"] == "csv" and manifest["use_sample"] is True
    assert manifest["sample_fraction"] == 0.5 and manifest["seed"] == 4
    assert manifest["total_files_processed"] == 3 and manifest["files_rejected"] == 1
    written = sorted(f for f in os.listdir(os.path.join(scratch, "out")) if not f.startswith("."))
    assert written == ["flows.csv", "flows_metadata.json", "flows_rejected.parquet", "flows_summary.csv"]
