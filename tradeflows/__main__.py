"""Command line: run the batch job on a folder of CSV files.

    python -m tradeflows INPUT_DIR OUTPUT_FILE [--format parquet|feather|csv]
                         [--no-sample] [--fraction 0.01] [--seed 0]

Submit it with ``spark-submit`` to run on a cluster; the session's
``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tradeflows.plans.batch import run_trade_job
from tradeflows.plans.options import RunOptions, check_options
from tradeflows.plans.release import Release
from tradeflows.schema import DEFAULT_FRACTION


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="tradeflows", description="Clean, label, sample and summarise trade flows.")
    ap.add_argument("input_dir")
    ap.add_argument("output_file")
    ap.add_argument("--format", dest="file_format", default="parquet")
    ap.add_argument("--no-sample", dest="use_sample", action="store_false")
    ap.add_argument("--fraction", dest="sample_frac", type=float, default=DEFAULT_FRACTION)
    ap.add_argument("--seed", type=int, default=0)
    a = ap.parse_args(argv)
    opts = RunOptions(a.input_dir, a.output_file, a.file_format, a.use_sample, a.sample_frac, a.seed)
    check_options(opts)
    spark = SparkSession.builder.appName("tradeflows").getOrCreate()
    result = run_trade_job(Release.from_folder(spark, opts.input_dir), opts)
    print(json.dumps(result.manifest))


if __name__ == "__main__":
    main()
