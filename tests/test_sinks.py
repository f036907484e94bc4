"""Data files read back unchanged; single-file summary and manifest."""

import json
import os

import pyarrow.ipc as ipc
import pytest

from tradeflows.schema import ENRICHED_SCHEMA, SUMMARY_HEADER
from tradeflows.sinks import files as W

# Labels made up for the test, with commas, quotes, line breaks, padding and non-ASCII text.
ODD_ROWS = [
    (2020, 4, 8, "010121", 10.5, 1.0, 4, "Korea, Rep.", "KR", "KOR", 8, ' Name "quoted" ', "NA", None,
     "010121", "line one\nline two"),
    (2021, 999, 888, None, 0.0, None, None, None, None, None, None, None, None, None, None, None),
    (2022, 1, 2, "", 1e-12, 123456789.123, 1, "Côte d’Ivoire", "", "CIV", 2, "naïve; semi", "x", "y",
     "", "ünïcode ✓"),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, ENRICHED_SCHEMA).repartition(2)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "feather"])
def test_round_trip(spark, odd, scratch, fmt):
    path = os.path.join(scratch, f"flows.{fmt}")
    W.write_data(odd, path, fmt)
    back = W.read_data(spark, path, fmt, ENRICHED_SCHEMA)
    assert back.schema == ENRICHED_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(odd.collect(), key=str)
    # Replaced, never appended.
    W.write_data(odd.limit(1), path, fmt)
    assert W.read_data(spark, path, fmt, ENRICHED_SCHEMA).count() == 1


def test_long_csv_output_is_dealt_over_files(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    W.write_csv(spark.range(0, 1_200_000, 1, 1), path)
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 3
    assert W.read_csv(spark, path, spark.range(1).schema).distinct().count() == 1_200_000


def test_feather_files_are_plain_arrow_ipc(spark, odd, scratch):
    path = os.path.join(scratch, "flows.feather")
    W.write_feather(odd, path)
    listed = json.load(open(os.path.join(path, "_manifest.json")))["files"]
    total = 0
    for name in listed:
        with open(os.path.join(path, name), "rb") as f:
            total += ipc.open_file(f).read_all().num_rows
    assert total == 3
    assert not os.listdir(os.path.join(path, "_staging"))


def test_feather_empty_input_keeps_schema(spark, scratch):
    path = os.path.join(scratch, "empty.feather")
    W.write_feather(spark.createDataFrame([], ENRICHED_SCHEMA), path)
    back = W.read_feather(spark, path)
    assert back.count() == 0 and back.columns == ENRICHED_SCHEMA.fieldNames()


def test_summary_file(spark, scratch):
    report = spark.createDataFrame(
        [(1, "Korea, Rep.", 40.0, "851712", 'Say "hi"', 75.5, 2020, 66.0, "Total Trade Value", 113.0),
         (2, None, None, None, None, None, 2021, 47.0, "Unique Countries", 9.0),
         (3, "", 1.5, "000001", "two\nlines", 0.1, None, None, None, None)],
        "position long, country string, exporter_total double, product_code string, product_description string, "
        "product_total double, year long, year_total double, metric string, value double")
    path = os.path.join(scratch, "out_summary.csv")
    W.write_summary(report, path)
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(SUMMARY_HEADER)
    assert lines[1] == '"Korea, Rep.",40.0,851712,"Say ""hi""",75.5,2020,66.0,Total Trade Value,113.0'
    assert lines[2] == ",,,,,2021,47.0,Unique Countries,9.0"
    assert lines[3] == '"",1.5,000001,"two'
    back = W.read_summary(spark, path).collect()
    assert [r["line_no"] for r in back] == [1, 2, 3]
    assert back[0]["product_description"] == 'Say "hi"' and back[1]["country"] is None
    assert back[2]["country"] == "" and back[2]["product_description"] == "two\nlines"
    assert back[2]["product_code"] == "000001" and back[2]["year"] is None
    assert [f for f in os.listdir(scratch) if f.endswith(".tmp")] == []


def test_json_record_keeps_nulls(spark, scratch):
    path = os.path.join(scratch, "m.json")
    W.write_json_record(spark, path, {"a": None, "b": 1})
    W.write_json_record(spark, path, {"a": None, "b": 2})
    assert json.load(open(path)) == {"a": None, "b": 2}


def test_reads_arrow_files_written_elsewhere(spark, scratch):
    import pyarrow as pa
    import pyarrow.feather as feather
    folder = os.path.join(scratch, "plain")
    os.makedirs(folder)
    for n in range(2):
        feather.write_feather(pa.table({"code": [f"00000{n}"], "value": [float(n)]}), os.path.join(folder, f"p{n}.feather"))
    back = W.read_feather(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == [("000000", 0.0), ("000001", 1.0)]
    one = W.read_feather(spark, os.path.join(folder, "p1.feather"))
    assert [tuple(r) for r in one.collect()] == [("000001", 1.0)]
