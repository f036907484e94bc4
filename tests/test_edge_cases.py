"""Cases at the edges of reading, writing and sampling; all rows are made up for the tests."""

import os
import time
from collections import Counter

import pyarrow.dataset as arrow_data
import pytest
from pyspark.sql import functions as F

from tradeflows.functions.text import parse_integer, parse_number
from tradeflows.operators.enrich import enrich_flows
from tradeflows.operators.sampling import sample_enriched
from tradeflows.paths import split_scheme
from tradeflows.runtime import small_side
from tradeflows.sinks.files import publish_folder, read_feather, write_feather, write_parquet
from tradeflows.sources.lookups import read_table
from tradeflows.streaming import FlowIngest


def test_numbers_with_a_line_break_are_not_numbers(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "x string")
    rows = texts.select(parse_integer("x"), parse_number("x")).collect()
    assert [tuple(row) for row in rows] == [(12, 12.0), (None, None), (None, None)]


def test_csv_table_with_a_quoted_line_break(spark, scratch):
    with open(f"{scratch}/notes.csv", "w") as file:
        file.write('a,b\n1,"two\nlines"\n2,x\n')
    assert read_table(spark, f"{scratch}/notes.csv").count() == 2


def test_feather_output_is_replaced_whole(spark, scratch):
    path = f"{scratch}/flöws and more.feather"
    for _ in range(2):
        write_feather(spark.range(100), path)
    assert read_feather(spark, path).count() == 100
    assert arrow_data.dataset(path, format="arrow").count_rows() == 100


def test_failed_write_leaves_earlier_output(spark, scratch):
    path = f"{scratch}/flows.parquet"
    write_parquet(spark.range(7), path)
    with pytest.raises(Exception, match="stop"):
        write_parquet(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 7
    publish_folder(spark, path, lambda fresh: spark.range(3).write.parquet(fresh))
    assert spark.read.parquet(path).count() == 3


def test_paths_of_every_store():
    assert split_scheme("/a b/é") == ("file", "", "/a b/é")
    assert split_scheme("file:/a b:c") == ("file", "", "/a b:c")
    assert split_scheme("s3a://bucket/a b/x") == ("s3a", "bucket", "/a b/x")
    assert split_scheme("hdfs://host:8020/x") == ("hdfs", "host:8020", "/x")


def test_lookup_that_grows_is_no_longer_broadcast(spark, scratch):
    def plan(rows):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch}/lookup")
        lookup = spark.read.parquet(f"{scratch}/lookup")
        return small_side(lookup, 50)._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan(10).lower()
    assert "broadcast" not in plan(1000).lower()


def test_sample_is_exact_with_repeated_codes(spark):
    countries = spark.createDataFrame(
        [(1, "A", "a", "x"), (1, "A old", "a", "x"), (2, "B", "b", "y")],
        "country_code long, country_name string, country_iso2 string, country_iso3 string")
    products = spark.createDataFrame([("p", "P"), ("p", "P again"), ("q", "Q")], "code string, description string")
    flows = [("f", n, 2020, n % 3, n % 2, "pqr"[n % 3], float(n), 1.0) for n in range(600)]
    clean = spark.createDataFrame(flows, "file_name string, line_no long, t long, i long, j long, k string, v double, q double")
    whole = Counter((row.t, row.i, row.j) for row in enrich_flows(clean, countries, products).collect())
    sample = sample_enriched(clean, countries, products, 0.25, 7).collect()
    assert Counter((row.t, row.i, row.j) for row in sample) == {k: round(n * 0.25) for k, n in whole.items()}
    everything = Counter(map(tuple, enrich_flows(clean, countries, products).collect()))
    assert not Counter(map(tuple, sample)) - everything
    assert Counter(map(tuple, sample_enriched(clean, countries, products, 1.0, 7).collect())) == everything


def test_stream_takes_files_that_are_older_than_those_before(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(name, days):
        with open(f"{landing}/{name}", "w") as file:
            file.write("t,i,j,k,v,q\n2020,1,2,010121,1.0,1.0\n")
        then = time.time() - days * 86400
        os.utime(f"{landing}/{name}", (then, then))

    stream = FlowIngest.watching_folder(spark, landing, f"{scratch}/out", f"{scratch}/state")
    land("BACI_HS17_Y2020_a.csv", 0)
    stream.run_available()
    land("BACI_HS17_Y2020_b.csv", 10)
    stream.run_available()
    assert stream.clean_flows().count() == 2
