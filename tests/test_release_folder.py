"""A release folder of CSV files, from classification to the three outputs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tradeflows.operators import clean as C
from tradeflows.operators import summary as M
from tradeflows.plans.release import Release
from tradeflows.operators.enrich import enrich_flows
from fixtures import EDGE_FILES, write_release


@pytest.fixture(scope="module")
def release(spark):
    return Release.from_folder(spark, write_release())


def test_catalog_matches_file_names_only(release):
    roles = {r["file_name"]: (r["role"], r["selected"]) for r in release.catalog().collect()}
    assert roles == {
        "country_codes_V1.csv": ("countries", True),
        "product_codes_V1.csv": ("products", True),
        "BACI_HS02_Y2020_V1.csv": ("flows", True),
        "BACI_HS02_Y2021_V1.csv": ("flows", True),
        "BACI_HS02_Y2022_V1.csv": ("flows", True),
    }


def test_bad_file_is_rejected_whole(release):
    rejected = C.skip_bad_files(release.status()).collect()
    assert [(r["file_name"], r["reason"], r["bad_rows"], r["first_bad_line"]) for r in rejected] == [
        ("BACI_HS02_Y2022_V1.csv", "bad_value", 1, 3)]
    assert release.clean().count() == 7
    assert release.clean().where(F.col("t") == 2022).count() == 0


def test_columns_bind_by_header_name(release):
    swapped = {(r["i"], r["j"]) for r in release.clean().where(F.col("t") == 2021).collect()}
    assert swapped == {(410, 4), (8, 888)}


def test_missing_measures_become_zero(release):
    rows = {(r["line_no"], r["file_name"]): (r["v"], r["q"]) for r in release.clean().collect()}
    assert rows[(3, "BACI_HS02_Y2020_V1.csv")] == (20.0, 0.0)
    assert rows[(4, "BACI_HS02_Y2020_V1.csv")] == (0.0, 3.0)
    assert rows[(5, "BACI_HS02_Y2020_V1.csv")] == (30.5, 2.0)
    assert rows[(3, "BACI_HS02_Y2021_V1.csv")] == (7.0, 0.0)


def test_enriched_labels(release):
    e = release.enriched()
    assert len(e.columns) == 16 and e.count() == 7
    assert e.where(F.col("exporter_name").isNull()).count() == 1
    assert e.where(F.col("importer_name").isNull()).count() == 1
    assert e.where(F.col("description").isNull()).count() == 1
    # 'NA' is a real two-letter code in the lookup, and leading zeros of codes are kept.
    assert e.where(F.col("i") == 516).first()["exporter_iso2"] == "NA"
    assert e.where(F.col("k") == "010121").first()["description"] == 'Horses: live, "pure-bred"'


def test_summary_figures(release):
    e = release.enriched()
    assert [tuple(r) for r in M.top_exporters(e).collect()] == [
        ("Korea, Rep.", 40.0), ("Afghanistan", 30.5), ("Namibia", 30.5), ("Albania", 7.0)]
    assert [tuple(r) for r in M.top_products(e).collect()] == [
        ("851712", "Telephones", 75.5), ("270900", "Crude oil", 20.0), ("010121", 'Horses: live, "pure-bred"', 10.5)]
    assert [tuple(r) for r in M.yearly_totals(e).collect()] == [(2020, 66.0), (2021, 47.0)]
    assert M.total_trade(e).first()[0] == 113.0
    assert tuple(M.unique_countries(e).first()) == (9, 6)
    assert M.unique_products(e).first()[0] == 4
    assert M.summarize(e).count() == 4


def test_duplicate_country_code_fans_out(spark):
    files = dict(EDGE_FILES)
    files["country_codes_V1.csv"] += "4,Afghanistan (old),AF,AFG\n"
    release = Release.from_folder(spark, write_release(files))
    e = release.enriched()
    # Code 4 is exporter in two rows and importer in three rows of the clean flows.
    assert e.count() == 7 + 2 + 3
    # Totals from code pairs count the same fan-out copies as the labelled rows.
    exact = [tuple(r) for r in M.top_exporters(e).collect()]
    assert [tuple(r) for r in M.approx_top_exporters(release.clean(), release.countries()).collect()] == exact
    assert exact[0] == ("Korea, Rep.", 80.0)


def test_missing_lookup_is_an_error(spark):
    files = {k: v for k, v in EDGE_FILES.items() if not k.startswith("product_codes")}
    with pytest.raises(ValueError, match="products"):
        Release.from_folder(spark, write_release(files))


def test_no_accepted_flow_file_is_an_error(spark):
    files = {k: v for k, v in EDGE_FILES.items() if not k.startswith("BACI_HS02_Y202") or "2022" in k}
    release = Release.from_folder(spark, write_release(files))
    with pytest.raises(ValueError, match="no flow file was accepted"):
        release.clean()


# The same release with more columns: a note in one flow file, a region and a section in the lookups.
WIDE_FILES = dict(EDGE_FILES) | {
    "country_codes_V1.csv": "country_code,region,country_name,country_iso2,country_iso3\n4,Asia,Afghanistan,AF,AFG\n8,,Albania,AL,ALB\n516,NA,Namibia,NA,NAM\n",
    "product_codes_V1.csv": 'code,description,section\n010121,"Horses, live",I\n270900,Crude oil,V\n',
    "BACI_HS02_Y2021_V1.csv": 't,note,j,i,k,v,q\n2021, see p. 4 ,4,8,270900,40.0,4.0\n2021,  NA ,8,516,010121,7.0,NA\n',
    "BACI_HS02_Y2022_V1.csv": "t,i,j,k,v,q,draft\n2022,oops,8,270900,1.0,1.0,x\n",
}


def test_names_that_no_role_tells_apart_are_an_error(spark):
    flows = spark.createDataFrame([(2020, 4, 8, "1", 1.0, 1.0, "x")], "t long, i long, j long, k string, v double, q double, region string")
    countries = spark.createDataFrame([(4, "A", "Asia")], "country_code long, country_name string, region string")
    products = spark.createDataFrame([("1", "Oil")], "code string, description string")
    with pytest.raises(ValueError, match="region"):
        enrich_flows(flows, countries, products)
    with pytest.raises(ValueError, match="Note"):
        Release.from_folder(spark, write_release(WIDE_FILES | {"BACI_HS02_Y2020_V1.csv": "t,i,j,k,Note\n2020,4,8,1,x\n"}))


def test_lookup_that_cannot_be_read_fails_the_run(spark):
    with pytest.raises(ValueError, match="line 3"):
        Release.from_folder(spark, write_release(WIDE_FILES | {"product_codes_V1.csv": 'code,description\n1,Oil\n2,Gas, liquid\n'}))
