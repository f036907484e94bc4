"""Lookup loaders, the table reader and the file catalog on small made-up tables."""

from datetime import datetime

import pytest

from tradeflows.sources.catalog import catalog_files, input_folder, require_lookups
from tradeflows.sources.lookups import load_countries, load_products, read_table


def test_country_codes_must_be_integers(spark):
    ok = spark.createDataFrame([("4", "Afghanistan", "AF", "AFG"), ("516", "Namibia", "NA", "NAM")],
                               "country_code string, country_name string, country_iso2 string, country_iso3 string")
    rows = load_countries(ok).collect()
    assert [(r["country_code"], r["country_iso2"]) for r in rows] == [(4, "AF"), (516, "NA")]
    for bad in ("4a", None):
        df = spark.createDataFrame([(bad, "X", "XX", "XXX")],
                                   "country_code string, country_name string, country_iso2 string, country_iso3 string")
        with pytest.raises(Exception, match="null or non-integer code"):
            load_countries(df).collect()


def test_product_codes_stay_text(spark):
    df = spark.createDataFrame([("010121", " Horses ")], "code string, description string")
    assert [tuple(r) for r in load_products(df).collect()] == [("010121", " Horses ")]


def test_read_table_by_suffix(spark, scratch):
    df = spark.createDataFrame([("010121", 'Say "hi", twice')], "code string, description string")
    df.write.parquet(f"{scratch}/p.parquet")
    assert read_table(spark, f"{scratch}/p.parquet").collect() == df.collect()
    with open(f"{scratch}/t.csv", "w") as f:
        f.write('code,n\n010121,"Say ""hi"", twice"\n')
    assert [tuple(r) for r in read_table(spark, f"{scratch}/t.csv").collect()] == [(10121, 'Say "hi", twice')]
    with pytest.raises(ValueError, match="t.xlsx"):
        read_table(spark, f"{scratch}/t.xlsx")


def _listing(spark, paths):
    at = datetime(2025, 1, 1)
    return spark.createDataFrame([(p, 10, at, None) for p in paths],
                                 "path string, size_bytes long, modified_at timestamp, header string")


def test_catalog_roles_and_first_lookup(spark):
    root = "/in/BACI_HS17_V1"
    listing = _listing(spark, [
        f"{root}/BACI_HS17_Y2020_V1.csv", f"{root}/country_codes_V2.csv", f"{root}/country_codes_V1.csv",
        f"{root}/product_codes_V1.csv", f"{root}/notes.CSV", f"{root}/x.csv.bak", f"{root}/old/BACI_HS17_Y2019.csv",
        f"{root}/readme.csv",
    ])
    assert input_folder(listing) == root
    got = {r["file_name"]: (r["role"], r["selected"]) for r in catalog_files(listing, root + "/").collect()}
    assert got == {
        "BACI_HS17_Y2020_V1.csv": ("flows", True), "country_codes_V1.csv": ("countries", True),
        "country_codes_V2.csv": ("countries", False), "product_codes_V1.csv": ("products", True),
        "readme.csv": ("other", False),
    }
    with pytest.raises(ValueError, match="products"):
        require_lookups(catalog_files(listing.where(~listing.path.contains("product")), root))
