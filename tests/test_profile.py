"""Table profiles and join-key discovery on small tables built by the tests."""

import random

import pytest

from tradeflows.operators.profile import (
    discover_join_keys, estimate_key_overlaps, profile_table, renamed_key_columns, shared_key_columns, value_distributions,
)


def test_profile_types_and_examples(spark):
    df = spark.createDataFrame(
        [("a", 1, " 12", "1.5", "x", None), ("b", 2, "NA", "2e3", "12", None), ("c", 3, "-7", "  NaN", "oops", None)],
        "name string, n long, ints string, nums string, mixed string, empty string")
    got = {r["column_name"]: (r["position"], r["data_type"], r["examples"]) for r in profile_table(df, ["n"]).collect()}
    assert got["name"] == (1, "string", ["a", "b", "c"])
    assert got["n"] == (2, "bigint", ["1", "2", "3"])
    assert got["ints"][1] == "bigint"
    assert got["nums"][1] == "double"
    assert got["mixed"][1] == "string"
    assert got["empty"] == (6, "string", [None, None, None])


def test_shared_key_columns(spark):
    headers = spark.createDataFrame([("t,i,j,k,v,q",), ("t,j,i,k,v,q",), ("t,i,j,k,v",), ("code,description",),
                                      (None,), ("t,i,j,k,v,q",)], "header string")
    got = {(r[0], r[1], r[2]) for r in shared_key_columns(headers).collect()}
    assert ("t,i,j,k,v", "t,i,j,k,v,q", "q") not in got
    assert ("t,i,j,k,v,q", "t,j,i,k,v,q", "q") in got
    assert len(got) == 5 + 6 + 5
    assert not any("code" in r[0] or "code" in r[1] for r in got)


def test_key_discovery_finds_only_the_real_key(spark):
    # Made-up tables: only i shares its values with country_code.
    main = spark.createDataFrame([(1, 4, 7, 10), (2, 5, 8, 20), (3, 6, 9, 30)], "i long, j long, k long, value long")
    aux = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "country_code long, country_name string")
    got = [(r["right_table"], r["left_column"], r["right_column"], r["containment"], r["jaccard"])
           for r in renamed_key_columns(main, [("countries", aux)]).collect()]
    assert got == [("countries", "i", "country_code", 1.0, 1.0)]
    found = discover_join_keys(main, [("countries", aux)]).collect()
    assert [(r["left_column"], r["right_column"], r["reason"]) for r in found] == [("i", "country_code", "overlap")]


def test_same_name_pairs_are_reported_once(spark):
    left = spark.createDataFrame([("x", 1), ("y", 2)], "code string, n long")
    right = spark.createDataFrame([("x", "p"), ("z", "q")], "code string, label string")
    got = {(r["left_column"], r["right_column"]): (r["reason"], r["containment"], r["jaccard"])
           for r in discover_join_keys(left, [("products", right)]).collect()}
    assert got == {("code", "code"): ("same_name", 0.5, 1 / 3)}


def test_quartiles_lie_within_the_stated_rank_error(spark):
    draw = random.Random(6)
    values = {"a": [draw.lognormvariate(0, 3) for _ in range(60_000)], "b": [7.0] * 900 + [float(k) for k in range(100)], "c": [None, float("nan")]}
    rows = spark.createDataFrame([(name, x, 1, "text") for name, column in values.items() for x in column], "name string, `x.y` double, n int, other string")
    found = {(row["name"], row.column_name): row for row in value_distributions(rows.repartition(6), by=["name"]).collect()}
    assert len(found) == 6 and found["a", "n"].median == 1.0
    for name in "ab":
        row, column = found[name, "x.y"], values[name]
        assert (row.present, row.missing, row.smallest, row.largest) == (len(column), 0, min(column), max(column))
        for rank, value in ((0.25, row.lower_quartile), (0.5, row.median), (0.75, row.upper_quartile)):
            below, up_to = sum(x < value for x in column) / len(column), sum(x <= value for x in column) / len(column)
            assert below - 0.002 <= rank <= up_to + 0.002
    assert tuple(found["c", "x.y"])[1:] == ("x.y", 0, 2, None, None, None, None, None)
    whole = value_distributions(rows.where("n > 1")).collect()
    assert [tuple(row) for row in whole] == [("x.y", 0, 0, *[None] * 5), ("n", 0, 0, *[None] * 5)]
    with pytest.raises(ValueError, match="no number column"):
        value_distributions(rows.select("other"))


@pytest.mark.parametrize("bits", [16, 12])
def test_key_overlaps_lie_within_their_margin(spark, bits):
    tables = {
        "orders": spark.range(30_000).selectExpr("id % 20000 as customer", "cast(id as string) as `order.no`", "1.5D as price"),
        "customers": spark.range(5_000, 25_000).selectExpr("id as number", "if(id % 2 = 0, '', null) as remark"),
        "returns": spark.range(0, 60_000, 20).selectExpr("cast(id as string) as order_no"),
        "prices": spark.range(3).selectExpr("2.5D as price"),
    }
    found = {tuple(row)[:4]: row for row in estimate_key_overlaps(tables, 0.0, bits).collect()}
    want = {("orders", "customer", "customers", "number"): 0.75, ("customers", "number", "orders", "customer"): 0.75,
            ("orders", "order.no", "returns", "order_no"): 0.05, ("returns", "order_no", "orders", "order.no"): 0.5}
    assert found.keys() == want.keys()
    for pair, share in want.items():
        assert (found[pair].margin == 0) == (bits == 16) and abs(found[pair].containment - share) <= max(found[pair].margin, 1e-9)
    assert {tuple(row)[:4] for row in estimate_key_overlaps(tables, 0.6, bits).collect()} == {pair for pair in want if want[pair] > 0.6}
