"""Laws that tie the jobs' results together, checked on a shared table folder."""

import pytest
from pyspark.sql import functions as F

from tradeflows.operators import enrich as E
from tradeflows.operators import summary as M
from tradeflows.operators.sampling import sample_plan, stratified_sample
from tradeflows.plans.release import Release
from tradeflows.schema import ENRICHED_COLUMNS, ROW_ID


@pytest.fixture(scope="module")
def release(spark, data_root):
    return Release.from_tables(spark, f"{data_root}/sf0.001")


def test_union_holds_every_line_of_accepted_files(release):
    accepted_rows = release.status().where("accepted").agg(F.sum("rows")).first()[0]
    assert release.union().count() == accepted_rows


def test_fill_changes_only_missing_measures(release):
    u = release.union().alias("u")
    c = release.clean().alias("c")
    both = u.join(c, ["file_name", "line_no"])
    assert c.where(F.col("v").isNull()).count() == 0
    assert both.where(F.col("u.v").isNotNull() & (F.col("u.v") != F.col("c.v"))).count() == 0
    assert both.where(F.col("u.q").isNotNull() & (F.col("u.q") != F.col("c.q"))).count() == 0


def test_joins_keep_every_flow(release):
    clean = release.clean()
    joined = E.join_exporter(clean.select("file_name", "line_no", "i"), release.countries())
    assert joined.select("file_name", "line_no").distinct().count() == clean.count()
    unique = release.countries().dropDuplicates(["country_code"])
    assert E.enrich_flows(clean, unique, release.products()).count() == clean.count()


def test_yearly_totals_add_up(release):
    e = release.enriched()
    years = M.yearly_totals(e).agg(F.sum("total_trade_value")).first()[0]
    assert years == pytest.approx(M.total_trade(e).first()[0], rel=1e-9)


@pytest.mark.parametrize("column,fraction", [("kept_default", 0.01), ("kept_quarter", 0.25)])
def test_sample_plan_predicts_the_sample(release, column, fraction):
    e = release.enriched(keep=ROW_ID)
    plan = sample_plan(e.select(*ENRICHED_COLUMNS))
    sample = stratified_sample(e, fraction, 42, output_columns=ENRICHED_COLUMNS)
    want = {(r["t"], r["i"], r["j"]): r[column] for r in plan.collect() if r[column] > 0}
    got = {(r["t"], r["i"], r["j"]): r["count"] for r in sample.groupBy("t", "i", "j").count().collect()}
    assert got == want
    # A sub-multiset of the enriched rows.
    extra = sample.exceptAll(e.select(*ENRICHED_COLUMNS))
    assert extra.count() == 0


def test_estimates_stay_within_five_percent(release):
    e = release.enriched()
    exact = M.unique_countries(e).first()
    approx = M.approx_unique_countries(e).first()
    n_i = e.select("i").distinct().count()
    n_j = e.select("j").distinct().count()
    assert abs(approx["approx_exporters"] - n_i) <= 0.05 * n_i
    assert abs(approx["approx_importers"] - n_j) <= 0.05 * n_j
    assert abs(approx["approx_countries"] - exact["distinct_countries"]) <= 0.05 * exact["distinct_countries"]
    products = M.unique_products(e).first()[0]
    assert abs(M.approx_unique_products(e).first()[0] - products) <= 0.05 * products


def test_code_pair_ranking_matches_labelled_ranking(release):
    exact = M.top_exporters(release.enriched()).collect()
    approx = M.approx_top_exporters(release.clean(), release.countries()).collect()
    assert [r["country"] for r in approx] == [r["country"] for r in exact]
    for a, b in zip(approx, exact):
        assert a["total_trade_value"] == pytest.approx(b["total_trade_value"], rel=1e-9)


def test_estimates_hold_for_many_codes(spark):
    # 300,000 made-up product codes, each repeated, with exporter codes up to 50,000.
    df = spark.range(0, 600_000).select(
        (F.col("id") % 50_000).alias("i"), (F.col("id") % 7_000).alias("j"),
        F.format_string("%06d", F.col("id") % 300_000).alias("k"))
    got = M.approx_unique_products(df).first()[0]
    assert abs(got - 300_000) <= 0.05 * 300_000
    c = M.approx_unique_countries(df).first()
    assert abs(c["approx_exporters"] - 50_000) <= 2_500
    assert abs(c["approx_importers"] - 7_000) <= 350
    assert abs(c["approx_countries"] - 50_000) <= 2_500


def test_empty_input_gives_zero_figures(spark):
    from tradeflows.schema import ENRICHED_SCHEMA
    empty = spark.createDataFrame([], ENRICHED_SCHEMA)
    assert M.total_trade(empty).first()[0] == 0.0
    assert tuple(M.unique_countries(empty).first()) == (0, 0)
    assert M.unique_products(empty).first()[0] == 0
    assert [tuple(r) for r in M.summary_metrics(empty).collect()] == [
        ("Total Trade Value", 0.0), ("Unique Countries", 0.0), ("Unique Products", 0.0)]
    report = M.summarize(empty).collect()
    assert [(r["position"], r["metric"], r["value"], r["country"], r["year"]) for r in report] == [
        (1, "Total Trade Value", 0.0, None, None), (2, "Unique Countries", 0.0, None, None),
        (3, "Unique Products", 0.0, None, None)]
    assert M.top_exporters(empty).count() == 0 and M.yearly_totals(empty).count() == 0
