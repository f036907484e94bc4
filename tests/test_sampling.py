"""Exact stratified sampling and per-row sampling."""

import math

import pytest
from pyspark.sql import functions as F

from tradeflows.operators.sampling import bernoulli_sample, sample_plan, stratified_sample


def _strata(spark, sizes):
    """One stratum per (n, label) with n rows; rows carry a unique id."""
    rows = []
    rid = 0
    for s, n in enumerate(sizes):
        for _ in range(n):
            rows.append((2020, s, 1, f"{rid % 7:06d}", float(rid % 5), rid))
            rid += 1
    return spark.createDataFrame(rows, "t long, i long, j long, k string, v double, id long")


@pytest.mark.parametrize("n,fraction,kept", [
    (50, 0.01, 0), (51, 0.01, 1), (150, 0.01, 2), (250, 0.01, 2), (5, 0.5, 2), (7, 0.5, 4), (7, 1.0, 7),
])
def test_stratum_sizes_round_half_to_even(spark, n, fraction, kept):
    df = _strata(spark, [n])
    assert stratified_sample(df, fraction, seed=3).count() == kept


def test_exact_sizes_subset_and_repeatable(spark):
    sizes = [1, 2, 3, 10, 37, 120, 999, 2500]
    df = _strata(spark, sizes)
    out = stratified_sample(df, 0.3, seed=11)
    counts = {r["i"]: r["count"] for r in out.groupBy("i").count().collect()}
    for s, n in enumerate(sizes):
        assert counts.get(s, 0) == round(n * 0.3)
    ids = [r["id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
    # The same rows however the input is split.
    again = stratified_sample(df.repartition(13), 0.3, seed=11)
    assert sorted(ids) == sorted(r["id"] for r in again.collect())
    other = stratified_sample(df, 0.3, seed=12)
    assert sorted(ids) != sorted(r["id"] for r in other.collect())


def test_hot_stratum_uses_buckets(spark):
    # A stratum much larger than a bucket is split into many buckets; sizes stay exact.
    df = spark.range(0, 300_000).select(
        F.lit(2020).cast("long").alias("t"), (F.col("id") % 3 == 0).cast("long").alias("i"),
        F.lit(1).cast("long").alias("j"), F.col("id"))
    out = stratified_sample(df, 0.01, seed=5)
    got = {r["i"]: r["count"] for r in out.groupBy("i").count().collect()}
    assert got == {0: round(200_000 * 0.01), 1: round(100_000 * 0.01)}


def test_identical_rows_keep_exact_counts(spark):
    df = spark.createDataFrame([(2020, 1, 1, "x", 1.0)] * 40, "t long, i long, j long, k string, v double")
    assert stratified_sample(df, 0.25, seed=1).count() == 10


def test_off_and_full_return_input(spark):
    df = _strata(spark, [5, 9])
    assert stratified_sample(df, 0.2, enabled=False).count() == 14
    assert stratified_sample(df, 1.0).count() == 14


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan"), None, "x"])
def test_bad_fraction_is_rejected(spark, bad):
    with pytest.raises(ValueError):
        stratified_sample(_strata(spark, [3]), bad)


def test_sample_plan_matches_sample(spark):
    df = _strata(spark, [50, 51, 150, 250, 7])
    plan = sample_plan(df)
    assert plan.agg(F.sum("kept_default")).first()[0] == stratified_sample(df, 0.01).count() == 5
    assert plan.agg(F.sum("kept_quarter")).first()[0] == stratified_sample(df, 0.25).count()


def test_bernoulli_sample_size_and_repeatability(spark):
    df = spark.range(0, 200_000).select(F.col("id"), (F.col("id") % 10).alias("g"))
    out = bernoulli_sample(df, 0.1, seed=9)
    n = out.count()
    assert abs(n - 20_000) <= 4 * math.sqrt(200_000 * 0.1 * 0.9) + 1
    assert sorted(r["id"] for r in out.collect()) == sorted(r["id"] for r in bernoulli_sample(df.repartition(7), 0.1, 9).collect())
    assert bernoulli_sample(df, 0.0, 1).count() == 0
    assert bernoulli_sample(df, 1.0, 1).count() == 200_000
