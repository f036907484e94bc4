"""Summaries of enriched flows: rankings, yearly series and headline figures.

Every figure is an aggregation with map-side partial aggregation, so a hot
exporter or year is combined inside each task before anything is shuffled.
Top-k results are taken with ``orderBy(...).limit(n)``, which Spark plans as
a per-task top-k followed by a merge of those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflows.runtime import materialize
from tradeflows.schema import METRIC_LABELS, TOP_N


def top_exporters(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` exporter names with the largest total v; ties go to the lower name."""
    return (
        enriched.where(F.col("exporter_name").isNotNull())
        .groupBy("exporter_name").agg(F.sum("v").alias("total_trade_value"))
        .orderBy(F.col("total_trade_value").desc(), F.col("exporter_name").asc())
        .limit(n)
        .select(F.col("exporter_name").alias("country"), "total_trade_value")
    )


def top_importers(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` importer names with the largest total v; ties go to the lower name.

    The counterpart of ``top_exporters``: the same flows seen from the buying side.
    """
    return (
        enriched.where(F.col("importer_name").isNotNull())
        .groupBy("importer_name").agg(F.sum("v").alias("total_trade_value"))
        .orderBy(F.col("total_trade_value").desc(), F.col("importer_name").asc())
        .limit(n)
        .select(F.col("importer_name").alias("country"), "total_trade_value")
    )


def trade_balance(enriched: DataFrame) -> DataFrame:
    """Exports, imports and their difference per year and country code.

    Each flow counts as an export of its exporter code and an import of its
    importer code; both sides are aggregated in one pass with map-side
    combining, so a hot exporter is reduced inside each task.
    """
    sides = enriched.select("t", F.inline(F.array(
        F.struct(F.col("i").alias("country_code"), F.col("v").alias("exports"), F.lit(0.0).alias("imports")),
        F.struct(F.col("j").alias("country_code"), F.lit(0.0).alias("exports"), F.col("v").alias("imports")),
    )))
    return sides.groupBy(F.col("t").alias("year"), "country_code").agg(
        F.sum("exports").alias("exports"), F.sum("imports").alias("imports"),
    ).withColumn("balance", F.col("exports") - F.col("imports"))


def top_products(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` (k, description) pairs with the largest total v; ties by k, then description."""
    return (
        enriched.where(F.col("k").isNotNull() & F.col("description").isNotNull())
        .groupBy("k", "description").agg(F.sum("v").alias("total_trade_value"))
        .orderBy(F.col("total_trade_value").desc(), F.col("k").asc(), F.col("description").asc())
        .limit(n)
        .select(F.col("k").alias("product_code"), F.col("description").alias("product_description"),
                "total_trade_value")
    )


def yearly_totals(enriched: DataFrame) -> DataFrame:
    """Total v per year t, in ascending year order (a late row counts under its own t)."""
    return (
        enriched.groupBy("t").agg(F.sum("v").alias("total_trade_value"))
        .orderBy("t").select(F.col("t").alias("year"), "total_trade_value")
    )


def top_exporters_by_year(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest exporter names within each year, ranked from 1.

    The window runs over per-(year, name) totals, which are already reduced
    to at most one row per name and year.
    """
    totals = (
        enriched.where(F.col("exporter_name").isNotNull())
        .groupBy("t", "exporter_name").agg(F.sum("v").alias("total_trade_value"))
    )
    w = Window.partitionBy("t").orderBy(F.col("total_trade_value").desc(), F.col("exporter_name").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select(F.col("t").alias("year"), F.col("rank").cast("int"),
                F.col("exporter_name").alias("country"), "total_trade_value")
    )


def total_trade(enriched: DataFrame) -> DataFrame:
    """Sum of v over all rows; 0.0 for no rows."""
    return enriched.agg(F.coalesce(F.sum("v"), F.lit(0.0)).cast("double").alias("total_trade_value"))


def unique_countries(enriched: DataFrame) -> DataFrame:
    """Distinct exporters plus distinct importers, and the true distinct country count.

    One GROUPING SETS pass reduces the flows to their distinct exporter and
    importer codes (a table bounded by the code domain); both counts come
    from that small table.
    """
    codes = enriched.groupingSets([[F.col("i")], [F.col("j")]], "i", "j").agg(F.grouping_id().alias("_g"))
    codes = codes.select(
        F.when(F.col("_g") == 1, F.col("i")).alias("_e"),
        F.when(F.col("_g") == 2, F.col("j")).alias("_m"),
    )
    return codes.agg(
        (F.count("_e") + F.count("_m")).cast("bigint").alias("unique_countries"),
        F.count_distinct(F.coalesce("_e", "_m")).cast("bigint").alias("distinct_countries"),
    )


def unique_products(enriched: DataFrame) -> DataFrame:
    """Number of distinct non-null product codes, compared as exact text."""
    return enriched.agg(F.count_distinct("k").cast("bigint").alias("unique_products"))


def _metric_rows(total, countries, products) -> DataFrame:
    return F.inline(F.array(*[
        F.struct(F.lit(label).alias("metric"), value.cast("double").alias("value"))
        for label, value in zip(METRIC_LABELS, (total, countries, products))
    ]))


def summary_metrics(enriched: DataFrame) -> DataFrame:
    """The three headline figures as (metric, value) rows, all DOUBLE, from one pass."""
    figures = enriched.agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("_total"),
        (F.count_distinct("i") + F.count_distinct("j")).alias("_countries"),
        F.count_distinct("k").alias("_products"),
    )
    return figures.select(_metric_rows(F.col("_total"), F.col("_countries"), F.col("_products")))


# Grouping sets of the one-pass summary aggregate, in bit order of grouping_id().
_SUMMARY_KEYS = ("exporter_name", "k", "description", "t", "i", "j")
_SUMMARY_SETS = (("exporter_name",), ("k", "description"), ("t",), ("i",), ("j",), ("k",), ())


def _gid(keys: tuple) -> int:
    """grouping_id() of a grouping set: a 1 bit for every key not in the set."""
    gid = 0
    for pos, key in enumerate(_SUMMARY_KEYS):
        if key not in keys:
            gid |= 1 << (len(_SUMMARY_KEYS) - 1 - pos)
    return gid


def summary_aggregate(enriched: DataFrame) -> DataFrame:
    """Every number the summary needs, from one scan and one shuffle.

    A single GROUPING SETS aggregate gives the per-exporter, per-product,
    per-year and grand totals and the distinct exporter, importer and product
    codes.  Its size is bounded by the code and name domains, not by the
    number of flows.
    """
    sets = [[F.col(c) for c in s] for s in _SUMMARY_SETS]
    return enriched.groupingSets(sets, *_SUMMARY_KEYS).agg(
        F.grouping_id().alias("_gid"), F.sum("v").alias("_total"), F.count(F.lit(1)).alias("_rows"),
    )


def summary_blocks(agg: DataFrame, n: int = TOP_N) -> dict[str, DataFrame]:
    """The four summary blocks derived from ``summary_aggregate``'s result."""
    def part(keys):
        return agg.where(F.col("_gid") == _gid(keys))
    exporters = (
        part(("exporter_name",)).where(F.col("exporter_name").isNotNull())
        .orderBy(F.col("_total").desc(), F.col("exporter_name").asc()).limit(n)
        .select(F.col("exporter_name").alias("country"), F.col("_total").alias("total_trade_value"))
    )
    products = (
        part(("k", "description")).where(F.col("k").isNotNull() & F.col("description").isNotNull())
        .orderBy(F.col("_total").desc(), F.col("k").asc(), F.col("description").asc()).limit(n)
        .select(F.col("k").alias("product_code"), F.col("description").alias("product_description"),
                F.col("_total").alias("total_trade_value"))
    )
    years = part(("t",)).select(F.col("t").alias("year"), F.col("_total").alias("total_trade_value"))
    gid = F.col("_gid")
    figures = agg.select(
        (F.when((gid == _gid(("i",))) & F.col("i").isNotNull(), 1)
         .when((gid == _gid(("j",))) & F.col("j").isNotNull(), 1).otherwise(0)).alias("_e"),
        F.when((gid == _gid(("k",))) & F.col("k").isNotNull(), 1).otherwise(0).alias("_p"),
        F.when(gid == _gid(()), F.col("_total")).alias("_g"),
    ).agg(
        F.coalesce(F.sum("_e"), F.lit(0)).alias("_countries"),
        F.coalesce(F.sum("_p"), F.lit(0)).alias("_products"),
        F.coalesce(F.max("_g"), F.lit(0.0)).alias("_grand"),
    )
    metrics = figures.select(_metric_rows(F.col("_grand"), F.col("_countries"), F.col("_products")))
    return {"exporters": exporters, "products": products, "years": years, "metrics": metrics}


def _ranked(df: DataFrame, order) -> DataFrame:
    # The blocks hold at most a few dozen rows, so one ordered window is cheap.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def summary_report(exporters: DataFrame, products: DataFrame, years: DataFrame, metrics: DataFrame) -> DataFrame:
    """The four blocks side by side by rank, padded with nulls, one row per position."""
    e = _ranked(exporters, [F.col("total_trade_value").desc(), F.col("country").asc()]).select(
        "position", "country", F.col("total_trade_value").alias("exporter_total"))
    p = _ranked(products, [F.col("total_trade_value").desc(), F.col("product_code").asc(),
                           F.col("product_description").asc()]).select(
        "position", "product_code", "product_description", F.col("total_trade_value").alias("product_total"))
    y = _ranked(years, [F.col("year").asc()]).select(
        "position", F.col("year").cast("bigint").alias("year"), F.col("total_trade_value").alias("year_total"))
    order = F.array_position(F.array(*[F.lit(m) for m in METRIC_LABELS]), F.col("metric"))
    m = _ranked(metrics.withColumn("_o", order), [F.col("_o").asc()]).select("position", "metric", "value")
    out = e.join(p, "position", "full").join(y, "position", "full").join(m, "position", "full")
    return out.select(
        "position", "country", "exporter_total", "product_code", "product_description", "product_total",
        "year", "year_total", "metric", "value",
    ).orderBy("position")


def summarize(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The summary report of ``enriched`` from one aggregation pass.

    The aggregate, bounded by the code and name domains, is checkpointed once
    and the four blocks are read from it.
    """
    blocks = summary_blocks(materialize(summary_aggregate(enriched)), n)
    return summary_report(blocks["exporters"], blocks["products"], blocks["years"], blocks["metrics"])


def approx_unique_countries(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct exporters, importers and both together.

    One pass with mergeable sketches: the importer and exporter sketches are
    unioned for the combined count, so no row is duplicated.
    """
    sk = enriched.agg(
        F.hll_sketch_agg("i", lg_config_k).alias("_si"),
        F.hll_sketch_agg("j", lg_config_k).alias("_sj"),
    )
    return sk.select(
        F.hll_sketch_estimate("_si").cast("bigint").alias("approx_exporters"),
        F.hll_sketch_estimate("_sj").cast("bigint").alias("approx_importers"),
        F.hll_sketch_estimate(F.hll_union("_si", "_sj", True)).cast("bigint").alias("approx_countries"),
    )


def approx_unique_products(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null product codes."""
    return enriched.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_config_k)).cast("bigint").alias("approx_products")
    )


def approx_top_exporters(clean: DataFrame, countries: DataFrame, n: int = TOP_N) -> DataFrame:
    """The largest exporter names by trade value, from code-level totals.

    Instead of labelling every flow and grouping by name, the clean flows are
    reduced to one total per (exporter code, importer code) pair -- a table
    bounded by the square of the country codes -- and only those totals meet
    the lookup.  A flow's enriched copies are one per matching exporter row
    times one per matching importer row (product codes are unique), so each
    pair total is weighted by its importer's number of lookup rows before
    the exporter rows give it their names.  No per-row join or string
    grouping runs over the flows, and the totals meet any error bound
    because they are exact up to the order of addition.
    """
    pairs = clean.groupBy("i", "j").agg(F.sum("v").alias("_v"))
    copies = countries.groupBy(F.col("country_code").alias("j")).agg(F.count(F.lit(1)).alias("_copies"))
    by_exporter = (
        pairs.join(F.broadcast(copies), "j", "left")
        .groupBy("i").agg(F.sum(F.col("_v") * F.coalesce(F.col("_copies"), F.lit(1))).alias("_v"))
    )
    names = countries.where(F.col("country_name").isNotNull()).select(
        F.col("country_code").alias("i"), F.col("country_name").alias("country"))
    return (
        by_exporter.join(F.broadcast(names), "i")
        .groupBy("country").agg(F.sum("_v").alias("total_trade_value"))
        .orderBy(F.col("total_trade_value").desc(), F.col("country").asc())
        .limit(n)
    )
