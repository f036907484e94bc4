"""Repair of quantities by each product's usual value per tonne."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflows.functions.text import pad_code
from tradeflows.runtime import small_side, stage_table

# Rank error of the quantile sketch, as one part of so many.
ACCURACY = 10_000
# How many median deviations a plausible value per tonne may lie off, plus room for rounding.
WIDTH, ROUNDING = 5, 1e-9
# The usual mistake takes kilograms for tonnes, or tonnes for kilograms.
UNIT = 1000.0


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median`` of the non-null doubles of each key; the mean of the middle two for an even count.

    A quantile sketch, whose rank error is bounded, first gives a narrow range around each
    median.  Values below it are only counted, and only those within it are
    sorted, so a key with a large share of all rows needs no task of that size.
    """
    values = values.where(F.col(value).isNotNull())
    margin = 3 / ACCURACY
    bounds = values.groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("_count"), F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY).alias("_range"))
    bounds = stage_table(bounds, "median-ranges")
    low, high = F.col("_range")[0], F.col("_range")[1]
    near = (
        values.join(small_side(bounds), F.col(key) == F.col("_key")).where(F.col(value) <= high)
        .groupBy(key, "_count", F.when(F.col(value) >= low, F.col(value)).alias("_value")).agg(F.count("*").alias("_rows"))
    )
    # The null value stands for all that is below the range, and sorts first.
    up_to = F.sum("_rows").over(Window.partitionBy(key).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = near.withColumn("_rank", up_to)

    def at(rank) -> Column:
        return F.min(F.when(F.col("_rank") >= rank, F.col("_value")))

    middle = (at(F.floor((F.col("_count") + 1) / 2)) + at(F.floor(F.col("_count") / 2) + 1)) / 2
    return ranked.groupBy(key).agg(middle.alias("median"))


def repair_quantities(flows: DataFrame) -> DataFrame:
    """``flows`` with ``q`` corrected or estimated where possible, and ``q_status``.

    A product's usual value per tonne is the median over all its flows with value and
    quantity.  A flow far off it by the product's own spread gets its quantity
    multiplied or divided by 1000 if that brings it back ('corrected').  A missing quantity is worked out from the value
    ('estimated'), or stays null without a value or a usual one ('missing').  All other
    quantities are 'kept', odd ones among them.
    """
    product = pad_code(F.col("k"))
    ratio = F.when((F.col("v") > 0) & (F.col("q") > 0) & F.col("k").isNotNull(), F.ln(F.col("v") / F.col("q")))
    ratios = stage_table(flows.select(product.alias("product"), ratio.alias("x")).where("x is not null"), "value-ratios")
    usual = stage_table(exact_medians(ratios, "product", "x").withColumnRenamed("median", "m"), "usual-ratios")
    off = ratios.join(small_side(usual), "product").select("product", F.abs(F.col("x") - F.col("m")).alias("off"))
    spread = exact_medians(off, "product", "off").withColumnRenamed("median", "s")
    known = stage_table(usual.join(spread, "product").withColumnRenamed("product", "_product"), "usual-ratios-and-spreads")
    judged = flows.withColumn("_x", ratio).join(small_side(known), product == F.col("_product"), "left")

    def plausible(q) -> Column:
        return F.abs(F.ln(F.col("v") / q) - F.col("m")) <= WIDTH * F.col("s") + ROUNDING

    q = F.col("q")
    odd = F.col("_x").isNotNull() & ~plausible(q)
    estimated = q.isNull() & (F.col("v") > 0) & F.col("m").isNotNull()
    repaired = (
        F.when(odd & plausible(q * UNIT), q * UNIT).when(odd & plausible(q / UNIT), q / UNIT)
        .when(estimated, F.col("v") / F.exp("m"))
    )
    status = F.when(q.isNull(), F.when(estimated, "estimated").otherwise("missing")).when(F.col("_new_q").isNotNull(), "corrected").otherwise("kept")
    out = judged.withColumn("_new_q", repaired)
    return out.select(*[F.coalesce("_new_q", "q").alias("q") if c == "q" else F.col(f"`{c}`") for c in flows.columns], status.alias("q_status"))
