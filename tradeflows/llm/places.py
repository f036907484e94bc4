"""Positions of rows in a sorted table, without sorting any group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflows.runtime import small_side, stage_table


def with_places(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``: the position of each row in its group, from 0, by ``order``.

    Nulls come first, and null groups are one group.  The table is sorted
    across all tasks and stored; a small table of counts per task and group then
    tells each row how many of its group lie in earlier tasks.
    """
    ordered = rows.orderBy(*groups, *order).withColumn("_row", F.monotonically_increasing_id())
    stored = stage_table(ordered, "ordered-rows").withColumn("_task", F.expr("shiftright(_row, 33)"))
    counts = stored.groupBy(*groups, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("_task").alias("_in_task"), *[F.col(name).alias(f"_of_{name}") for name in groups],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = reduce(lambda both, name: both & F.col(name).eqNullSafe(F.col(f"_of_{name}")), groups, F.col("_task") == F.col("_in_task"))
    return stored.join(small_side(shifts), same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"))
