"""Trade between pairs of countries, and how it changes from year to year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflows.functions.text import pad_code
from tradeflows.runtime import small_side, stage_table
from tradeflows.schema import TOP_N

# Cells per year in each of the two rows of the sketch of lane totals.
SKETCH_CELLS = 1 << 15


def expected_trade(clean: DataFrame, rounds: int = 20) -> DataFrame:
    """``year, exporter, importer, trade, expected`` of every pair of countries that trade in a year.

    ``expected`` is what the pair would trade if only the countries' total exports and imports
    mattered: equal values for all pairs, scaled in turn to match each exporter's and each importer's
    total.  Trade of a country with itself is left out.  A task holds one year's totals
    per pair, never its flows.
    """
    def scale(pairs: pd.DataFrame) -> pd.DataFrame:
        exporters, exporter = np.unique(pairs["exporter"], return_inverse=True)
        importers, importer = np.unique(pairs["importer"], return_inverse=True)
        trade = np.zeros((len(exporters), len(importers)))
        trade[exporter, importer] = pairs["trade"]
        apart = exporters[:, None] != importers
        expected = apart.astype(float)
        for _ in range(rounds):
            expected *= (trade.sum(1) / expected.sum(1))[:, None]
            expected *= trade.sum(0) / expected.sum(0)
        row, column = np.nonzero(apart)
        return pd.DataFrame({"year": pairs["year"].iloc[0], "exporter": exporters[row], "importer": importers[column],
                             "trade": trade[row, column], "expected": expected[row, column]})

    totals = clean.where("v > 0 and i != j").groupBy(
        F.col("t").alias("year"), F.col("i").alias("exporter"), F.col("j").alias("importer")).agg(F.sum("v").alias("trade"))
    return totals.groupBy("year").applyInPandas(scale, "year long, exporter long, importer long, trade double, expected double")


def export_growth_margins(clean: DataFrame) -> DataFrame:
    """``year, exporter, won, lost, continued_before, continued_now``: what a country's change in exports consists of.

    A lane is an exporter, an importer and a product.  ``won`` is the value of lanes that the year
    before lacks, ``lost`` that year's value of lanes that are gone; lanes in both years give the last two
    columns.  Only years that follow a year with flows are returned.

    Each flow is counted for its own year and as the past of the next, so lanes of two years meet
    in one aggregation without a join.
    """
    sold = clean.where("v > 0 and k is not null").select(
        F.col("t"), F.col("i").alias("exporter"), F.col("j").alias("importer"), pad_code(F.col("k")).alias("product"), "v")
    years = sold.select("t").distinct()
    years = years.join(years.select((F.col("t") + 1).alias("t")), "t").select(F.col("t").alias("year"))
    views = sold.select("exporter", "importer", "product", F.inline(F.array(
        F.struct(F.col("t").alias("year"), F.col("v").alias("now"), F.lit(0.0).alias("before")),
        F.struct((F.col("t") + 1).alias("year"), F.lit(0.0).alias("now"), F.col("v").alias("before")))))
    lanes = views.join(small_side(years), "year", "left_semi").groupBy("year", "exporter", "importer", "product").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))

    def total(value: str, where: str):
        return F.sum(F.when(F.expr(where), F.col(value)).otherwise(0.0))

    return lanes.groupBy("year", "exporter").agg(
        total("now", "before = 0").alias("won"), total("before", "now = 0").alias("lost"),
        total("before", "now > 0").alias("continued_before"), total("now", "before > 0").alias("continued_now"))


def top_trade_lanes(clean: DataFrame, n: int = TOP_N, cells: int = SKETCH_CELLS) -> DataFrame:
    """``year, place, exporter, importer, product, value`` of the ``n`` largest lanes of each year.

    A lane is an exporter, an importer and a product; its value is exact, to three decimals.  Ties
    go to the lower codes.  Flows without a value or a product are left out.

    Only lanes that can be among the largest are added up one by one.  Hashed into cells,
    lanes leave a sketch of a fixed size per year that tasks fill on their own and merge.  The total
    of a cell is never below that of a lane in it.  The lanes of the ``n`` heaviest cells show what the
    ``n``-th largest lane is worth at least, which rules out all lanes in a cell worth less.
    """
    lane = ["exporter", "importer", "product"]
    flows = stage_table(clean.where("v > 0 and k is not null").select(
        F.col("t").alias("year"), F.col("i").alias("exporter"), F.col("j").alias("importer"), pad_code(F.col("k")).alias("product"), "v"),
        "lane-flows")
    placed = flows.select("*", *[F.pmod(F.xxhash64(F.lit(row), *lane), F.lit(cells)).alias(f"cell{row}") for row in (0, 1)])
    sketch = placed.select("year", "v", F.posexplode(F.array("cell0", "cell1")).alias("row", "cell"))
    sketch = stage_table(sketch.groupBy("year", "row", "cell").agg(F.sum("v").alias("total")), "lane-sketch")

    def largest(table: DataFrame, value: str, *ties: str) -> DataFrame:
        order = Window.partitionBy("year").orderBy(F.desc(value), *ties)
        return table.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)

    def cells_of(row: int, table: DataFrame) -> DataFrame:
        return small_side(table.where(F.col("row") == row).select("year", F.col("cell").alias(f"cell{row}")))

    heaviest = largest(sketch.where("row = 0"), "total", "cell")
    seen = placed.join(cells_of(0, heaviest), ["year", "cell0"], "left_semi").groupBy("year", *lane).agg(F.sum("v").alias("value"))
    least = largest(seen, "value").where(F.col("place") == n).select("year", F.col("value").alias("least"))
    # The margin covers sums that differ by the order of addition, and the rounding of values.
    enough = F.col("total") >= F.coalesce(F.col("least") * (1 - 1e-9) - 0.001, F.lit(0.0))
    possible = stage_table(sketch.join(small_side(least), "year", "left").where(enough).select("year", "row", "cell"), "lane-cells")
    totals = (
        placed.join(cells_of(0, possible), ["year", "cell0"], "left_semi").join(cells_of(1, possible), ["year", "cell1"], "left_semi")
        .groupBy("year", *lane).agg(F.round(F.sum("v"), 3).alias("value"))
    )
    return largest(totals, "value", *lane).select("year", "place", *lane, "value")
