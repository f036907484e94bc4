"""What countries specialise in, from their clean flows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflows.functions.text import pad_code
from tradeflows.runtime import small_side, stage_table

# An advantage of 1, up to rounding.
COMPETITIVE = 0.999999999


def comparative_advantage(clean: DataFrame) -> DataFrame:
    """``year, exporter, product, exports, rca`` of every product that a country exports in a year.

    ``rca`` is the product's share in the country's exports over its share in the
    world's.  Flows without value or product are left out; product codes that lost
    leading zeros count with their product.
    """
    sold = clean.where("v > 0 and k is not null").groupBy(
        F.col("t").alias("year"), F.col("i").alias("exporter"), pad_code(F.col("k")).alias("product")
    ).agg(F.sum("v").alias("exports"))
    sold = stage_table(sold, "exports")

    def totals(name: str, *keys: str) -> DataFrame:
        return small_side(sold.groupBy(*keys).agg(F.sum("exports").alias(name)))

    shares = (
        sold.join(totals("of_exporter", "year", "exporter"), ["year", "exporter"])
        .join(totals("of_product", "year", "product"), ["year", "product"]).join(totals("of_year", "year"), "year")
    )
    rca = (F.col("exports") / F.col("of_exporter")) / (F.col("of_product") / F.col("of_year"))
    return shares.select("year", "exporter", "product", "exports", rca.alias("rca"))


def country_fitness(advantage: DataFrame, rounds: int = 20) -> DataFrame:
    """``year, exporter, competitive_products, fitness`` from ``comparative_advantage``.

    A country is fit when it is competitive in many demanding products; a product is
    demanding when few countries, and only fit ones, are competitive in it.  Both
    scores start at 1, are refined in turn and average 1 within a year.  A task holds
    one year's pairs of country and product, never its flows.
    """
    def refine(pairs: pd.DataFrame) -> pd.DataFrame:
        exporters, exporter = np.unique(pairs["exporter"], return_inverse=True)
        products, product = np.unique(pairs["product"], return_inverse=True)
        strong = (pairs["rca"] >= COMPETITIVE).to_numpy()
        exporter, product = exporter[strong], product[strong]
        fitness, complexity = np.ones(len(exporters)), np.ones(len(products))
        for _ in range(rounds):
            fitter = np.bincount(exporter, complexity[product], len(exporters))
            harder = 1 / np.bincount(product, 1 / fitness[exporter], len(products))
            fitness, complexity = fitter / fitter.mean(), harder / harder.mean()
        return pd.DataFrame({"year": pairs["year"].iloc[0], "exporter": exporters,
                             "competitive_products": np.bincount(exporter, minlength=len(exporters)), "fitness": fitness})

    return advantage.select("year", "exporter", "product", "rca").groupBy("year").applyInPandas(
        refine, "year long, exporter long, competitive_products long, fitness double")


def export_opportunities(advantage: DataFrame, most: int = 10) -> DataFrame:
    """``year, exporter, rank, product, density``: products that lie closest to what a country exports competitively.

    Two products are close when the countries competitive in one are so in the other too.  A
    product's density is the share of its closeness to all products that falls on
    those the country is competitive in.  Candidates are all products of the year in which it
    isn't; the ``most`` densest ones above 0 are returned, the lower code first among equals.
    A task holds one year's pairs of country and product and compares products in blocks.
    """
    def suggest(pairs: pd.DataFrame) -> pd.DataFrame:
        exporters, exporter = np.unique(pairs["exporter"], return_inverse=True)
        products, product = np.unique(pairs["product"], return_inverse=True)
        strong = np.zeros((len(exporters), len(products)))
        strong[exporter, product] = pairs["rca"] >= COMPETITIVE
        spread = strong.sum(0)
        density = np.zeros_like(strong)
        for first in range(0, len(products), 512):
            block = np.arange(first, min(first + 512, len(products)))
            close = strong.T @ strong[:, block] / np.maximum(np.maximum.outer(spread, spread[block]), 1)
            close[block, block - first] = 0
            total = close.sum(0)
            density[:, block] = np.divide(strong @ close, total, out=np.zeros((len(exporters), len(block))), where=total > 0)
        density = np.where(strong > 0, 0, density.round(9))
        order = np.argsort(-density, axis=1, kind="stable")[:, :most]
        found = np.take_along_axis(density, order, 1)
        row, place = np.nonzero(found > 0)
        return pd.DataFrame({"year": pairs["year"].iloc[0], "exporter": exporters[row], "rank": place + 1,
                             "product": products[order[row, place]], "density": found[row, place]})

    return advantage.select("year", "exporter", "product", "rca").groupBy("year").applyInPandas(
        suggest, "year long, exporter long, rank int, product string, density double")
