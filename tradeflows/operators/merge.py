"""Bring stored flows up to date with the flows of a later release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflows.functions.text import pad_code
from tradeflows.runtime import small_side
from tradeflows.schema import FLOW_COLUMNS


def flow_key() -> Column:
    """``flow``: what rows of one flow agree in; products compare with leading zeros restored, nulls as equal."""
    return F.struct("t", "i", "j", pad_code(F.col("k")).alias("product")).alias("flow")


def merge_flows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """All delivered rows, and the stored rows of flows that were not delivered, with a ``status``.

    Rows belong to one flow when year, exporter, importer and product agree;
    products compare with leading zeros restored, and a missing product agrees with
    a missing one.  ``status`` is 'revised' or 'added' for delivered rows and
    'kept' for stored ones.  Repeated rows stay repeated.
    """
    old, new = stored.select(flow_key(), *FLOW_COLUMNS), delivered.select(flow_key(), *FLOW_COLUMNS)
    sent = small_side(new.select("flow").distinct())
    known = old.select("flow").join(sent, "flow", "left_semi").distinct().withColumn("known", F.lit(True))
    fresh = new.join(known, "flow", "left").select(*FLOW_COLUMNS, F.when(F.col("known"), "revised").otherwise("added").alias("status"))
    return fresh.unionByName(old.join(sent, "flow", "left_anti").select(*FLOW_COLUMNS, F.lit("kept").alias("status")))
