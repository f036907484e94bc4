"""All versions of the flows across releases, as one table.

``first_release`` names the release that brought a row, ``replaced_by`` the one that
took it away; it is null while the row is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflows.operators.merge import flow_key
from tradeflows.runtime import small_side, stage_table
from tradeflows.schema import FLOW_COLUMNS


def start_history(flows: DataFrame, release: str) -> DataFrame:
    """The history after a first release."""
    return flows.select(*FLOW_COLUMNS, F.lit(release).alias("first_release"), F.lit(None).cast("string").alias("replaced_by"))


def changed_flows(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """``flow`` of each delivered flow whose rows are not the current ones, copies counted.

    Equal rows are counted in both tables and compared as numbers, so that a flow with very many
    rows is never gathered.
    """
    sent = small_side(delivered.select(flow_key()).distinct())
    old = current.select(flow_key(), *FLOW_COLUMNS).join(sent, "flow", "left_semi").withColumns({"old": F.lit(1), "new": F.lit(0)})
    new = delivered.select(flow_key(), *FLOW_COLUMNS).withColumns({"old": F.lit(0), "new": F.lit(1)})
    rows = old.unionByName(new).groupBy("flow", "k", "v", "q").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return rows.where("old != new").select("flow").distinct()


def record_release(history: DataFrame, delivered: DataFrame, release: str) -> DataFrame:
    """The history after a further release.

    The rows of a delivered flow replace its current ones (see ``merge_flows`` for which rows
    belong to one flow), unless they are the same.  Flows that were not delivered stay, so
    recording a release again changes nothing.
    """
    current = history.where("replaced_by is null")
    changed = stage_table(changed_flows(current, delivered), "changed-flows")
    hit = small_side(changed.withColumn("hit", F.lit(True)))
    ended = F.when(F.col("replaced_by").isNull() & F.col("hit"), F.lit(release)).otherwise(F.col("replaced_by"))
    kept = history.select(flow_key(), "*").join(hit, "flow", "left").select(*FLOW_COLUMNS, "first_release", ended.alias("replaced_by"))
    added = delivered.select(flow_key(), *FLOW_COLUMNS).join(small_side(changed), "flow", "left_semi")
    return kept.unionByName(start_history(added, release))


def flows_of_release(history: DataFrame, release: str) -> DataFrame:
    """The flows as they stood after ``release``; names of releases sort in the order they came out."""
    stood = (F.col("first_release") <= release) & (F.col("replaced_by").isNull() | (F.col("replaced_by") > release))
    return history.where(stood).select(*FLOW_COLUMNS)
