"""Exact duplicates of texts, by digest, with frequent digests resolved before the shuffle.

A digest that a large share of all documents carry would put that share into
one task.  A frequent-items sketch (Misra-Gries counters, merged across tasks)
names the digests that may be frequent, an exact count confirms them, and
their few winners are broadcast: their copies are labelled where they are read.
Only the remaining rows are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflows.runtime import stage_table

WHITE_SPACE = " \t\n\x0b\f\r"

# The sketch runs in this many parts, split by digest, so that no single task
# merges the counters of every input partition.
SKETCH_PARTS = 64
CANDIDATES_PER_PART = 16
COUNTERS_PER_PART = 512


def without_white_space(text: Column) -> Column:
    """The text without blanks and the control characters tab to carriage return; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the text without white space) and ``n_points`` of each row."""
    return docs.select(
        "doc_id",
        F.sha2(without_white_space(F.col("text")), 256).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"),
    )


def _group_columns() -> list[Column]:
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("negated_id")))
    return [(-best["negated_id"]).alias("keep_id"), F.count("*").alias("group_size")]


def frequent_groups(digests: DataFrame, min_copies: int) -> DataFrame:
    """Digest, winner and size of groups of at least ``min_copies`` rows that the sketch proposes.

    At most ``SKETCH_PARTS * CANDIDATES_PER_PART`` rows, so they can be
    broadcast.  A frequent digest that the sketch misses is not lost: its rows
    are grouped by the shuffle like all others.
    """
    candidates = (
        digests.groupBy(F.pmod(F.xxhash64("digest"), F.lit(SKETCH_PARTS)).alias("part"))
        .agg(F.expr(f"approx_top_k(digest, {CANDIDATES_PER_PART}, {COUNTERS_PER_PART})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where(F.col("top.count") >= min_copies)
        .select(F.col("top.item").alias("digest"))
    )
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest").agg(*_group_columns())
        .where(F.col("group_size") >= min_copies)
    )


def group_copies(digests: DataFrame, min_copies: int = 100) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` of each row of a stored table of digests.

    Of the rows with one digest, that with the most ``n_points`` and then the
    smallest ``doc_id`` is kept.
    """
    frequent = stage_table(frequent_groups(digests, min_copies), "frequent-digests")
    labelled = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rest = labelled.where(F.col("group_size").isNull()).select(
        "doc_id", "digest",
        F.max(F.struct("n_points", (-F.col("doc_id")).alias("negated_id"))).over(group).alias("best"),
        F.count("*").over(group).alias("group_size"),
    ).select("doc_id", "digest", (-F.col("best.negated_id")).alias("keep_id"), "group_size")
    found = labelled.where(F.col("group_size").isNotNull()).select("doc_id", "digest", "keep_id", "group_size")
    return found.unionByName(rest)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``, which document of its group of equal texts stays.

    Texts are equal when they are identical without white space; a null text
    counts as empty, and all empty texts form one group.  The row with the most
    code points in its original text stays, then the smallest ``doc_id``.
    Rows that repeat a ``doc_id`` and its text stay or go together.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; an empty input gives no
    rows.
    """
    # The texts are read once; all later steps read this narrow table.
    digests = stage_table(text_digests(docs), "text-digests")
    return group_copies(digests).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts (see ``exact_duplicates``)."""
    gone = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
