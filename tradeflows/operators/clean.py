"""From raw flow text to clean, typed flows.

Raw rows come bound to columns by header name, as text exactly as written in
the files.  The steps here trim and type that text, judge each flow file as a
whole (one bad row rejects its file), stack the accepted files and fill
missing measures with zero.  Judging files needs one aggregation over all
rows; its result is one row per file and is joined back as a broadcast, so
the flow rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflows.functions.text import (
    header_columns, is_bad_integer, is_bad_number, is_missing_token, missing_to_null,
    pad_code, parse_integer, parse_number, year_in_file_name,
)
from tradeflows.runtime import small_side
from tradeflows.schema import FLOW_COLUMNS, INTEGER_KEYS, MEASURES, PRODUCT_KEY, ROLE_FLOWS, ROW_ID


def _text(records: DataFrame, name: str):
    """A raw text column, or a null text column when the table lacks it."""
    return F.col(name) if name in records.columns else F.lit(None).cast("string")


def normalize_missing(records: DataFrame) -> DataFrame:
    """Trim k, v and q and turn missing tokens into nulls (text kept as text)."""
    return records.select(
        "file_name", "line_no",
        *[missing_to_null(_text(records, c)).alias(c) for c in ("k", "v", "q")],
    )


def row_ok(records: DataFrame):
    """Whether a raw row fits the flow schema.

    False when t, i or j is not an integer (a missing one included), or when
    v or q is present, not a missing token and not a number.
    """
    bad = F.lit(False)
    for c in INTEGER_KEYS:
        bad = bad | is_bad_integer(_text(records, c))
    for c in MEASURES:
        bad = bad | F.coalesce(is_bad_number(_text(records, c)), F.lit(False))
    return ~bad


def _typed(records: DataFrame, token_flags: bool = False) -> DataFrame:
    """Typed columns plus ``row_ok`` (and missing-token flags of v and q when asked)."""
    flags = [F.coalesce(is_missing_token(_text(records, c)), F.lit(False)).alias(f"_tok_{c}")
             for c in MEASURES] if token_flags else []
    typed = records.select(
        "file_name", "line_no",
        *[parse_integer(_text(records, c)).alias(c) for c in INTEGER_KEYS],
        missing_to_null(_text(records, "k")).alias("k"),
        *[parse_number(_text(records, c)).alias(c) for c in MEASURES],
        *[F.coalesce(is_bad_number(_text(records, c)), F.lit(False)).alias(f"_bad_{c}") for c in MEASURES],
        *flags,
    )
    # A second projection reads the parsed values instead of parsing again.
    ok = F.col("t").isNotNull() & F.col("i").isNotNull() & F.col("j").isNotNull() & ~F.col("_bad_v") & ~F.col("_bad_q")
    return typed.select("file_name", "line_no", *INTEGER_KEYS, "k", *MEASURES, ok.alias("row_ok"),
                        *[f"_tok_{c}" for c in MEASURES if token_flags])


def scan_flows(records: DataFrame) -> DataFrame:
    """Type every raw row: BIGINT t, i, j; text k; DOUBLE v, q; plus ``row_ok``.

    Nothing is dropped or filled; text the schema cannot hold becomes null and
    marks the row as not ok.
    """
    return _typed(records)


def quarantine_bad_rows(records: DataFrame) -> DataFrame:
    """Rows the flow schema cannot hold, with their raw text and the faulty columns."""
    faults = [F.when(is_bad_integer(_text(records, c)), F.lit(c)) for c in INTEGER_KEYS]
    faults += [F.when(F.coalesce(is_bad_number(_text(records, c)), F.lit(False)), F.lit(c)) for c in MEASURES]
    bad_columns = F.filter(F.array(*faults), lambda x: x.isNotNull())
    return (
        records.where(~row_ok(records))
        .select(
            "file_name", "line_no",
            *[_text(records, c).alias(c) for c in ("t", "i", "j", "v", "q")],
            bad_columns.alias("bad_columns"),
        )
    )


def flow_file_stats(records: DataFrame) -> DataFrame:
    """Per flow file: rows, missing measures, bad rows, first bad line, late rows.

    Aggregated first by (file, year) with map-side partial aggregation, so a
    file holding a large share of all rows costs no more than any other, and
    the year in the file name is parsed once per group instead of per row.
    """
    typed = _typed(records, token_flags=True)
    ok = F.col("row_ok")
    by_year = typed.groupBy(F.col("file_name"), F.col("t").alias("_t")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_tok_v")).alias("missing_v"),
        F.count_if(F.col("_tok_q")).alias("missing_q"),
        F.count_if(~ok).alias("bad_rows"),
        F.min(F.when(~ok, F.col("line_no"))).alias("first_bad_line"),
    )
    late = F.col("_t").isNotNull() & (F.col("_t") != year_in_file_name(F.col("file_name")))
    return by_year.groupBy("file_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing_v").alias("missing_v"),
        F.sum("missing_q").alias("missing_q"),
        F.sum("bad_rows").alias("bad_rows"),
        F.min("first_bad_line").alias("first_bad_line"),
        F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows"),
    )


def flow_file_status(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Health and verdict of each selected flow file.

    ``listing`` is the output of ``file_listing`` (role and header per file).
    A file is rejected as 'empty' when it has no data lines, else as
    'missing_column' when its header lacks t, i, j or k, else as 'bad_value'
    when any row fails ``row_ok``.  One row per flow file, rows or not.
    """
    files = listing.where((F.col("role") == ROLE_FLOWS) & F.col("selected")).select("file_name", "header")
    cols = header_columns(F.col("header"))
    has_keys = F.coalesce(
        F.array_contains(cols, "t") & F.array_contains(cols, "i")
        & F.array_contains(cols, "j") & F.array_contains(cols, "k"),
        F.lit(False),
    )
    has_q = F.coalesce(F.array_contains(cols, "q"), F.lit(False))
    st = files.join(flow_file_stats(records), "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    reason = (
        F.when(rows == 0, F.lit("empty"))
        .when(~has_keys, F.lit("missing_column"))
        .when(F.col("bad_rows") > 0, F.lit("bad_value"))
    )
    return st.select(
        "file_name", "header",
        rows.alias("rows"),
        F.coalesce(F.col("missing_v"), F.lit(0)).cast("bigint").alias("missing_v"),
        F.when(has_q, F.coalesce(F.col("missing_q"), F.lit(0))).otherwise(0).cast("bigint").alias("missing_q"),
        (~has_q).alias("q_absent"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.col("first_bad_line").cast("bigint").alias("first_bad_line"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
    )


def skip_bad_files(status: DataFrame) -> DataFrame:
    """Flow files rejected whole: file_name, reason, bad_rows, first_bad_line."""
    bad_value = F.col("reason") == "bad_value"
    return status.where(~F.col("accepted")).select(
        "file_name", "reason",
        F.when(bad_value, F.col("bad_rows")).otherwise(F.lit(0)).cast("bigint").alias("bad_rows"),
        F.when(bad_value, F.col("first_bad_line")).cast("bigint").alias("first_bad_line"),
    )


def file_quality_report(status: DataFrame) -> DataFrame:
    """Health of each flow file: rows, missing measures, bad and late rows, verdict."""
    return status.select(
        "file_name", "rows", "missing_v", "missing_q", "q_absent", "bad_rows", "late_rows", "accepted",
    )


def accepted_files(status: DataFrame) -> DataFrame:
    """Accepted flow files and whether each header has a q column."""
    return status.where(F.col("accepted")).select(
        "file_name", (~F.col("q_absent")).alias("_has_q"),
    )


def union_flows(records: DataFrame, status: DataFrame, keep_q_flag: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of all accepted flow files, stacked; missing measures stay null.

    ``others`` names further columns to carry along: their text stays as it is, but missing tokens are null.

    Columns were bound by header name when the rows were read, so files that
    list their columns in another order stack correctly.  Repeated lines stay
    separate rows.  Rejected files contribute nothing.
    """
    accepted = small_side(accepted_files(status))
    # Rows of rejected files leave before any text is parsed.
    kept = records.join(accepted, "file_name", "inner")
    typed = kept.select(
        "file_name", "line_no",
        *[parse_integer(_text(records, c)).alias(c) for c in INTEGER_KEYS],
        missing_to_null(_text(records, "k")).alias("k"),
        *[parse_number(_text(records, c)).alias(c) for c in MEASURES],
        *[F.when(~is_missing_token(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) for c in others],
        "_has_q",
    )
    cols = ["file_name", "line_no", "t", "i", "j", "k", "v", "q", *[f"`{c}`" for c in others]]
    return typed.select(*cols, "_has_q") if keep_q_flag else typed.select(*cols)


def fill_measures(flows: DataFrame) -> DataFrame:
    """Clean flows: missing v and q become 0.0.

    ``flows`` is ``union_flows(..., keep_q_flag=True)``; rows of a file whose
    header has no q column keep a null q.
    """
    others = [c for c in flows.columns if c not in (*ROW_ID, *FLOW_COLUMNS, "_has_q")]
    return flows.select(
        "file_name", "line_no", "t", "i", "j", "k",
        F.coalesce(F.col("v"), F.lit(0.0)).alias("v"),
        F.when(F.col("_has_q"), F.coalesce(F.col("q"), F.lit(0.0))).alias("q"),
        *[F.col(f"`{c}`") for c in others],
    )


def clean_flows(records: DataFrame, status: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """The clean flows every later job reads: accepted, typed and filled, with ``others`` carried along."""
    return fill_measures(union_flows(records, status, keep_q_flag=True, others=others))


def cast_keys(clean: DataFrame, products: DataFrame, width: int = 6) -> DataFrame:
    """Product codes as text, optionally zero-padded, and whether each finds a product.

    ``matched`` compares k exactly; ``matched_padded`` compares k padded to
    ``width`` digits.  Codes are never turned into numbers.
    """
    codes = small_side(products.select(F.col(PRODUCT_KEY).cast("string").alias("_code")).distinct())
    padded = clean.select("file_name", "line_no", "k", pad_code(F.col("k"), width).alias("k_padded"))
    exact = padded.join(codes.withColumnRenamed("_code", "_m1"), F.col("k") == F.col("_m1"), "left")
    both = exact.join(codes.withColumnRenamed("_code", "_m2"), F.col("k_padded") == F.col("_m2"), "left")
    return both.select(
        "file_name", "line_no", "k", "k_padded",
        F.col("_m1").isNotNull().alias("matched"),
        F.col("_m2").isNotNull().alias("matched_padded"),
    )
