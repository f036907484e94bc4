"""Stratified and per-row sampling of enriched flows.

The exact stratified sample keeps round(n * f) rows (halves to even) of each
(t, i, j) stratum of n rows, chosen by a seeded hash of the row so the same
input, fraction and seed give the same rows however the data is split.

Picking the k smallest hashes of a stratum by sorting the whole stratum in
one task would stall on a hot stratum.  Instead each row's hash falls into
one of 2^bits buckets, with bits chosen per stratum so a bucket holds about
as many rows as the stratum keeps (between 16 and 1,048,576), and never
more than 2^20 buckets per stratum.  A small
histogram of bucket counts gives, per stratum, the bucket where the kept
count is reached: buckets below it are kept whole, buckets above it are
dropped before any shuffle, and only the rows of that one boundary bucket are
ranked.  Every step is a partial aggregate or a window over one bucket, so no
task holds more than a bucket, whatever the skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflows.operators.enrich import country_role, enriched_columns
from tradeflows.runtime import materialize, small_side
from tradeflows.schema import (
    COUNTRY_KEY, DEFAULT_FRACTION, PRODUCT_KEY, ROW_ID, STRATA,
)

_MASK63 = 0x7FFFFFFFFFFFFFFF
_TWO63 = float(2 ** 63)
_MIN_BUCKET, _MAX_BUCKET = 1 << 4, 1 << 20
_MAX_BITS = 20


def check_fraction(fraction) -> float:
    """The fraction as a float; an error unless it is a number within [0, 1]."""
    try:
        f = float(fraction)
    except (TypeError, ValueError):
        raise ValueError(f"sample fraction must be a number in [0, 1], got {fraction!r}") from None
    if math.isnan(f) or not 0.0 <= f <= 1.0:
        raise ValueError(f"sample fraction must be within [0, 1], got {fraction!r}")
    return f


def row_hash(df: DataFrame, seed: int, columns=None):
    """A seeded 63-bit non-negative hash of a row's values."""
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(_MASK63))


def kept_count(rows, fraction: float):
    """round(rows * fraction), the double product rounded half to even."""
    return F.rint(rows.cast("double") * F.lit(float(fraction))).cast("bigint")


def sample_plan(enriched: DataFrame, fractions=(("kept_default", DEFAULT_FRACTION), ("kept_quarter", 0.25)),
                strata=STRATA) -> DataFrame:
    """Rows per stratum and how many the stratified sample keeps at each fraction."""
    counts = enriched.groupBy(*strata).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(*strata, "rows", *[kept_count(F.col("rows"), f).alias(name) for name, f in fractions])


def stratified_sample(df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0,
                      strata=STRATA, enabled: bool = True, output_columns=None,
                      hash_columns=None) -> DataFrame:
    """Exactly round(n * fraction) rows of every stratum, drawn by a seeded hash.

    The hash covers ``hash_columns`` (every column of ``df`` by default);
    row-identity columns that are not part of the output (``output_columns``
    leaves them out) let identical rows be drawn independently.  Rows that
    share a hash are ordered by all their values, so the draw stays
    repeatable whatever columns are hashed.  Returns ``df`` unchanged when
    ``enabled`` is false.  The fraction is checked before any work.
    """
    f = check_fraction(fraction)
    out_cols = list(output_columns or df.columns)
    if not enabled or f == 1.0:
        return df.select(*out_cols)
    strata = list(strata)
    data_cols = df.columns
    hashed = df.withColumn("_h", row_hash(df, seed, list(hash_columns or data_cols)))

    # 1. Stratum sizes, kept counts and bucket resolution.
    n = F.col("_n")
    m = kept_count(n, f)
    bucket_rows = F.least(F.greatest(m, F.lit(_MIN_BUCKET)), F.lit(_MAX_BUCKET))
    bits = F.when(n <= bucket_rows, F.lit(0)).otherwise(
        F.least(F.ceil(F.log2(n.cast("double") / bucket_rows.cast("double"))), F.lit(_MAX_BITS)).cast("int"))
    sizes = (
        df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
        .select(*strata, m.alias("_m"), bits.alias("_bits"))
        .where(F.col("_m") > 0)
    )
    sizes = materialize(sizes)
    bucket = F.expr("shiftright(_h, 63 - _bits)")
    with_bucket = hashed.join(small_side(sizes), strata, "inner").withColumn("_b", bucket)

    # 2. Histogram of buckets -> the boundary bucket and how many of its rows to keep.
    hist = with_bucket.groupBy(*strata, "_m", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*strata).orderBy("_b")
    hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    boundary = hist.where((F.col("_before") < F.col("_m")) & (F.col("_before") + F.col("_c") >= F.col("_m"))).select(
        *strata, F.col("_b").alias("_bb"), (F.col("_m") - F.col("_before")).alias("_need"))

    # 3. Keep buckets below the boundary whole; rank only the boundary bucket.
    boundary = materialize(boundary)
    cand = with_bucket.join(small_side(boundary), strata, "inner").where(F.col("_b") <= F.col("_bb"))
    rank_w = Window.partitionBy(*strata, "_b").orderBy("_h", *data_cols)
    on_edge = F.col("_b") == F.col("_bb")
    ranked = cand.withColumn("_r", F.when(on_edge, F.row_number().over(rank_w)))
    return ranked.where(~on_edge | (F.col("_r") <= F.col("_need"))).select(*out_cols)


def _numbered(lookup: DataFrame, key: str, position: str) -> DataFrame:
    """``lookup`` with the position of each row among those of its key, from 0."""
    return lookup.withColumn(position, F.row_number().over(Window.partitionBy(key).orderBy(*[F.col(f"`{c}`") for c in lookup.columns])) - 1)


def sample_enriched(clean: DataFrame, countries: DataFrame, products: DataFrame,
                    fraction: float = DEFAULT_FRACTION, seed: int = 0) -> DataFrame:
    """The stratified sample of the enriched flows, labelling only the rows that are kept.

    A code listed more than once in a lookup multiplies the flows it matches.
    These copies count in their stratum, so they are made before the draw, from
    the few repeated codes alone; each copy then takes its own lookup row.
    """
    sides = (("i", countries, COUNTRY_KEY), ("j", countries, COUNTRY_KEY), ("k", products, PRODUCT_KEY))
    names = enriched_columns(clean, countries, products)
    carried = [F.col(f"`{c}`") for c in clean.columns]
    flows = clean
    copies = F.lit(1).cast("long")
    for column, lookup, key in sides:
        repeated = lookup.groupBy(F.col(key).alias(f"_key_{column}")).agg(F.count(F.lit(1)).alias(f"_rows_{column}"))
        repeated = repeated.where(F.col(f"_rows_{column}") > 1)
        flows = flows.join(small_side(repeated), F.col(column) == F.col(f"_key_{column}"), "left")
        copies = copies * F.coalesce(F.col(f"_rows_{column}"), F.lit(1))
    flows = flows.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    rest = F.col("_copy")
    positions = []
    for column, _, _ in sides:
        rows = F.coalesce(F.col(f"_rows_{column}"), F.lit(1))
        positions.append((rest % rows).alias(f"_at_{column}"))
        rest = F.floor(rest / rows)
    kept = stratified_sample(flows.select(*carried, "_copy", *positions), fraction, seed,
                             hash_columns=(*ROW_ID, "_copy"))
    lookups = (
        (_numbered(country_role(countries, "exporter"), COUNTRY_KEY, "_nth_i"), "i", COUNTRY_KEY),
        (_numbered(country_role(countries, "importer", countries.columns), "country_code_importer", "_nth_j"), "j", "country_code_importer"),
        (_numbered(products, PRODUCT_KEY, "_nth_k"), "k", PRODUCT_KEY),
    )
    for lookup, column, key in lookups:
        same = (F.col(column) == F.col(key)) & (F.col(f"_at_{column}") == F.col(f"_nth_{column}"))
        kept = kept.join(small_side(lookup), same, "left")
    return kept.select(*[F.col(f"`{c}`") for c in names])


def bernoulli_sample(df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0,
                     id_columns=None, output_columns=None, hash_columns=None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a seeded hash of the row (``hash_columns``, every column by
    default, plus ``id_columns``, which tell identical rows apart), so it is
    repeatable for the same input and seed and needs no shuffle.
    """
    f = check_fraction(fraction)
    base = list(hash_columns or df.columns)
    cols = base if id_columns is None else list(dict.fromkeys(base + list(id_columns)))
    out = df.where(row_hash(df, seed, cols).cast("double") < F.lit(f * _TWO63))
    return out.select(*(output_columns or df.columns))
