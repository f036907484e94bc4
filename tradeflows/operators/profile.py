"""Table profiles and join-key discovery.

Profiles describe whole tables: every value takes part in deciding a
column's narrowest type, in one aggregation pass.  Key discovery compares the
distinct values of column pairs with one join on (type family, value), so the
work is bounded by the number of distinct values, never by pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflows.functions.text import missing_to_null
from tradeflows.runtime import materialize
from tradeflows.schema import INTEGER_PATTERN, NUMBER_PATTERN

EXAMPLES = 5
MIN_CONTAINMENT = 0.9
# Size of the quantile sketches; a quartile is off by less than 0.2 % of the ranks.
SKETCH_SIZE = 4096
# Distinct values that a set sketch holds, as a power of two; smaller sets are compared exactly.
SET_SKETCH_BITS = 16


def _declared_type(dt: T.DataType) -> str | None:
    if isinstance(dt, T.IntegralType):
        return "bigint"
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(dt, T.StringType):
        return None
    return dt.simpleString()


def _field(name: str):
    return lambda r: r[name]


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position, data_type.

    A text column is 'bigint' when every present value (trimmed, not a
    missing token) is an integer, else 'double' when every such value is a
    number, else 'string'; a column with no such value is 'string'.  Typed
    columns keep their type.
    """
    cols = df.columns
    stats = []
    for idx, c in enumerate(cols):
        declared = _declared_type(df.schema[c].dataType)
        if declared is not None:
            stats.append(F.lit(declared).alias(f"_t{idx}"))
            continue
        present = missing_to_null(F.col(c))
        stats.append(
            F.when(F.count(present) == 0, "string")
            .when(F.count_if(present.isNotNull() & ~present.rlike(INTEGER_PATTERN)) == 0, "bigint")
            .when(F.count_if(present.isNotNull() & ~present.rlike(NUMBER_PATTERN)) == 0, "double")
            .otherwise("string").alias(f"_t{idx}")
        )
    return df.agg(*stats).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(idx + 1).alias("position"), F.col(f"_t{idx}").alias("data_type"))
        for idx, c in enumerate(cols)
    ])))


def profile_table(df: DataFrame, order_by=None, examples: int = EXAMPLES) -> DataFrame:
    """One row per column: column_name, position, data_type (see ``column_types``), examples.

    ``examples`` are the column's values as text from the first rows by
    ``order_by`` (all columns when not given).
    """
    cols = df.columns
    order = list(order_by or cols)
    first = df.orderBy(*order).limit(examples).select(
        F.struct(*[F.col(o).alias(f"_o{n}") for n, o in enumerate(order)],
                 *[F.col(c).cast("string").alias(f"_c{idx}") for idx, c in enumerate(cols)]).alias("_row"))
    listed = first.agg(F.sort_array(F.collect_list("_row")).alias("_rows")).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.transform("_rows", _field(f"_c{idx}")).alias("examples"))
        for idx, c in enumerate(cols)
    ])))
    return column_types(df).join(listed, "column_name", "left").select(
        "column_name", F.col("position").cast("int"), "data_type",
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )


def value_distributions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How the values of each number column are spread, for each group of the columns ``by``.

    One row per group and column: column_name, present, missing, smallest, lower_quartile, median,
    upper_quartile, largest.  NaN counts as missing; a column without a value has null figures.
    Quartiles are values of the column, from sketches that tasks fill in one pass and merge,
    so no column is sorted or shuffled.
    """
    def figures(column: str) -> Column:
        value = F.col(f"`{column}`").cast("double")
        value = F.when(~F.isnan(value), value)
        sketch = F.kll_sketch_agg_double(value, SKETCH_SIZE)

        def quantile(rank: float) -> Column:
            return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

        return F.struct(
            F.lit(column).alias("column_name"), F.count(value).alias("present"), (F.count(F.lit(1)) - F.count(value)).alias("missing"),
            F.min(value).alias("smallest"), quantile(0.25).alias("lower_quartile"), quantile(0.5).alias("median"),
            quantile(0.75).alias("upper_quartile"), F.max(value).alias("largest"))

    numbers = [field.name for field in df.schema.fields if isinstance(field.dataType, T.NumericType) and field.name not in by]
    if not numbers:
        raise ValueError("no number column to describe")
    groups = [F.col(f"`{name}`") for name in by]
    return df.groupBy(*groups).agg(F.array(*map(figures, numbers)).alias("_figures")).select(*groups, F.inline("_figures"))


def shared_key_columns(headers: DataFrame) -> DataFrame:
    """Column names shared by each unordered pair of distinct CSV header lines.

    ``headers`` has a ``header`` column of comma-separated names.  Names are
    compared exactly; one row per (left_header, right_header, column_name).
    """
    names = (
        headers.where(F.col("header").isNotNull()).select("header").distinct()
        .select("header", F.explode(F.split("header", ",")).alias("column_name")).distinct()
    )
    left = names.select(F.col("header").alias("left_header"), "column_name")
    right = names.select(F.col("header").alias("right_header"), "column_name")
    return (
        left.join(right, "column_name")
        .where(F.col("left_header") < F.col("right_header"))
        .select("left_header", "right_header", "column_name")
    )


def type_family(dt: T.DataType) -> str | None:
    """Family of a column type for key matching: integer, text or float."""
    if isinstance(dt, T.IntegralType):
        return "integer"
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    return None


def _distinct_values(df: DataFrame, columns: list[str], tag: str | None = None) -> DataFrame:
    """Distinct non-null (column, family, value-as-text) of ``columns``, in one pass."""
    parts = [
        F.struct(F.lit(c).alias("column"), F.lit(type_family(df.schema[c].dataType)).alias("family"),
                 F.col(c).cast("string").alias("value"))
        for c in columns
    ]
    vals = df.select(F.inline(F.array(*parts))).where(F.col("value").isNotNull()).distinct()
    return vals if tag is None else vals.withColumn("table", F.lit(tag))


def _overlaps(left: DataFrame, rights: list[tuple[str, DataFrame]], same_name: bool) -> DataFrame:
    """Per (table, left column, right column): |L|, |R| and |L n R| over distinct values.

    Pairs are the same-family pairs, plus same-name pairs when ``same_name``.
    """
    right_fams = {(name, c): type_family(df.schema[c].dataType) for name, df in rights for c in df.columns}
    wanted = set()
    for c in left.columns:
        fam = type_family(left.schema[c].dataType)
        for (name, rc), rfam in right_fams.items():
            if (same_name and rc == c) or (fam is not None and fam == rfam):
                wanted.add((name, c, rc))
    spark = left.sparkSession
    schema = "right_table string, left_column string, right_column string, l_size bigint, r_size bigint, both bigint"
    if not wanted:
        return spark.createDataFrame([], schema)
    lcols = sorted({c for _, c, _ in wanted})
    lv = _distinct_values(left, lcols)
    rv = None
    for name, df in rights:
        rcols = sorted({rc for n, _, rc in wanted if n == name})
        if rcols:
            part = _distinct_values(df, rcols, name)
            rv = part if rv is None else rv.unionByName(part)
    pairs = spark.createDataFrame(sorted(wanted), "right_table string, left_column string, right_column string")
    lsize = lv.groupBy(F.col("column").alias("left_column")).agg(F.count(F.lit(1)).alias("l_size"))
    rsize = rv.groupBy(F.col("table").alias("right_table"), F.col("column").alias("right_column")).agg(
        F.count(F.lit(1)).alias("r_size"))
    # Same family compares typed values; a same-name pair across families compares text.
    cond = (F.col("l.value") == F.col("r.value")) & (
        (F.col("l.family") == F.col("r.family")) | (F.col("l.column") == F.col("r.column")))
    common = (
        lv.alias("l").join(rv.alias("r"), cond)
        .select(F.col("r.table").alias("right_table"), F.col("l.column").alias("left_column"),
                F.col("r.column").alias("right_column"), F.col("l.family").alias("_lf"), F.col("r.family").alias("_rf"))
        .join(F.broadcast(pairs), ["right_table", "left_column", "right_column"])
        .where((F.col("_lf") == F.col("_rf")) | (F.col("left_column") == F.col("right_column")))
        .groupBy("right_table", "left_column", "right_column").agg(F.count(F.lit(1)).alias("both"))
    )
    return (
        F.broadcast(pairs).join(lsize, "left_column", "left").join(rsize, ["right_table", "right_column"], "left")
        .join(common, ["right_table", "left_column", "right_column"], "left")
        .select("right_table", "left_column", "right_column",
                F.coalesce("l_size", F.lit(0)).alias("l_size"), F.coalesce("r_size", F.lit(0)).alias("r_size"),
                F.coalesce("both", F.lit(0)).alias("both"))
    )


def _scores(df: DataFrame) -> DataFrame:
    union = F.col("l_size") + F.col("r_size") - F.col("both")
    return df.withColumn("containment", F.when(F.col("l_size") > 0, F.col("both") / F.col("l_size")).cast("double")) \
             .withColumn("jaccard", F.when(union > 0, F.col("both") / union).cast("double"))


def renamed_key_columns(left: DataFrame, rights: list[tuple[str, DataFrame]],
                        min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Same-family column pairs whose left values mostly occur on the right.

    containment = |L n R| / |L| and jaccard = |L n R| / |L u R| over distinct
    non-null values; the best-matching pairs come first.  Pairs are only
    reported, never joined on.
    """
    scored = _scores(_overlaps(_same_family_only(left, rights), rights, same_name=False))
    return scored.where((F.col("l_size") > 0) & (F.col("containment") >= min_containment)).select(
        "right_table", "left_column", "right_column", "containment", "jaccard",
    ).orderBy(F.col("jaccard").desc(), "right_table", "left_column", "right_column")


def _same_family_only(left: DataFrame, rights) -> DataFrame:
    # Left columns whose family occurs on no right side cannot pair; drop them before any scan.
    fams = {type_family(df.schema[c].dataType) for _, df in rights for c in df.columns}
    keep = [c for c in left.columns if type_family(left.schema[c].dataType) in fams]
    return left.select(*keep)


def profile_families(df: DataFrame) -> dict[str, str | None]:
    """Type family of each column as its profile reports it.

    Text columns stay text (codes such as '010121' must keep their zeros);
    typed columns take the family of their profiled type.
    """
    found = {r["column_name"]: r["data_type"] for r in column_types(df).collect()}
    fams = {}
    for c in df.columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            fams[c] = "text"
        else:
            fams[c] = {"bigint": "integer", "double": "float"}.get(found.get(c), type_family(df.schema[c].dataType))
    return fams


def discover_join_keys(left: DataFrame, rights: list[tuple[str, DataFrame]],
                       min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Proposed merge keys: same-name pairs and same-family pairs with high containment.

    Each table is profiled first and the profiled families decide which
    columns can pair.  A pair that has the same name and overlaps is
    reported once, as 'same_name'.  Proposals are only reported.
    """
    left_fams = profile_families(left)
    right_fams = set()
    for _, df in rights:
        right_fams |= set(profile_families(df).values())
    right_names = {c for _, df in rights for c in df.columns}
    cand = [c for c in left.columns if c in right_names or left_fams[c] in right_fams]
    scored = _scores(_overlaps(left.select(*cand), rights, same_name=True))
    same_name = F.col("left_column") == F.col("right_column")
    keep = same_name | ((F.col("l_size") > 0) & (F.col("containment") >= min_containment))
    return scored.where(keep).select(
        "right_table", "left_column", "right_column",
        F.when(same_name, "same_name").otherwise("overlap").alias("reason"),
        "containment", "jaccard",
    ).orderBy(F.col("jaccard").desc_nulls_last(), "right_table", "left_column", "right_column")


def estimate_key_overlaps(tables: dict[str, DataFrame], min_containment: float = MIN_CONTAINMENT,
                          bits: int = SET_SKETCH_BITS) -> DataFrame:
    """Column pairs of different tables whose values mostly occur in the other column too, estimated from set sketches.

    ``left_table, left_column, right_table, right_column, containment, margin``: the share of the
    left column's distinct values found on the right, and how far off the estimate may be (two
    standard errors; 0 when both sets fit into their sketches).  Only integers are
    compared with integers, and texts with texts; nulls and empty texts don't count.

    Each table is read once, whatever the number of tables, and only one sketch per column
    leaves a task.  Distinct values are never shuffled.
    """
    sketches = None
    for name, df in tables.items():
        keys = [c for c in df.columns if type_family(df.schema[c].dataType) in ("integer", "text")]
        if not keys:
            continue
        part = df.agg(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.lit(type_family(df.schema[c].dataType)).alias("family"),
                     F.theta_sketch_agg(F.col(f"`{c}`").cast("string"), bits).alias("sketch"))
            for c in keys]).alias("_sketches")).select(F.inline("_sketches"))
        sketches = part if sketches is None else sketches.union(part)
    if sketches is None:
        raise ValueError("no integer or text column to compare")
    sketches = materialize(sketches.withColumn("size", F.theta_sketch_estimate("sketch")))
    left, right = (sketches.select("family", *[F.col(c).alias(f"{side}_{c}") for c in ("table", "column", "sketch", "size")])
                   for side in ("left", "right"))
    shared = F.theta_sketch_estimate(F.theta_intersection("left_sketch", "right_sketch"))
    largest = F.greatest("left_size", "right_size")
    compared = F.col("left_size") * (1 << bits) / largest
    return (
        left.join(right, "family").where("left_table != right_table and left_size > 0 and right_size > 0")
        .select("left_table", "left_column", "right_table", "right_column",
                F.least(shared / F.col("left_size"), F.lit(1.0)).alias("containment"),
                F.when(largest < 1 << bits, 0.0).otherwise(1 / F.sqrt(compared)).alias("margin"))
        .where(F.col("containment") >= min_containment)
    )
