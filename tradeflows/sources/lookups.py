"""Loaders for the country and product lookups and for single table files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflows.schema import COUNTRY_KEY, COUNTRY_LABELS, INTEGER_PATTERN, PRODUCT_KEY, PRODUCT_LABEL


def _others(lookup: DataFrame, known: tuple[str, ...]) -> list[Column]:
    return [F.col(f"`{c}`").cast("string").alias(c) for c in lookup.columns if c not in known]


def load_countries(countries: DataFrame) -> DataFrame:
    """Country lookup with a BIGINT key, its labels unchanged and any other columns as text after them.

    Labels are kept as written: no trimming, and the two-letter code ``NA`` is
    a real value.  A code listed twice stays twice (joins on it fan out).  A
    null or non-integer code fails the job when the rows are read.
    """
    key = F.col(COUNTRY_KEY)
    if isinstance(countries.schema[COUNTRY_KEY].dataType, T.StringType):
        parsed = F.when(key.rlike(INTEGER_PATTERN), key.try_cast("bigint"))
    else:
        parsed = key.cast("bigint")
    checked = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("country lookup has a null or non-integer code: "),
                               F.coalesce(key.cast("string"), F.lit("null")))),
    ).otherwise(parsed)
    labels = [
        (F.col(c) if c in countries.columns else F.lit(None)).cast("string").alias(c)
        for c in COUNTRY_LABELS
    ]
    return countries.select(checked.cast("bigint").alias(COUNTRY_KEY), *labels, *_others(countries, (COUNTRY_KEY, *COUNTRY_LABELS)))


def load_products(products: DataFrame) -> DataFrame:
    """Product lookup with its code kept as text (leading zeros kept), and any other columns as text."""
    return products.select(
        F.col(PRODUCT_KEY).cast("string").alias(PRODUCT_KEY),
        F.col(PRODUCT_LABEL).cast("string").alias(PRODUCT_LABEL),
        *_others(products, (PRODUCT_KEY, PRODUCT_LABEL)),
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one table file chosen by its suffix.

    ``.parquet`` is read with its own schema; ``.csv`` with a header line,
    doubled quotes as escapes and types inferred from the values.  Any other
    suffix is an error, raised before anything is read.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return (
            spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", True).csv(path)
        )
    raise ValueError(f"unsupported table file (expected .csv or .parquet): {path}")
