"""Classify the files of an input folder by role.

A release folder holds flow files (name contains ``BACI_HS``), a country
lookup (``country_codes``) and a product lookup (``product_codes``), next to
notes, backups and older copies in sub-folders.  Only ``.csv`` files lying
directly in the folder count, and only the file name decides the role -- the
folder itself is usually named after the release and contains ``BACI_HS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflows.schema import (
    COUNTRY_NAME_MARK, FLOW_NAME_MARK, PRODUCT_NAME_MARK,
    ROLE_COUNTRIES, ROLE_FLOWS, ROLE_OTHER, ROLE_PRODUCTS,
)


class MissingLookup(ValueError):
    """The input folder has no country or no product lookup."""


def input_folder(listing: DataFrame) -> str:
    """The folder a recursive listing was taken of: the paths' common folder."""
    row = listing.agg(F.min("path").alias("lo"), F.max("path").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the file listing is empty")
    lo, hi = row["lo"], row["hi"]
    n = 0
    while n < min(len(lo), len(hi)) and lo[n] == hi[n]:
        n += 1
    return lo[:n].rsplit("/", 1)[0] if "/" in lo[:n] else ""


def file_listing(listing: DataFrame, input_dir: str) -> DataFrame:
    """Top-level ``.csv`` files of ``input_dir`` with their role and header.

    Columns: path, file_name, role, selected, header, size_bytes, modified_at.
    """
    folder = input_dir.rstrip("/") + "/"
    name = F.substring_index(F.col("path"), "/", -1)
    top = listing.where(
        F.col("path").startswith(folder)
        & ~F.substring(F.col("path"), len(folder) + 1, 1 << 30).contains("/")
        & F.col("path").endswith(".csv")
    ).withColumn("file_name", name)
    role = (
        F.when(F.col("file_name").contains(FLOW_NAME_MARK), ROLE_FLOWS)
        .when(F.col("file_name").contains(COUNTRY_NAME_MARK), ROLE_COUNTRIES)
        .when(F.col("file_name").contains(PRODUCT_NAME_MARK), ROLE_PRODUCTS)
        .otherwise(ROLE_OTHER)
    )
    top = top.withColumn("role", role)
    # The first lookup file of each lookup role, in code-point order of its name.
    first = (
        top.where(F.col("role").isin(ROLE_COUNTRIES, ROLE_PRODUCTS))
        .groupBy("role").agg(F.min("file_name").alias("_first"))
    )
    out = top.join(F.broadcast(first), "role", "left")
    selected = (F.col("role") == ROLE_FLOWS) | F.coalesce(F.col("file_name") == F.col("_first"), F.lit(False))
    header = F.col("header") if "header" in listing.columns else F.lit(None).cast("string")
    return out.select(
        "path", "file_name", "role", selected.alias("selected"), header.alias("header"),
        "size_bytes", "modified_at",
    )


def catalog_files(listing: DataFrame, input_dir: str) -> DataFrame:
    """Role of each top-level CSV file: path, file_name, role, selected."""
    return file_listing(listing, input_dir).select("path", "file_name", "role", "selected")


def require_lookups(catalog: DataFrame) -> dict[str, str]:
    """Paths of the selected country and product files; an error when one is missing."""
    rows = (
        catalog.where(F.col("selected") & F.col("role").isin(ROLE_COUNTRIES, ROLE_PRODUCTS))
        .select("role", "path").collect()
    )
    found = {r["role"]: r["path"] for r in rows}
    for role in (ROLE_COUNTRIES, ROLE_PRODUCTS):
        if role not in found:
            raise MissingLookup(f"no {role} lookup file in the input folder")
    return found
