"""Label clean flows with exporter, importer and product.

All three are left outer equi-joins against small lookups, so each lookup is
broadcast (after a row-count check) and the flow rows stay where they are:
the whole enrichment is one narrow stage with no shuffle of the facts.
Lookup keys are never deduplicated -- a key listed twice multiplies the
joined rows, exactly as the lookup says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflows.runtime import small_side
from tradeflows.schema import (
    COUNTRY_KEY, COUNTRY_LABELS, ENRICHED_COLUMNS, FLOW_COLUMNS, PRODUCT_KEY, PRODUCT_LABEL, ROW_ID, check_names,
)

ROLES = ("exporter", "importer")


def _role_names(role: str) -> dict[str, str]:
    names = {c: f"{role}_{c.split('_', 1)[1]}" for c in COUNTRY_LABELS}
    if role == "importer":
        names[COUNTRY_KEY] = "country_code_importer"
    return names


def _check_clash(left: DataFrame, right: DataFrame) -> None:
    clash = sorted(set(left.columns) & set(right.columns))
    if clash:
        raise ValueError(f"column name clash in lookup join: {clash[0]}")


def country_role(countries: DataFrame, role: str, taken: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The country lookup with its columns named for ``role``.

    Exporter labels become exporter_name, exporter_iso2, exporter_iso3 and the
    key stays country_code; importer labels become importer_* and the key
    country_code_importer.  Labels absent from the lookup are skipped.  Other columns keep
    their names, except that an importer's get the ending _importer where the
    flows have a column of that name (``taken``), as after the exporter's join.
    """
    if role not in ROLES:
        raise ValueError(f"unknown country role: {role}")
    names = {k: v for k, v in _role_names(role).items() if k in countries.columns}
    if role == "importer":
        names |= {c: f"{c}_importer" for c in countries.columns if c in taken and c not in (COUNTRY_KEY, *COUNTRY_LABELS)}
    return countries.withColumnsRenamed(names)


def role_columns(countries: DataFrame) -> DataFrame:
    """Both roles of the lookup stacked: role, code, name, iso2, iso3."""
    def label(c):
        return F.col(c) if c in countries.columns else F.lit(None).cast("string")
    parts = [
        countries.select(
            F.lit(role).alias("role"), F.col(COUNTRY_KEY).alias("code"),
            *[label(c).alias(c.split("_", 1)[1]) for c in COUNTRY_LABELS],
        )
        for role in ROLES
    ]
    return parts[0].unionByName(parts[1])


def join_exporter(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join on i = country_code, adding exporter_name, exporter_iso2, exporter_iso3."""
    lookup = country_role(countries, "exporter")
    _check_clash(flows, lookup)
    return flows.join(small_side(lookup), F.col("i") == F.col(COUNTRY_KEY), "left")


def join_importer(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join on j = country_code, adding country_code_importer and importer_* labels."""
    lookup = country_role(countries, "importer", flows.columns)
    _check_clash(flows, lookup)
    return flows.join(small_side(lookup), F.col("j") == F.col("country_code_importer"), "left")


def join_product(flows: DataFrame, products: DataFrame) -> DataFrame:
    """Left join on k = code as exact text (no padding), adding code and description."""
    lookup = products.withColumn(PRODUCT_KEY, F.col(PRODUCT_KEY).cast("string"))
    _check_clash(flows, lookup)
    return flows.join(small_side(lookup), F.col("k") == F.col(PRODUCT_KEY), "left")


def enriched_columns(flows: DataFrame, countries: DataFrame, products: DataFrame) -> list[str]:
    """Names of the enriched columns in output order, each table's other columns after those it always has.

    Fails, naming the column, when two tables bring the same name and no role tells them apart.
    """
    def others(table: DataFrame, known: tuple[str, ...]) -> list[str]:
        return [c for c in table.columns if c not in known]

    of_country = others(countries, (COUNTRY_KEY, *COUNTRY_LABELS))
    names = [*ENRICHED_COLUMNS[:6], *others(flows, (*ROW_ID, *FLOW_COLUMNS)), *ENRICHED_COLUMNS[6:10], *of_country,
             *ENRICHED_COLUMNS[10:14], *[f"{c}_importer" for c in of_country], *ENRICHED_COLUMNS[14:],
             *others(products, (PRODUCT_KEY, PRODUCT_LABEL))]
    check_names(names)
    return names


def enrich_flows(clean: DataFrame, countries: DataFrame, products: DataFrame, keep: tuple = ()) -> DataFrame:
    """The sixteen enriched columns, the tables' other ones among them, and any ``keep`` columns of ``clean`` at the end.

    Clean flows are joined to exporter, importer and product labels in turn;
    a flow without a match keeps null labels.
    """
    names = enriched_columns(clean, countries, products)
    base = clean.drop(*[c for c in ROW_ID if c not in keep])
    out = join_product(join_importer(join_exporter(base, countries), countries), products)
    return out.select(*[F.col(f"`{c}`") for c in names], *keep)


def unmatched_codes(clean: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Flow codes that find no label, with their row count and value.

    One scan: each flow contributes its exporter, importer and product code,
    which are aggregated per (kind, code) with map-side combining before any
    shuffle, and only then compared with the lookups.
    """
    per_code = clean.select(
        F.inline(F.array(
            F.struct(F.lit("exporter").alias("kind"), F.col("i").cast("string").alias("code"), F.col("v").alias("v")),
            F.struct(F.lit("importer").alias("kind"), F.col("j").cast("string").alias("code"), F.col("v").alias("v")),
            F.struct(F.lit("product").alias("kind"), F.col("k").alias("code"), F.col("v").alias("v")),
        ))
    ).groupBy("kind", "code").agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("total_value"))
    known = countries.select(F.col(COUNTRY_KEY).cast("string").alias("_known"))
    known = known.select(F.lit("exporter").alias("_kind"), "_known").unionByName(
        known.select(F.lit("importer").alias("_kind"), "_known")
    ).unionByName(
        products.select(F.lit("product").alias("_kind"), F.col(PRODUCT_KEY).cast("string").alias("_known"))
    ).distinct()
    cond = (F.col("kind") == F.col("_kind")) & (F.col("code") == F.col("_known"))
    return per_code.join(small_side(known), cond, "left_anti").select(
        "kind", "code", F.col("rows").cast("bigint").alias("rows"), F.col("total_value").cast("double"),
    )


def duplicate_lookup_keys(countries: DataFrame, products: DataFrame) -> DataFrame:
    """Lookup keys listed more than once: lookup, code (as text), copies."""
    def dups(df, name, key):
        return (
            df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("lookup"), F.col(key).cast("string").alias("code"), "copies")
        )
    return dups(countries, "countries", COUNTRY_KEY).unionByName(dups(products, "products", PRODUCT_KEY))
