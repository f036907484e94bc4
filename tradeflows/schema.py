"""Column names, fixed texts and defaults shared by every job."""

from pyspark.sql import types as T

# Flow columns: year, exporter code, importer code, product code, value, quantity.
FLOW_KEYS = ("t", "i", "j", "k")
INTEGER_KEYS = ("t", "i", "j")
MEASURES = ("v", "q")
FLOW_COLUMNS = FLOW_KEYS + MEASURES

# Row identity of a flow: the file it came from and its line in that file.
ROW_ID = ("file_name", "line_no")

# Text that means "missing" in a flow file, matched exactly (case included)
# after trimming spaces: the default missing-value tokens of pandas' CSV reader.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# An integer is an optional sign and decimal digits.  Unlike '$', '\z' does not
# match before a line break at the end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A number adds an optional point, fraction and exponent: 12, 12.5, .5, 1.2346e+03.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# File roles, recognised by a fragment of the file name.
ROLE_FLOWS, ROLE_COUNTRIES, ROLE_PRODUCTS, ROLE_OTHER = "flows", "countries", "products", "other"
FLOW_NAME_MARK = "BACI_HS"
COUNTRY_NAME_MARK = "country_codes"
PRODUCT_NAME_MARK = "product_codes"

# Lookup columns.
COUNTRY_KEY = "country_code"
COUNTRY_LABELS = ("country_name", "country_iso2", "country_iso3")
PRODUCT_KEY = "code"
PRODUCT_LABEL = "description"

# The sixteen columns of an enriched flow, in output order.
ENRICHED_COLUMNS = (
    "t", "i", "j", "k", "v", "q",
    "country_code", "exporter_name", "exporter_iso2", "exporter_iso3",
    "country_code_importer", "importer_name", "importer_iso2", "importer_iso3",
    "code", "description",
)

ENRICHED_SCHEMA = T.StructType([
    T.StructField("t", T.LongType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("k", T.StringType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("q", T.DoubleType()),
    T.StructField("country_code", T.LongType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("exporter_iso2", T.StringType()),
    T.StructField("exporter_iso3", T.StringType()),
    T.StructField("country_code_importer", T.LongType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("importer_iso2", T.StringType()),
    T.StructField("importer_iso3", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Raw flow rows: text bound to columns by header name, plus row identity.
RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
] + [T.StructField(c, T.StringType()) for c in FLOW_COLUMNS])

# Stratum of the stratified sample: year, exporter, importer.
STRATA = ("t", "i", "j")

# What the sample's hash reads of an enriched flow: the flow's file and line
# and the lookup rows it matched.  Long product descriptions are left out;
# product codes are unique, so they tell no two copies of a flow apart.
SAMPLE_HASH_COLUMNS = ROW_ID + tuple(c for c in ENRICHED_COLUMNS if c != "description")

# Headers of the summary file, left to right; one header appears twice.
SUMMARY_HEADER = (
    "Country", "Total Trade Value", "Product Code", "Product Description",
    "Total Trade Value", "Year", "Total Trade Volume", "Metric", "Value",
)
# Labels of the three headline figures, in report order.
METRIC_LABELS = ("Total Trade Value", "Unique Countries", "Unique Products")

# Output formats the batch writes.
FORMATS = ("parquet", "feather", "csv")
DEFAULT_FRACTION = 0.01
TOP_N = 10
PRODUCT_CODE_WIDTH = 6


def check_names(names) -> None:
    """An error that names the first column whose name, but for its case, is taken already."""
    taken: dict[str, str] = {}
    for name in names:
        if name.lower() in taken:
            raise ValueError(f"column name clash: {name!r} and {taken[name.lower()]!r}")
        taken[name.lower()] = name
