"""Column expressions used by the jobs; all run inside Spark's generated code."""

from tradeflows.functions.text import (
    is_missing_token,
    missing_to_null,
    parse_integer,
    parse_number,
    is_bad_integer,
    is_bad_number,
    pad_code,
    header_columns,
    year_in_file_name,
    strip_extension,
)

__all__ = [
    "is_missing_token", "missing_to_null", "parse_integer", "parse_number",
    "is_bad_integer", "is_bad_number", "pad_code", "header_columns",
    "year_in_file_name", "strip_extension",
]
