"""Parsing of raw flow text into typed values, as Spark column expressions.

Flow files are dirty: values carry padding, missing values are spelled in
many ways, and a few fields hold text no number type can take.  These helpers
keep that logic in one place and inside whole-stage code generation (no
Python runs per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflows.schema import INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN, PRODUCT_CODE_WIDTH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c) -> Column:
    """True when the space-trimmed text is a missing token; null for null."""
    return F.trim(_col(c)).isin(*MISSING_TOKENS)


def missing_to_null(c) -> Column:
    """Trimmed text, or null when it is a missing token (null stays null)."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*MISSING_TOKENS), t)


def parse_integer(c) -> Column:
    """BIGINT when the trimmed text is a sign and digits, else null.

    No missing token consists of digits, so the pattern alone rules them out.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_number(c) -> Column:
    """DOUBLE when the trimmed text is a decimal number, else null.

    No missing token (NaN included) matches the number pattern.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_integer(c) -> Column:
    """True when the text does not give an integer: missing, null or malformed."""
    return parse_integer(c).isNull()


def is_bad_number(c) -> Column:
    """True when the text is present, not a missing token, and not a number."""
    t = F.trim(_col(c))
    return _col(c).isNotNull() & ~t.rlike(NUMBER_PATTERN) & ~t.isin(*MISSING_TOKENS)


def pad_code(c, width: int = PRODUCT_CODE_WIDTH) -> Column:
    """Left-pad an all-digit code shorter than ``width`` with zeros; others unchanged."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z") & (F.length(col) < width), F.lpad(col, width, "0")).otherwise(col)


# A quote encloses a field only at its beginning; anywhere else in a field it is text.
_ENCLOSED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_ENCLOSED}[^,]*+|[^",][^,]*+|)'


def ends_inside_quotes(text) -> Column:
    """Whether CSV text that begins with a new field ends within an enclosed one that goes on."""
    return _col(text).rlike(rf'^(?:{_FIELD},)*+"[^"]*+(?:""[^"]*+)*+\z')


def csv_fields(record) -> Column:
    """The fields of a CSV record as an array of text, enclosing quotes removed and doubled ones halved."""
    c = _col(record)
    # The comma put before the record makes every field begin with one.
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(rf",({_ENCLOSED}[^,]*+|[^,]*+)"), F.lit(1))

    def plain(x: Column) -> Column:
        enclosed = F.regexp_extract(x, f"^{_ENCLOSED}", 0)
        inner = F.replace(F.substring(enclosed, F.lit(2), F.length(enclosed) - 2), F.lit('""'), F.lit('"'))
        return F.when(x.startswith('"'), F.concat(inner, F.substring(x, F.length(enclosed) + 1, F.length(x)))).otherwise(x)

    return F.when(c.contains('"'), F.transform(raw, plain)).otherwise(F.split(c, ","))


def header_columns(header) -> Column:
    """The column names of a CSV header line, as an array of trimmed names."""
    return F.transform(csv_fields(header), lambda x: F.trim(x))


def year_in_file_name(file_name) -> Column:
    """The four digits after ``_Y`` in a flow file name, as BIGINT (null if none)."""
    y = F.regexp_extract(_col(file_name), r"_Y([0-9]{4})", 1)
    return F.when(y != "", y.cast("bigint"))


def strip_extension(path) -> Column:
    """``path`` without the text from the last '.' of its last part.

    A dot that begins the last part is not an extension: ``/a/.flows`` stays,
    ``x.tar.gz`` gives ``x.tar``, and dots in folder names are left alone.
    """
    p = _col(path)
    last = F.substring_index(p, "/", -1)
    head = F.substring(p, F.lit(1), F.length(p) - F.length(last))
    from_end = F.locate(".", F.reverse(last))  # 1-based position of the last dot from the end, 0 if none
    dot_index = F.length(last) - from_end  # 0-based index of the last dot in ``last``
    stem = F.substring(last, F.lit(1), dot_index)
    return F.when((from_end == 0) | (dot_index == 0), p).otherwise(F.concat(head, stem))
