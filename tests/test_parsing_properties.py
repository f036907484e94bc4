"""Typed parsing of flow text agrees with a plain Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflows.functions.text import (
    is_bad_number, is_missing_token, missing_to_null, pad_code, parse_integer, parse_number,
)
from tradeflows.schema import MISSING_TOKENS

# Text fragments made up to look like dirty flow fields.
PIECES = ["0", "7", "12", "010121", "-", "+", ".", "e", "E", "3", " ", "  ", "NA", "NaN", "nan", "null",
          "#N/A", "1.#IND", ",", "a", "oops", "1e5", "2.5", "n/a", "", "\n", "\r"]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=4).map("".join))


def expected(text):
    if text is None:
        return None, None, None, False, False
    t = text.strip(" ")
    missing = t in MISSING_TOKENS
    as_int = int(t) if re.fullmatch("[+-]?[0-9]+", t) and -2**63 <= int(t) < 2**63 else None
    as_num = float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None
    bad_num = not missing and as_num is None
    return (None if missing else t), as_int, as_num, bad_num, missing


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsing_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(
        missing_to_null("x"), parse_integer("x"), parse_number("x"),
        F.coalesce(is_bad_number("x"), F.lit(False)), F.coalesce(is_missing_token("x"), F.lit(False)),
    ).collect()
    for v, row in zip(values, got):
        assert tuple(row) == expected(v), v


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789ab", max_size=8)), min_size=1, max_size=30))
def test_padding_only_touches_short_digit_codes(spark, codes):
    got = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "k string").select(pad_code("k")).collect()]
    for c, g in zip(codes, got):
        want = c.zfill(6) if c is not None and c.isdigit() and len(c) < 6 else c
        assert g == want
