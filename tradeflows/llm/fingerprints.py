"""Fingerprints of texts: every hash of a word shingle that lies below a fixed share of all hashes.

The threshold is the same for every text, so a fingerprint grows with its text, the
fingerprint of several texts together is the union of theirs, and a short text can be
found within a very long one.  All functions take and return columns and run
inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

WORDS = 5
# A quarter of the shingles leaves about 60 hashes for a text of 250 words.
SHARE = 0.25
# Hashes are kept to this many bits, nine hexadecimal digits.
HASH_BITS = 36


def _bind(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), build)[0]


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words of a text, in its order.

    Words are runs of characters other than white space, in lower case.  A text with fewer words
    has them all as its one shingle; a text without words, or null, has none.
    """
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))

    def shingles(found: Column) -> Column:
        first = F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0)))
        # A missing word beyond the end adds nothing to a hash.
        return F.transform(first, lambda k: F.shiftrightunsigned(
            F.xxhash64(*[F.get(found, k + step) for step in range(words)]), 64 - HASH_BITS))

    return F.when(plain != "", _bind(F.split(plain, rf"[{WHITE_SPACE}]+"), shingles)).otherwise(F.array().cast("array<bigint>"))


def fingerprint(text: Column, words: int = WORDS, share: float = SHARE) -> Column:
    """The distinct shingle hashes below ``share`` of all possible ones, ascending (``array<bigint>``).

    Equal texts have equal fingerprints.  A text whose hashes all lie above the threshold keeps its
    smallest one, so that only texts without words have empty fingerprints.
    """
    limit = int(share * 2 ** HASH_BITS)

    def below(hashes: Column) -> Column:
        kept = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
        return _bind(kept, lambda found: F.when((F.size(found) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(found))

    return _bind(shingle_hashes(text, words), below)


def merged(first: Column, second: Column) -> Column:
    """The fingerprint of two texts taken together."""
    return F.array_sort(F.array_union(first, second))


def _shared(first: Column, second: Column) -> Column:
    return F.size(F.array_intersect(first, second))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, however long it is; 1 for an empty ``part``."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(_shared(part, whole) / F.size(part))


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of common shingles in the average size of both sets; 1 for two empty ones."""
    sizes = F.size(first) + F.size(second)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(2.0 * _shared(first, second) / sizes)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text, nine hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")
