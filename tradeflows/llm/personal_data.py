"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>"

# Kinds that need no context; in the order in which spans of one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "national_id")
KINDS = BASE_KINDS + EXTRA_KINDS

# Possessive quantifiers keep long runs of digits linear: a run that fails as a
# whole fails from each later digit as well.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++|[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++|[0-9]")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an account number by its country code.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# A kind's likelihood without context, and the words that raise it when they
# stand within CONTEXT characters before the span or after it.
CONTEXT = 40
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "credit", "visa", "payment", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "llamar"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "national_id": ("ssn", "social security", "tax id", "national id"),
}
_CONTEXT = {kind: re.compile("|".join(rf"\b{word}" for word in words), re.I) for kind, words in CONTEXT_WORDS.items()}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's check digits hold: letters as 10 to 35, remainder 1 by 97."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every match spans one '@'; starting from it keeps long words linear.
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", max(free, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        parts = found[0].split(".")
        if len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts):
            yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if 14 <= found.end() - found.start() <= 37:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    found = _IBAN.search(text)
    while found:
        start, end = found.span()
        length = _IBAN_LENGTHS.get(text[start:start + 2])
        if length:
            # Upper-case words and numbers that follow are not part of it.
            while end > start and end - start - text.count(" ", start, end) > length:
                end = text.rfind(" ", start, end)
        number = text[start:end].replace(" ", "")
        right = len(number) == (length or len(number)) and mod97(number)
        if right:
            yield start, end
        found = _IBAN.search(text, end if right else start + 1)


def _national_ids(text: str) -> Iterator[tuple[int, int]]:
    # Area, group and serial numbers of zero, and areas 666 and 900 up, are never given out.
    for found in _NATIONAL_ID.finditer(text):
        area, group, serial = found[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield found.span()


FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones, _ibans, _national_ids)))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in a text, by start, then kind.

    Ends are exclusive and places count code points.  The score starts from the
    kind's prior likelihood and moves half of the way to one when a word that
    belongs to the kind stands nearby.
    """
    spans = []
    for order, (kind, finder) in enumerate(FINDERS.items()):
        for start, end in finder(text):
            near = text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT]
            score = PRIOR[kind] + (1 - PRIOR[kind]) / 2 * bool(_CONTEXT[kind].search(near))
            spans.append((start, order, kind, end, score))
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(spans)]


_MARKS = re.compile(r"[0-9@]")


def _find_batches(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        found = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            # All kinds hold a digit or an '@'.
            spans = find_spans(text) if _MARKS.search(text) else []
            found.append([dict(zip(("kind", "start", "end", "score"), span)) for span in spans])
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row of ``docs``.

    Kinds are ``email``, ``ip``, ``card`` (Luhn digit right), ``phone``, ``iban``
    (remainder by 97 right) and ``national_id``.  A null text counts as empty
    and has no spans.
    """
    return docs.select("doc_id", "text").mapInArrow(_find_batches, SPAN_SCHEMA)
