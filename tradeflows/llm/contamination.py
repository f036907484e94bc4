"""Benchmark items that occur in documents, also with words changed, added or left out.

An item of m words may differ from a passage by a budget of k word edits.  Cut
into k + 1 pieces, at least one piece then stands in the passage unchanged.
Pieces are looked up by hash in the words of each document, and only around a
hit is the edit distance computed, with Myers' bit-parallel method.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflows.llm.words import byte_table, hash_shingles, hash_words, slices
from tradeflows.runtime import stage_table

# Words are compared without case and punctuation.
TABLE = byte_table("\t\n\x0b\f\r !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
# Benchmark text held by a task at once, and what an item counts beside its text.
BLOCK_BYTES, ITEM_BYTES = 16 << 20, 100
MATCH_TYPE = "array<struct<item_id:long,distance:int,end_word:int>>"


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least number of edits that turn ``pattern`` into some stretch of ``text``, and where the first such stretch ends.

    Myers' algorithm: the differences between neighbouring cells of one column
    of the distance table are the bits of two whole numbers.
    """
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(pattern):
        places[word] |= 1 << k
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, word in enumerate(text, 1):
        equal = places.get(word, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal & full
        if distance < best:
            best, end = distance, at
    return best, end


class ItemIndex:
    """Pieces of all benchmark items by their number of words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        words, cuts = hash_words(pa.array([text for _, text in items], pa.string()), TABLE)
        self.items, pieces = [], defaultdict(list)
        for (item_id, _), start, stop in zip(items, cuts, cuts[1:]):
            item = words[start:stop]
            if not len(item):
                continue
            budget = int(error_rate * len(item))
            edges = np.linspace(0, len(item), budget + 2).astype(int)
            for a, b in zip(edges, edges[1:]):
                pieces[int(b - a)].append((int(hash_shingles(item[a:b], int(b - a))[0]), len(self.items), int(a)))
            self.items.append((item_id, item.tolist(), budget))
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            self.pieces[length] = np.array([piece[0] for piece in found], np.uint64), [piece[1:] for piece in found]

    def matches(self, words: np.ndarray, cuts: np.ndarray) -> dict[int, list[dict]]:
        """For each text with a match: its items, each once at its best place."""
        windows = set()
        for length, (keys, places) in self.pieces.items():
            hashes = hash_shingles(words, length)
            first = np.searchsorted(keys, hashes)
            for at in np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == hashes):
                k = int(first[at])
                text = int(np.searchsorted(cuts, at, side="right")) - 1
                while k < len(keys) and keys[k] == hashes[at]:
                    windows.add((text, places[k][0], int(at) - places[k][1]))
                    k += 1
        found: dict[int, dict[int, dict]] = defaultdict(dict)
        for text, item, start in sorted(windows):
            item_id, pattern, budget = self.items[item]
            begin, stop = max(int(cuts[text]), start - budget), min(int(cuts[text + 1]), start + len(pattern) + budget)
            known = found[text].get(item_id) if text in found else None
            if known and known["distance"] == 0 or stop - begin < len(pattern) - budget:
                continue
            distance, end = best_match(pattern, words[begin:stop].tolist())
            if distance <= budget and (not known or distance < known["distance"]):
                found[text][item_id] = {"item_id": item_id, "distance": distance, "end_word": begin + end - int(cuts[text])}
        return {text: list(items.values()) for text, items in found.items()}


def _matches(rows: list[tuple[int, str]], error_rate: float):
    """A function of a text column giving the items ``rows`` that occur in each text."""
    index = ItemIndex(rows, error_rate)

    @F.arrow_udf(MATCH_TYPE)
    def matches(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, part in slices(texts.cast(pa.string()).fill_null("")):
            for text, found in index.matches(*hash_words(part, TABLE)).items():
                out[first + text] = found
        kind = pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end_word", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return matches


def benchmark_blocks(items: DataFrame, error_rate: float) -> Iterator[Callable[[str], Column]]:
    """Functions of a text column that together find all ``items``, each holding about ``BLOCK_BYTES`` of their text.

    Only one block at a time is read and sent to the tasks.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    stored = items.agg(F.coalesce(F.sum(F.octet_length("text") + ITEM_BYTES), F.lit(0))).first()[0]
    blocks = max(1, ceil(stored / BLOCK_BYTES))
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield _matches(sorted((row["item_id"], row["text"]) for row in chosen.collect()), error_rate)


def find_contamination(docs: DataFrame, items: DataFrame, error_rate: float = 0.2) -> DataFrame:
    """``doc_id, item_id, distance, end_word`` of each benchmark item in each document.

    ``items`` has ``item_id, text``.  An item occurs if at most ``error_rate`` of its
    words, rounded down, differ; one of a few words therefore has to occur
    unchanged, and one of a single word is found in every text with that word.  Items without
    a word match nothing, nor do null and empty texts.  ``distance`` counts the word
    edits between the item and the passage, ``end_word`` the document's words up to the end
    of the passage.

    Most benchmarks fit into one block and take one pass over the documents; a larger
    one takes a pass for each block.
    """
    parts: list[DataFrame] = []
    for matches in benchmark_blocks(items, error_rate):
        parts[-1:] = [stage_table(part, "matches") for part in parts[-1:]]
        parts.append(docs.select("doc_id", F.explode(matches("text")).alias("match")).select("doc_id", "match.*"))
    return reduce(DataFrame.union, parts)


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = 0.2) -> DataFrame:
    """Rows of ``docs`` in whose text no benchmark item occurs (see ``find_contamination``)."""
    kept = None
    for matches in benchmark_blocks(items, error_rate):
        kept = (docs if kept is None else stage_table(kept, "clean-texts")).where(F.size(matches("text")) == 0)
    return kept
