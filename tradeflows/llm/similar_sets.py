"""Documents whose sets of word shingles are similar: an exact Jaccard join and its connected components.

Two sets that are similar enough differ in at most h elements.  If all possible
elements are dealt into more than h segments by hash, at least one segment holds
the same elements in both sets, so it is enough to compare sets that agree in a
segment.  Sizes of similar sets are close, so h and the segments are fixed for
each band of sizes.

Candidates are compared exactly.  Of a bucket of sets that agree in a segment,
each is first compared with the smallest document only; near copies are connected
after that, and only pairs that are still apart are compared as well.  Pairs whose
sizes or sketches show that they differ too much are never compared.

A bucket may hold a large part of all documents.  Those that a sample shows to be
crowded are dealt into parts before they are grouped, and pairs within a large
bucket are looked for in blocks of bounded size, so no task gets a bucket whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import blake2b
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflows.llm.components import connected_components
from tradeflows.llm.exact_dedup import WHITE_SPACE, frequent_groups, group_copies
from tradeflows.llm.words import byte_table, hash_shingles, hash_words, mix, slices
from tradeflows.runtime import small_side, stage_table

TABLE = byte_table(WHITE_SPACE)

# Assumptions of the cost estimate: each document meets this many others that
# share this part of its shingles without being similar, and comparing two
# documents costs as much as shuffling this many index rows.
NEIGHBOURS, SHARED, COMPARISON_ROWS = 2, 0.3, 100

# Parts of a crowded bucket, and about how many documents of a bucket are paired at once.
PARTS, BLOCK = 100, 2_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has them all as its one shingle; one
    without words, or null, has none.
    """
    for _, part in slices(texts.cast(pa.string()).fill_null("")):
        hashes, cuts = hash_words(part, TABLE)
        for start, stop in zip(cuts, cuts[1:]):
            yield np.unique(hash_shingles(hashes[start:stop], min(words, max(1, stop - start))))


@dataclass(frozen=True)
class Segments:
    """How sets of one size band are dealt into segments.

    ``exact`` segments are indexed by their elements; ``loose`` ones also by
    their elements without any one of them, so they still agree when they differ
    by one element, and count twice.  Subsets with up to ``tiny`` elements that are
    not common are shared by too many sets to be indexed; ``spare`` more segments
    than needed make up for them.
    """

    exact: int
    loose: int
    tiny: int
    spare: int


def _poisson(mean: float, most: int) -> float:
    term = total = exp(-mean)
    for k in range(1, most + 1):
        term *= mean / k
        total += term
    return total


@lru_cache(maxsize=None)
def allocate(size: int, differences: int) -> Segments:
    """The cheapest segments for sets of about ``size`` elements that may differ in ``differences``.

    The cost counts index rows, and comparisons of documents that agree in a
    segment by chance because they share a passage.
    """
    meeting = NEIGHBOURS * COMPARISON_ROWS
    options = []
    for tiny in (0, 1):
        for loose in {k * (differences + 1) // 16 for k in range(9)}:
            for spare in (0, 1, 2, 3, 5, 8, 12, 18, 27, 40, 60, 90, 135, 200):
                exact = max(0, differences + 1 + spare - 2 * loose)
                mean = size / (exact + loose)
                missed = exact * _poisson(mean, tiny) + 2 * loose * _poisson(mean, tiny + 1)
                apart = exp(-2 * mean * (1 - SHARED))
                chance = (exact + loose * (1 + 2 * mean * (1 - SHARED))) * apart * (1 - _poisson(mean * SHARED, tiny))
                # Sets that lack indexed subsets fall back on tiny ones, which many others have.
                fallback = COMPARISON_ROWS * (exact + loose) * (1 - _poisson(missed, spare))
                cost = exact + loose * (1 + mean) + meeting * chance + fallback
                options.append((cost, exact, loose, tiny, spare))
    return Segments(*min(options)[1:])


@lru_cache(maxsize=None)
def size_band(band: int, percent: int) -> tuple[int, int, int]:
    """Smallest and largest size of a band, and in how many elements a set of it and a similar, larger one may differ.

    A set similar to a smaller one lies in the same band or the next.
    """
    low = 1 if band == 0 else size_band(band - 1, percent)[1] + 1
    high = low * 100 // percent
    return low, high, (100 - percent) * (high + high * 100 // percent) // (100 + percent)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` stand in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set is indexed; similar, different sets have one in common.

    ``common`` (sorted) are shingles that many documents share.
    """
    rare = ~among(shingles, common)
    band = 0
    while size_band(band, percent)[1] < len(shingles):
        band += 1
    keys = []
    for scheme in (band - 1, band) if band else (band,):
        low, high, differences = size_band(scheme, percent)
        if not differences or not len(shingles):
            continue
        plan = allocate((low + high) // 2, differences)
        count = plan.exact + plan.loose
        spread = mix(shingles ^ np.uint64(scheme + 1))
        segment = ((spread >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        sizes = np.bincount(segment[rare], minlength=count)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, segment, spread)
        # The last segments are the loose ones; each element taken out gives one more subset.
        taken = segment >= plan.exact
        places = np.concatenate([np.arange(count), segment[taken]])
        values = np.concatenate([sums, sums[segment[taken]] - spread[taken]])
        left = np.concatenate([sizes, sizes[segment[taken]] - rare[taken]])
        named = mix(values + mix((places << 20 | scheme << 1).astype(np.uint64)))
        keys.append(named[left > plan.tiny])
        weights = np.where(np.arange(count) < plan.exact, 1, 2)
        if weights[sizes < plan.tiny + weights].sum() > plan.spare:
            # Sets with unusually many tiny subsets find each other through these.
            keys.append(mix(named[left <= plan.tiny]))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls on each of 512 bits; two sketches differ in no more bits than their sets in elements."""
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


SKETCH = [f"bits{k}" for k in range(8)]
SET_SCHEMA = "doc_id long, digest string, n_points long, " + ", ".join(f"{name} long" for name in SKETCH)


def _set_batches(batches, words: int):
    for batch in batches:
        # Workers go on from task to task; memory that the work before took is given back first.
        pa.default_memory_pool().release_unused()
        sketches, digests, sizes = [], [], []
        for found in shingle_sets(batch.column("text"), words):
            sketches.append(sketch(found))
            digests.append(blake2b(found.tobytes(), digest_size=16).hexdigest())
            sizes.append(len(found))
        if sizes:
            yield pa.record_batch([batch.column("doc_id"), pa.array(digests), pa.array(sizes, pa.int64()),
                                   *map(pa.array, np.array(sketches).T.copy())], ["doc_id", "digest", "n_points", *SKETCH])


def _key_batches(batches, words: int, percent: int, common: np.ndarray, crowded: np.ndarray):
    for batch in batches:
        texts, doc_ids = batch.column("text"), batch.column("doc_id")
        for first, part in slices(texts.cast(pa.string()).fill_null("")):
            keys = [index_keys(found, common, percent) for found in shingle_sets(part, words)]
            places = np.repeat(np.arange(first, first + len(part)), [len(found) for found in keys])
            keys, owners = np.concatenate(keys), doc_ids.take(pa.array(places))
            parts = np.zeros(len(keys), np.int8)
            split = among(keys, crowded)
            parts[split] = mix(owners.to_numpy()[split].astype(np.uint64)) % np.uint64(PARTS) + np.uint64(1)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(parts), owners], ["key", "part", "doc_id"])


def sample_documents(docs: DataFrame, size: int = 5_000) -> DataFrame:
    """About ``size`` documents, the same ones each time, that show which shingles and buckets are frequent.

    They only steer how the work is divided: any choice gives the same links.
    """
    rate = min(1.0, size / max(1, docs.count()))
    return stage_table(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * (1 << 30)), "sampled-texts")


def frequent_hashes(sample: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], fewest: int = 10,
                    most: int = 100_000) -> np.ndarray:
    """Those of the distinct ``hashes`` of each sampled text that at least ``fewest`` texts have, sorted."""
    def explode(batches):
        for batch in batches:
            for found in hashes(batch.column("text")):
                yield pa.record_batch([pa.array(found.view(np.int64))], ["hash"])

    counts = sample.select("text").mapInArrow(explode, "hash long").groupBy("hash").count()
    found = counts.where(F.col("count") >= fewest).orderBy(F.desc("count"), "hash").limit(most).collect()
    return np.sort(np.array([row["hash"] for row in found], np.int64).view(np.uint64))


def may_be_similar(left: str, right: str, percent: int):
    """Whether sizes and sketches of two aliased rows of sets leave room for a link."""
    sizes = F.col(f"{left}.n_points"), F.col(f"{right}.n_points")
    differing = sum(F.bit_count(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))) for name in SKETCH)
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            & (differing * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))


def linked_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents whose shingle sets are similar, by comparing their whole texts."""
    @F.arrow_udf("struct<shared:int,united:int>")
    def overlap(first: pa.Array, second: pa.Array) -> pa.Array:
        counts = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y))
                  for x, y in zip(shingle_sets(first, words), shingle_sets(second, words))]
        return pa.array([{"shared": shared, "united": total - shared} for shared, total in counts],
                        pa.struct([("shared", pa.int32()), ("united", pa.int32())]))

    pairs = stage_table(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stage_table(docs.join(small_side(needed), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(first, "a").join(second, "b").select("a", "b", overlap("text_a", "text_b").alias("sizes"))
    return stage_table(compared.where(F.col("sizes.shared") * 100 >= F.col("sizes.united") * percent).select("a", "b"), "links")


def pairs_apart(placed: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` of one bucket and different components that may be similar.

    ``placed`` has ``key, b, component`` and the features of each document, ``sizes`` the
    ``key, count`` of each bucket with more than ``BLOCK`` documents.  Such a bucket is dealt into
    blocks, and each two blocks meet under a key of their own.
    """
    def pairs(left: DataFrame, right: DataFrame, on: list[str], apart: str) -> DataFrame:
        return (
            left.alias("x").join(right.alias("y"), on).where(F.expr(apart) & may_be_similar("x", "y", percent))
            .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b"))
        )

    sizes = small_side(sizes)
    usual = placed.join(sizes, "key", "left_anti")
    blocks = placed.join(sizes, "key").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("b"), "blocks"))
    first = blocks.withColumn("i", F.col("block")).withColumn("j", F.explode(F.sequence("block", F.col("blocks") - 1)))
    second = blocks.withColumn("j", F.col("block")).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), "block")))
    return pairs(usual, usual, ["key"], "x.component < y.component").union(
        pairs(first, second, ["key", "i", "j"], "x.component != y.component")).distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs``.

    Words are runs of characters other than white space, with A-Z in lower case.
    Documents are linked when ``100 * shared >= percent * united`` holds for their
    sets of distinct shingles of ``words`` words; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Documents without words, null texts among
    them, are linked with nothing.  Rows without a ``doc_id`` stay alone with a null
    component.  A repeated ``doc_id`` should repeat its text.
    """
    docs = docs.select("doc_id", "text")
    sets = stage_table(docs.mapInArrow(partial(_set_batches, words=words), SET_SCHEMA), "shingle-sets")
    known = sets.where("n_points > 0 and doc_id is not null")
    copies = stage_table(group_copies(known).select("doc_id", "digest", "keep_id"), "equal-sets")

    # Copies in large groups are left out before their keys are made; those of
    # small groups meet in their buckets, where one of them is enough.
    crowds = frequent_groups(known, 100).select("digest", "keep_id")
    spare = known.join(F.broadcast(crowds), "digest").where("doc_id != keep_id").select("doc_id")
    indexed = docs.where("doc_id is not null").join(small_side(spare.distinct()), "doc_id", "left_anti")
    sample = sample_documents(docs)
    common = frequent_hashes(sample, partial(shingle_sets, words=words))

    def bucket_keys(texts: pa.Array) -> Iterator[np.ndarray]:
        return (index_keys(found, common, percent) for found in shingle_sets(texts, words))

    crowded = frequent_hashes(sample.join(small_side(spare), "doc_id", "left_anti"), bucket_keys)
    make_keys = partial(_key_batches, words=words, percent=percent, common=common, crowded=crowded)
    keys = indexed.mapInArrow(make_keys, "key long, part byte, doc_id long")
    bucket = Window.partitionBy("key", "part")
    shared = keys.select("*", F.min("doc_id").over(bucket).alias("low"), F.max("doc_id").over(bucket).alias("high"))
    shared = stage_table(shared.where("low < high or part > 0").select("key", "part", "doc_id"), "shared-keys")
    # Crowded buckets are as few as the keys sent to the tasks, so their first documents can be broadcast.
    firsts = shared.where("part > 0").join(copies, "doc_id").groupBy("key").agg(F.min("keep_id").alias("first"))
    members = shared.join(copies, "doc_id").select("key", "part", F.col("keep_id").alias("b")).distinct()
    members = members.withColumn("low", F.min("b").over(bucket)).join(F.broadcast(firsts), "key", "left")
    members = members.select("key", "b", F.coalesce("first", "low").alias("a")).where("a < b")
    members = stage_table(members, "buckets")

    features = known.select("doc_id", "n_points", *SKETCH)
    possible = (
        members.select("a", "b").distinct()
        .join(features.alias("x"), F.col("a") == F.col("x.doc_id")).join(features.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(may_be_similar("x", "y", percent)).select("a", "b")
    )
    links = linked_pairs(possible, docs, words, percent)
    found = connected_components(links)
    placed = (
        members.join(found, F.col("b") == F.col("node"), "left").join(features, F.col("b") == F.col("doc_id"))
        .select("key", "b", F.coalesce("component", "b").alias("component"), "n_points", *SKETCH)
    )
    sizes = stage_table(members.groupBy("key").count().where(F.col("count") > BLOCK), "large-buckets")
    apart = pairs_apart(placed, sizes, percent)
    more = linked_pairs(apart, docs, words, percent)
    if not more.isEmpty():
        found = connected_components(found.union(more))
    classes = copies.join(found, F.col("keep_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "keep_id").alias("component_id")).distinct()
    return sets.join(classes, "doc_id", "left").select(
        "doc_id", F.col("n_points").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document of each group of similar ones (see ``similar_documents``)."""
    gone = similar_documents(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
