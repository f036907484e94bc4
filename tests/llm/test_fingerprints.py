"""Fingerprints of texts against the shingle sets they estimate.  All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tradeflows.llm.fingerprints import as_text, containment, fingerprint, likeness, merged, shingle_hashes


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def test_hashes_stand_for_distinct_shingles(spark):
    texts = ["One two\tthree  four five SIX", "one two", " one\ntwo ", "two one", "", None, " \t", "a b c d e a b c d e f", "x" * 5000, "ä ö Ü"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select(
        "doc_id", F.size(F.array_distinct(shingle_hashes(F.col("text")))).alias("n"), as_text(fingerprint(F.col("text"), share=1.0)).alias("all"),
        as_text(fingerprint(F.col("text"))).alias("kept")).collect()
    found = {row.doc_id: row for row in rows}
    for k, text in enumerate(texts):
        assert found[k].n == len(shingles(text)) == len(found[k]["all"]) / 9
        assert bool(found[k].kept) == bool(shingles(text))
    assert found[1]["all"] == found[2]["all"] != found[3]["all"]


def test_estimates_follow_the_whole_sets(spark):
    long, short, other = words(1, 20_000), words(2, 400), words(3, 20_000)
    inside = " ".join(long[:9_000] + short + long[9_000:])
    half = " ".join(short[:200] + words(4, 200))
    pairs = [(" ".join(short), inside), (" ".join(short), half), (" ".join(long), " ".join(other)), (inside, inside), ("", ""), ("", half), (None, "")]
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", containment(a, b).alias("part"), likeness(a, b).alias("near")).collect()
    for row in rows:
        x, y = shingles(row.a), shingles(row.b)
        assert abs(row.part - (len(x & y) / len(x) if x else 1)) < 0.1
        assert abs(row.near - (2 * len(x & y) / (len(x) + len(y)) if x or y else 1)) < 0.1


def test_merging_equals_the_fingerprint_of_both_sets(spark):
    row = spark.createDataFrame([(" ".join(words(5, 300)), " ".join(words(6, 50)))], "a string, b string").select(
        merged(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("merged"),
        F.array_sort(F.array_distinct(F.filter(F.concat(shingle_hashes(F.col("a")), shingle_hashes(F.col("b"))), lambda h: h < 2 ** 34))).alias("whole")).first()
    assert row.merged == row.whole and len(row.merged) > 40


def test_fingerprints_stay_inside_spark_expressions(spark):
    plan = spark.createDataFrame([("a",)], "text string").select(fingerprint(F.col("text")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
