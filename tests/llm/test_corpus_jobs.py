"""The corpus jobs themselves on small and on empty tables, made up for the tests."""

import hashlib
import random
import zlib

import pytest

from tradeflows.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def write_tables(spark, tmp_path_factory):
    def write(**rows):
        folder = tmp_path_factory.mktemp("tables")
        for name, schema in TABLES.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return write


def texts(seed, count, words):
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(40)) for _ in range(count)]


def test_held_out_documents_are_judged_by_what_the_others_teach(spark, write_tables):
    good = texts(1, 60, "the river carries water past old houses and quiet gardens every spring".split())
    bad = texts(2, 60, "buy click $$$ now!!! free >>> win cash 999 offer".split())
    docs = [(k, text, "en" if k < 60 else "xx", "s", len(text)) for k, text in enumerate(good + bad)] + [(500, None, None, None, None), (501, "12", "en", "s", 2)]
    folder = write_tables(documents=docs, labels=[(k, int(k < 60), 0) for k in range(120)])
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 3 == 1 for row in docs}
    judged = {row.doc_id: row for row in jobs.document_quality(spark, folder).collect()}
    assert {k: row.held_out for k, row in judged.items()} == held_out and 0 < sum(held_out.values()) < len(docs)
    assert all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5) for row in judged.values())
    assert [judged[k].predicted for k in range(120)] == [1] * 60 + [0] * 60
    named = {row.doc_id: row for row in jobs.document_languages(spark, folder).collect()}
    assert {k: row.held_out for k, row in named.items()} == held_out and all(0 <= row.score <= 1 for row in named.values())
    assert [named[k].lang_pred for k in (*range(120), 500, 501)] == ["en"] * 60 + ["xx"] * 60 + ["und"] * 2


def test_personal_data_is_counted_by_kind(spark, write_tables):
    text = "é a@b.org, 10.0.0.1 and 10.0.0.999; +44 20 7946 0018 or 4111 1111 1111 1111, not 4111 1111 1111 1112"
    folder = write_tables(documents=[(1, text, None, None, None), (2, None, None, None, None)])
    found = {row.doc_id: row for row in jobs.personal_data(spark, folder).collect()}
    listed = ",".join(f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in (
        ("email", "a@b.org"), ("ip", "10.0.0.1"), ("phone", "+44 20 7946 0018"), ("card", "4111 1111 1111 1111")))
    assert tuple(found[1])[1:6] == (1, 1, 1, 1, hashlib.sha256(listed.encode()).hexdigest())
    assert tuple(found[2])[1:7] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


@pytest.mark.parametrize("job", [
    jobs.sentence_pieces, jobs.document_languages, jobs.exact_copies, jobs.similar_texts, jobs.page_verdicts, jobs.stored_tokens,
    jobs.document_quality, jobs.personal_data, jobs.benchmark_passages])
def test_empty_tables_give_empty_results(spark, write_tables, job):
    assert job(spark, write_tables()).collect() == []
