"""Corpus operators on small tables built here, against brute force, round trips and known answers.

All texts, names and numbers are made up for the tests.
"""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tradeflows.llm import contamination, similar_sets
from tradeflows.llm.components import connected_components
from tradeflows.llm.contamination import best_match, drop_contaminated, find_contamination
from tradeflows.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tradeflows.llm.language import learn_dictionaries, predict_language
from tradeflows.llm.licenses import scan_licenses, template_table
from tradeflows.llm.personal_data import find_personal_data, find_spans, luhn, mod97
from tradeflows.llm.quality import keep_good_texts, learn_quality
from tradeflows.llm.similar_sets import drop_similar, similar_documents
from tradeflows.llm.url_filter import RULE_SCHEMA, filter_urls, page_address

# 'digest', 'key' and 'n_points' are names that the operators use themselves.
DOC_SCHEMA = "doc_id long, text string, digest int, key string, n_points string, `meta.size` int"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, k, "x", None, 1) for k, text in enumerate(texts)], DOC_SCHEMA)


def sentences(seed, count, words=30, vocabulary=400):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words)) for _ in range(count)]


def smallest_reachable(nodes, links):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def test_components_of_paths_stars_and_random_edges(spark):
    draw = random.Random(3)
    edges = [(k, k + 1) for k in range(1000, 1040)] + [(2000, 2000 + k) for k in range(1, 30)]
    edges += [(draw.randrange(200), draw.randrange(200)) for _ in range(90)]
    linked = {node for a, b in edges if a != b for node in (a, b)}
    found = connected_components(spark.createDataFrame([*edges, (None, 5)], "a long, b long")).collect()
    assert {row.node: row.component for row in found} == smallest_reachable(linked, [e for e in edges if e[0] != e[1]])
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_exact_duplicates_keep_the_longest_original(spark):
    texts = ["a b", "ab", "a  b", None, "", "A b", "\ta\nb", *["crowd"] * 150]
    rows = {row.doc_id: row for row in exact_duplicates(documents(spark, texts)).collect()}
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    for bare, members in groups.items():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        for k in members:
            assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (keep, len(members), k == keep)
            assert rows[k].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    assert {row.doc_id for row in drop_exact_duplicates(documents(spark, texts)).collect()} == {2, 3, 5, 7}
    assert exact_duplicates(documents(spark, []).where("doc_id < 0")).count() == 0


def similar_by_all_pairs(texts, words, percent):
    """Number of shingles and smallest linked document of each text."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    first = smallest_reachable(range(len(texts)), links)
    return {k: (len(sets[k]), first[k]) for k in first}


@pytest.mark.parametrize("words,percent", [(4, 85), (2, 60)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    draw, texts = random.Random(words), [None, "", " \n", "one", "ONE", "one two", "two one", "x" * 500]
    for base in sentences(1, 12, 25) + sentences(2, 6, 200) + sentences(4, 4, 7):
        texts.append(base)
        for _ in range(5):
            changed = base.split()
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(len(changed))] = f"w{draw.randrange(400)}"
            texts.append(" ".join(changed).upper() if draw.random() < 0.3 else "  ".join(changed))
    want = similar_by_all_pairs(texts, words, percent)
    rows = similar_documents(documents(spark, texts), words, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == want
    kept = drop_similar(documents(spark, texts), words, percent)
    assert kept.columns == DOC_SCHEMA.replace(",", "").replace("`", "").split()[::2]
    assert {row.doc_id for row in kept.collect()} == {first for _, first in want.values()}


def test_similar_documents_in_crowded_buckets_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 7)
    draw, texts = random.Random(12), []
    for shared in sentences(13, 2, 160):
        for _ in range(60):
            # One long passage in all texts, and an own part that leaves most pairs just short of the limit.
            own = sentences(draw.randrange(25), 1, draw.randrange(20, 34))[0].split()
            own[draw.randrange(len(own))] = f"w{draw.randrange(400)}"
            texts.append(f"{shared} {' '.join(own)}")
    want = similar_by_all_pairs(texts, 5, 80)
    assert 10 < len({first for _, first in want.values()}) < 110
    rows = similar_documents(documents(spark, texts), 5, 80).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == want


def test_pairs_of_large_buckets_are_whole(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 4)
    placed = [(key, b, b // 3, 9, *[0] * 8) for key, size in ((1, 30), (2, 5), (3, 3)) for b in range(100 * key, 100 * key + size)]
    table = spark.createDataFrame(placed, "key long, b long, component long, n_points long, " + ", ".join(f"{c} long" for c in similar_sets.SKETCH))
    sizes = table.groupBy("key").count().where("count > 4")
    found = [tuple(row) for row in similar_sets.pairs_apart(table, sizes, 80).collect()]
    assert sorted(found) == sorted((x[1], y[1]) for x, y in combinations(placed, 2) if x[0] == y[0] and x[2] != y[2])


def edit_distance_to_part(pattern, text):
    row = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for at, word in enumerate(text, 1):
        new = [0]
        for k, other in enumerate(pattern):
            new.append(min(row[k] + (word != other), row[k + 1] + 1, new[-1] + 1))
        row = new
        best = min(best, (row[-1], at))
    return best


def test_best_match_equals_the_distance_table():
    draw = random.Random(9)
    for _ in range(500):
        pattern, text = ([draw.randrange(4) for _ in range(draw.randrange(low, 12))] for low in (1, 0))
        assert best_match(pattern, text) == edit_distance_to_part(pattern, text)


def test_contamination_finds_changed_passages_only(spark):
    first, second, other = sentences(5, 3, 20)
    changed = second.split()
    changed[3], changed[11] = "new", "words"
    texts = [f"before {first} after", f"Before: {' '.join(changed).upper()}!", other, None, "", first[:60]]
    items = spark.createDataFrame([(1, first), (2, second), (3, None), (4, "  "), (1, first)], "item_id long, text string")
    found = find_contamination(documents(spark, texts), items).collect()
    assert sorted((row.doc_id, row.item_id, row.distance, row.end_word) for row in found) == [(0, 1, 0, 21), (1, 2, 2, 21)]
    assert {row.doc_id for row in drop_contaminated(documents(spark, texts), items).collect()} == {2, 3, 4, 5}
    assert find_contamination(documents(spark, texts), items.where("item_id > 9")).count() == 0


def test_contamination_in_blocks_equals_all_items_against_all_texts(spark, monkeypatch):
    draw, passages = random.Random(21), [text.split() for text in sentences(22, 12, 18, 60)]
    texts = [None, "", "w1"]
    for _ in range(40):
        words = sentences(draw.randrange(99), 1, 15, 60)[0].split()
        for passage in draw.sample(passages, 2):
            copy = list(passage)
            for _ in range(draw.randrange(6)):
                at = draw.randrange(len(copy))
                copy[at:at + draw.randrange(2)] = [f"w{draw.randrange(60)}"] * draw.randrange(2)
            words += copy
        texts.append(" ".join(words))
    items = {k: passage[:draw.choice((4, 11, 18))] for k, passage in enumerate(passages)}
    want = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in items.items():
            distance, _ = edit_distance_to_part(item, (text or "").split())
            if distance <= int(0.2 * len(item)):
                want.add((doc_id, item_id, distance))
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    for size in (contamination.BLOCK_BYTES, 700):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        found = find_contamination(documents(spark, texts), table).collect()
        assert sorted((row.doc_id, row.item_id, row.distance) for row in found) == sorted(want) and len(want) > 40
        kept = drop_contaminated(documents(spark, texts), table)
        assert {row.doc_id for row in kept.collect()} == set(range(len(texts))) - {row[0] for row in want}


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "http://a.test/x", '<link href="http://Sub.Bad.test/de" rel="canonical">'),
        (2, "http://Sub.Bad.test/de", None),
        (3, "http://b.test/q/r?x", '<META http-equiv=refresh content="0; url=../s">'),
        (4, None, None),
        (5, "http://b.test/q/../s", "<link rel=canonical href=/z>"),
        (6, "http://b.test/z", '<link rel=canonical href="//sub.bad.test/en/1">'),
        (7, "no address", ""),
        (8, "http://sub.bad.test", "<p>"),
    ]
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("sub.bad.test", "/en/", "allow")], RULE_SCHEMA)
    found = {row.page_id: row for row in filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {k: (row.verdict, row.decided_by) for k, row in found.items()} == {
        1: ("block", "alias"), 2: ("block", "rule"), 3: ("allow", "alias"), 4: ("allow", "default"),
        5: ("allow", "alias"), 6: ("allow", "alias"), 7: ("allow", "default"), 8: ("allow", "default")}
    assert (found[2].host, found[2].path, found[2].rule) == ("sub.bad.test", "/de", "bad.test/")
    assert (found[4].host, found[4].path, found[4].rule) == ("", "", None)


def test_addresses_have_one_spelling(spark):
    paths = {"/en/../de/x": "/de/x", "/a/b/..": "/a/", "/a/./b/.": "/a/b/", "/../../x?q=/../y": "/x?q=/../y", "/a..b/...": "/a..b/...",
             "": "", "/": "/", "?Q": "?Q", "/a#b?/../c": "/a"}
    same = {f"http://A.test{path}": f"http://a.test{plain}" for path, plain in paths.items()} | {"a.Test/../x": "a.Test/../x", "": ""}
    urls = spark.createDataFrame([(url,) for url in same], "url string")
    assert {row.url: row.address for row in urls.select("url", page_address(F.col("url")).alias("address")).collect()} == same


def test_url_rules_take_paths_as_they_stand_and_other_spellings_as_aliases(spark):
    pages = [(1, "http://a.test/en/x", '<link rel=canonical href="../de/x">'), (2, "http://a.test/en/../de/y", None),
             (3, "http://a.test/de/../en/z", None), (4, "http://a.test/q/../r", '<link rel=canonical href="/de/r">'),
             (5, "http://c.test/1", '<link rel=canonical href="http://B.test/y#top">'), (6, "http://b.test/y", '<link rel=canonical href="http://A.TEST/de/">'),
             (7, "http://a.test/en/../r", None), (8, "http://a.test/en/../r", None), (9, None, None), (10, "http://a.test/en/w", None)]
    rules = spark.createDataFrame([("a.test", "/de/", "block")], RULE_SCHEMA)
    judged = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {row.page_id: (row.verdict, row.decided_by, row.rule) for row in judged} == {
        1: ("block", "alias", None), 2: ("block", "alias", None), 3: ("block", "rule", "a.test/de/"), 4: ("block", "alias", None),
        5: ("block", "alias", None), 6: ("block", "alias", None), 7: ("block", "alias", None), 8: ("block", "alias", None),
        9: ("allow", "default", None), 10: ("allow", "default", None)}


def test_personal_data_spans():
    text = "Card 4111 1111 1111 1111, mail a.b@c-d.org or x@y; 10.0.0.256 10.0.0.25 +49 (30) 1234567. IBAN GB82 WEST 1234 5698 7654 32"
    found = {kind: text[start:end] for kind, start, end, _ in find_spans(text)}
    assert found == {"card": "4111 1111 1111 1111", "email": "a.b@c-d.org", "ip": "10.0.0.25",
                     "phone": "+49 (30) 1234567", "iban": "GB82 WEST 1234 5698 7654 32"}
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    for long in ("a" * 300_000, "1" * 300_000, "@" * 100_000, "a@b." * 50_000, "+1" * 100_000):
        find_spans(long)


def test_account_numbers_next_to_capitals_and_numbers():
    # Made-up texts around the usual example numbers.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    for text, numbers in [
        (f"IBAN {german} BIC COBADEFFXXX", [german]), (f"{german} {british} {norwegian} 12 EUR", [german, british, norwegian]),
        (f"REF AB12 INVOICE NUMBER 7 {german} 2024", [german]), (f"{german.replace(' ', '')} BIC", [german.replace(" ", "")]),
        (f"{german}7 BIC", []), (f"{german[:-1]}1 BIC", []), (german[:-3], []),
    ]:
        assert [text[start:end] for kind, start, end, _ in find_spans(text) if kind == "iban"] == numbers
    find_spans("DE89 " * 100_000)
    find_spans("A" * 300_000 + "1 DE89" + "1" * 300_000)


def test_personal_data_equals_the_plain_patterns(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choice("a1.@-+ 0(é") for _ in range(60)) for _ in range(3000)]
    for text, row in zip(texts, sorted(find_personal_data(documents(spark, texts)).collect())):
        got = {kind: [(s.start, s.end) for s in row.spans if s.kind == kind] for kind in ("email", "ip", "phone")}
        assert got["email"] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        assert got["ip"] == [m.span() for m in ips if all(int(part) <= 255 for part in m[0].split("."))]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        assert got["phone"] == [m.span() for m in phones if 10 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_language_of_held_out_texts(spark):
    syllables = {"aa": "ka lo mi tu ne sha".split(), "bb": "gr ost ein ück wol da".split()}
    draw = random.Random(2)

    def text(lang, words):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(words))

    labelled = spark.createDataFrame([(lang, text(lang, 60)) for lang in syllables for _ in range(40)] + [(None, "x"), ("aa", None)], "lang string, text string")
    dictionaries = learn_dictionaries(labelled)
    langs = ["aa", "bb"] * 20
    texts = [text(lang, 30).upper() for lang in langs] + [None, "", "12 + 3!"]
    rows = sorted(predict_language(documents(spark, texts), dictionaries).collect())
    assert [row.lang_pred for row in rows] == [*langs, "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in rows)
    assert learn_dictionaries(labelled.where("false")) == {}


def test_quality_separates_held_out_texts(spark):
    good, junk = sentences(21, 120, 40), [" ".join([word] * 40).upper() + "!!" for word in "buy now cheap win".split() * 30]
    docs = documents(spark, [text for pair in zip(good, junk) for text in pair] + [None, ""])
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)] + [(None, 1), (7, None), (99999, 1)], "doc_id long, quality int")
    kept = {row.doc_id for row in keep_good_texts(docs, learn_quality(docs, labels)).collect()}
    assert {k for k in kept if k < 240} == set(range(0, 240, 2))
    assert keep_good_texts(docs, learn_quality(docs, labels.where("false"))).count() == docs.count()


def test_quality_cut_counts_every_label(spark):
    # Made-up texts of hexadecimal digits, labelled without regard to their content.
    docs = spark.range(30_000).selectExpr("id as doc_id", "replace(sha2(string(id), 512), 'e', ' ') as text")
    labels = docs.selectExpr("doc_id", "int(crc32(binary(string(doc_id))) % 3 = 0) as quality")
    kept = keep_good_texts(docs, learn_quality(docs, labels)).count()
    assert abs(kept - labels.where("quality = 1").count()) <= 3


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("main.py", "print()"), ("lib/a.c", None),
        ("lib/deep/COPYING", "intro\nThis work is licensed under the GNU General Public License, version 3."),
        ("lib/deep/er/b.c", ""), ("lib/deep/c.c", "x\n// Licensed under the Apache License, Version 2.0\ny"),
        ("library/d.c", "no licence here"), (None, "Released under the MIT License."),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), template_table(spark)).collect()
    assert {row.path: (row.license, row.found_in) for row in found} == {
        "LICENSE": ("MIT", "LICENSE"), "main.py": ("MIT", "LICENSE"), "lib/a.c": ("MIT", "LICENSE"),
        "lib/deep/COPYING": ("GPL-3.0", "lib/deep/COPYING"), "lib/deep/er/b.c": ("GPL-3.0", "lib/deep/COPYING"),
        "lib/deep/c.c": ("Apache-2.0", "lib/deep/c.c"), "library/d.c": ("MIT", "LICENSE")}


def test_licenses_of_whole_texts_headers_and_identifiers(spark):
    texts = {row.license: row.text for row in template_table(spark).collect() if len(row.text) > 500}
    header = """#!/bin/sh
# frob - turns widgets
# Copyright (C) 2020 Jo Doe
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
run"""
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()} | {
        "a/frob": (header, "GPL-2.0"), "b/frob": (header.replace("version 2", "version 3"), "GPL-3.0"),
        "c/x.c": (f"/*\n{texts['BSD-2-Clause']}\n*/\nint license;", "BSD-2-Clause"),
        "d/x.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "e/x.c": ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0-only OR MIT"),
        "f/x.c": ("int license = 1;", None), "g/x.c": ("// Licensed under the Apache License, Version 1.1", None),
        "h/x.c": ("// GNU Lesser General Public License", None), "i/x.c": ("// Licensed under the LGPL v2.1", "LGPL-2.1")}
    rows = [(path, text) for path, (text, _) in files.items()]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string"), template_table(spark)).collect()
    assert {row.path: row.license for row in found} == {path: name for path, (_, name) in files.items()}


def test_an_unknown_licence_file_covers_its_directory(spark):
    files = [("LICENSE", "Released under the MIT License."), ("tools/licenses.py", "print()"), ("tools/a.py", ""),
             ("vendor/x/LICENSE.txt", "All rights reserved. Ask Doe Inc. before any use."), ("vendor/x/a.c", ""), ("vendor/x/deep/b.c", None),
             ("vendor/y/COPYING", None), ("vendor/y/c.c", ""), ("vendor/d.c", "")]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), template_table(spark)).collect()
    root, x, y = ("MIT", "LICENSE"), (None, "vendor/x/LICENSE.txt"), (None, "vendor/y/COPYING")
    assert {row.path: (row.license, row.found_in) for row in found} == {
        "LICENSE": root, "tools/licenses.py": root, "tools/a.py": root, "vendor/x/LICENSE.txt": x, "vendor/x/a.c": x,
        "vendor/x/deep/b.c": x, "vendor/y/COPYING": y, "vendor/y/c.c": y, "vendor/d.c": root}
