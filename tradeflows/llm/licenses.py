"""Licences of files: from their own text, else from the nearest directory above that has a licence file."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflows.runtime import stage_table

_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")

#: Notices by which files commonly name their licence, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-1.0", _GNU.format("General Public License", 1)),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.0", _GNU.format("Library General Public License", 2)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)

# Licences whose text is another's but for some wording: licence, the other, and the wording exchanged.
_VARIANTS = (
    ("AGPL-3.0", "GPL-3.0", (
        ("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE"), ("GNU General Public License", "GNU Affero General Public License"),
        ("13. Use with the GNU Affero General Public License.",
         "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, "
         "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a "
         "computer network an opportunity to receive the Corresponding Source of your version"))),
    ("CC-BY-4.0", "CC-BY-SA-4.0", (("-ShareAlike", ""), ("ShareAlike", ""), ("BY-SA", "BY"))),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", (("ShareAlike", "NonCommercial"), ("BY-SA", "BY-NC"))),
    ("CC-BY-ND-4.0", "CC-BY-SA-4.0", (("ShareAlike", "NoDerivatives"), ("BY-SA", "BY-ND"))),
    ("CC-BY-NC-SA-4.0", "CC-BY-SA-4.0", (("ShareAlike", "NonCommercial-ShareAlike"), ("BY-SA", "BY-NC-SA"))),
    ("CC-BY-NC-ND-4.0", "CC-BY-SA-4.0", (("ShareAlike", "NonCommercial-NoDerivatives"), ("BY-SA", "BY-NC-ND"))),
)

# Lines that may be part of a licence notice.
_NOTICE = r"(?i)licen[sc]e|copyright|permission|redistribut|creative commons|public domain|\b[al]?gpl|\bspdx\b"
# LICENSE-MIT or COPYING.txt, but neither licensees.txt nor source code and settings such as licenses.py.
_LICENCE_FILE = (r"(?i)(^|/)((un)?licen[sc]es?|copying)(?![a-z])"
                 r"(?![^/]*\.(py|pyi|[ch]|cc|cpp|cxx|hpp|cs|java|kt|scala|go|rs|rb|php|pl|sh|swift|[cm]?[jt]s|[jt]sx|sql|css|json|ya?ml|toml|xml|csv)$)[^/]*$")

_NOTICE_LINE = re.compile(_NOTICE)
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.:+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)", re.I)
# The comment that a file opens with, after a line for the interpreter.
_HEADER = re.compile(r"(?s)\s*+(?:(?:#!|<\?)[^\n]*\n\s*+)?(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''"
                     r"|(?:(?:#|//|;|--|%)[^\n]*(?:\n\s*+|\Z))+)")
_MARKS = " \t\r\f\v/*#;%!<>-|\"'`+=~_"
_LINE_COMMENT = ("#", "//", ";", "--", "%")

_GPL = re.compile(r"\b([al]?)gpl(?:[-, ]*(?:v(?:ersion)?[. ]*)?(\d))?(?![a-z])")
_VERSION = re.compile(r"\bv(?:ersion)?[. ]*(\d+(?:\.\d+)*)")
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")


def template_table(spark: SparkSession) -> DataFrame:
    """``license, text`` of each known notice and full licence text; a licence may have several."""
    folder = package_files("tradeflows.llm") / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    for name, other, wording in _VARIANTS:
        text = texts[other]
        for old, new in wording:
            text = text.replace(old, new)
        texts[name] = text
    return spark.createDataFrame([*TEMPLATES, *sorted(texts.items())], "license string, text string")


def _terms(text: str) -> Counter:
    # 'GPLv3' and 'GNU General Public License, version 3.0' are the same words.
    kind = {"": "", "a": "affero ", "l": "lesser "}
    text = _GPL.sub(lambda m: f"gnu {kind[m[1]]}general public license" + (f" version {m[2]}" if m[2] else ""), text.lower())
    text = _VERSION.sub(lambda m: "version " + re.sub(r"(\.0)+$", "", m[1]), text)
    # Words with their order pair by pair: 'version 3' tells more than '3'.
    words = _WORD.findall(text)
    return Counter(words) + Counter(zip(words, words[1:]))


class LicenseMatcher:
    """Finds the template that is most similar to a text, by the cosine of their TF-IDF vectors.

    Document frequencies count the templates, so a file's licence doesn't depend
    on which other files are scanned with it.
    """

    def __init__(self, templates: list[tuple[str, str]], min_score: float):
        self.min_score = min_score
        self.licenses = [name for name, _ in templates]
        counts = [_terms(text) for _, text in templates]
        spread = Counter(term for terms in counts for term in terms)
        self.rare = math.log(len(templates) + 1) + 0.1
        self.idf = {term: math.log((len(templates) + 1) / n) + 0.1 for term, n in spread.items()}
        # One-line notices differ by little but the version, so a text must have theirs.
        self.versions = [{term for term in terms if isinstance(term, str) and term[0].isdigit()} if "\n" not in text else set()
                         for (_, text), terms in zip(templates, counts)]
        self.uses = defaultdict(list)
        for k, terms in enumerate(counts):
            norm = math.sqrt(sum((n * self.idf[term]) ** 2 for term, n in terms.items()))
            for term, n in terms.items():
                self.uses[term].append((k, n * self.idf[term] / norm))

    def closest(self, text: str) -> tuple[float, str]:
        """Score and licence of the most similar template; (0, '') when none shares a term."""
        dots, square, terms = defaultdict(float), 0.0, _terms(text)
        for term, n in terms.items():
            weight = n * self.idf.get(term, self.rare)
            square += weight * weight
            for k, known in self.uses.get(term, ()):
                dots[k] += weight * known
        return max(((dot / math.sqrt(square), self.licenses[k]) for k, dot in dots.items() if self.versions[k] <= terms.keys()), default=(0.0, ""))

    def find(self, text: str, licence_file: bool) -> tuple[float, str] | None:
        """Score and licence of a file's text, or None.

        SPDX identifiers are taken as they stand.  Else the widest passage that is
        similar enough to a template decides, since licences share sentences.
        """
        lines = text.split("\n")
        notices = [k for k, line in enumerate(lines) if _NOTICE_LINE.search(line)]
        stated = dict.fromkeys(m[1] for k in notices for m in _SPDX.finditer(lines[k]) if m[1].upper() not in ("NONE", "NOASSERTION"))
        if stated:
            return 1.0, " AND ".join(f"({name})" if len(stated) > 1 and " OR " in name.upper() else name for name in stated)
        seen = set()
        for passages in _passages(text, lines, notices, licence_file):
            new = set(passages) - seen
            seen |= new
            texts = {" ".join(line.strip(_MARKS) for line in lines[a:b]) for a, b in new}
            best = max(map(self.closest, texts), default=(0.0, ""))
            if best[0] >= self.min_score:
                return best
        return None


def _runs(lines: list[str], notices: list[int], blank: str | None) -> list[tuple[int, int]]:
    """Ranges of lines around the notices, up to lines that hold only ``blank`` or where line comments begin or end."""
    found, end = [], 0
    for k in notices:
        if k < end:
            continue
        comment, start, stop = lines[k].lstrip().startswith(_LINE_COMMENT), k, k + 1
        while start > end and lines[start - 1].strip(blank) and lines[start - 1].lstrip().startswith(_LINE_COMMENT) == comment:
            start -= 1
        while stop < len(lines) and lines[stop].strip(blank) and lines[stop].lstrip().startswith(_LINE_COMMENT) == comment:
            stop += 1
        found.append((start, stop))
        end = stop
    return found


def _passages(text: str, lines: list[str], notices: list[int], licence_file: bool) -> Iterator[list[tuple[int, int]]]:
    """Ranges of lines that may hold a licence: the whole file, its header, all from first to last notice, then ever smaller parts."""
    if licence_file:
        yield [(0, len(lines))]
    if notices:
        header = _HEADER.match(text)
        if header and (end := header[0].count("\n") + (not header[0].endswith("\n"))) > notices[0]:
            yield [(0, end)]
        paragraphs = _runs(lines, notices, _MARKS)
        yield [(paragraphs[0][0], paragraphs[-1][1])]
        yield _runs(lines, notices, None)
        yield paragraphs
        yield [(k, k + 1) for k in notices]


def own_licenses(files: DataFrame, templates: DataFrame, min_score: float) -> DataFrame:
    """``path, license, score`` of each row of ``files`` whose own text has a licence."""
    known = [tuple(row) for row in templates.select("license", "text").collect()]

    def find(batches):
        matcher = LicenseMatcher(known, min_score)
        for batch in batches:
            found = []
            for path, text, licence_file in zip(*(column.to_pylist() for column in batch.columns)):
                best = matcher.find(text, licence_file)
                if best:
                    found.append((path, best[1], best[0]))
            columns = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["path", "license", "score"])

    licence_file = F.col("path").rlike(_LICENCE_FILE)
    return (files.where(F.col("text").rlike(_NOTICE) | (licence_file & F.col("text").isNotNull()))
            .select("path", "text", licence_file.alias("licence_file")).mapInArrow(find, "path string, license string, score double"))


def scan_licenses(files: DataFrame, templates: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``path, license, score, found_in`` of every distinct path of ``files`` (``path, text``).

    A file's own text decides when it has an SPDX identifier, or a passage that is
    similar to a template from ``min_score`` on: the whole text of a licence file,
    the header of any file, or a notice elsewhere.  A file without one takes the
    licence of the licence file (LICENSE, COPYING and the like) in its own
    directory or the nearest one above, which is null when that file's licence is
    not known.  ``found_in`` is the path that decides, null where there is none.
    Rows without a path are left out; a null text has no notice.
    """
    files = files.where("path is not null")
    best = F.max(F.struct("score", "license")).alias("best")
    own = own_licenses(files, templates, min_score).groupBy("path").agg(best)
    own = stage_table(own.select("path", "best.*"), "own-licenses")
    folder = F.regexp_extract("path", r"(?s)^(.*/)?[^/]*$", 1)
    paths = files.select("path").distinct()
    # Licence files that no template fits count too: what they cover isn't under a farther directory's licence.
    granted = (
        paths.where(F.col("path").rlike(_LICENCE_FILE)).join(own, "path", "left").select(folder.alias("folder"), "license", "score", "path")
        .groupBy("folder").agg(F.max(F.struct("score", "license", F.col("path").alias("found_in"))).alias("grant"))
    )
    bare = paths.join(own, "path", "left_anti").select("path", folder.alias("folder"))
    # Every directory is looked up once, not once per file.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1),
                        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    nearest = (
        bare.select("folder").distinct().select("folder", F.explode(above).alias("ancestor"))
        .join(granted.withColumnRenamed("folder", "ancestor"), "ancestor")
        .groupBy("folder").agg(F.max(F.struct(F.length("ancestor").alias("depth"), "grant")).alias("near"))
        .select("folder", "near.grant.license", "near.grant.score", "near.grant.found_in")
    )
    inherited = bare.join(nearest, "folder", "left").select("path", "license", "score", "found_in")
    return own.select("path", "license", "score", F.col("path").alias("found_in")).unionByName(inherited)
