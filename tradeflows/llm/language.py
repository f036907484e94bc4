"""Language of a text, by how well each language's typical text helps to compress it.

For each language a dictionary of sample passages is kept.  A text in that
language repeats pieces of the dictionary, so compressing it with the
dictionary at hand takes fewer bytes than with any other.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, margin double, accepted boolean"

# Texts are compressed block by block: within a long text, later parts would
# lean on its own beginning rather than on the dictionary.
BLOCK_BYTES = 4096
LEVEL = 6


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = 40_000, passage: int = 500) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``text, lang``), about ``dictionary_bytes`` each.

    The sample is bounded: whole texts are cut into passages of ``passage``
    characters, and passages are drawn by a hash of their content at a rate that
    yields the wanted size for each language.  Rows without text or language are
    left out.
    """
    texts = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {row["lang"]: row["size"] for row in texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    if not any(sizes.values()):
        return {}
    rate = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, dictionary_bytes / max(size, 1)))])
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(passage))
    place = F.explode(starts).alias("start")
    chosen = (
        texts.select("lang", "text", F.xxhash64("text").alias("hash"), place)
        .where(F.pmod(F.xxhash64("hash", "start"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30))
        .select("lang", F.lower(F.substring("text", F.col("start"), F.lit(passage))).alias("passage")).distinct()
    )
    samples: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in sorted(chosen.collect()):
        samples[row["lang"]].append(row["passage"])
    return {lang: "\n".join(passages).encode() for lang, passages in samples.items() if passages}


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    made = []
    for _, content in dictionaries:
        sample = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sample.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=sample, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made


def _predict_batches(batches, dictionaries: tuple[tuple[str, bytes], ...], min_margin: float):
    compressors = _compressors(dictionaries)
    languages = [lang for lang, _ in dictionaries]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py() or ""
            if not languages or not (text.isalpha() or any(map(str.isalpha, text))):
                rows.append((doc_id.as_py(), UNKNOWN, 0.0, 0.0, False))
                continue
            content = text.lower().encode()
            blocks = [content[at:at + BLOCK_BYTES] for at in range(0, len(content), BLOCK_BYTES)]
            sizes = np.array([sum(len(c.compress(block)) for block in blocks) for c in compressors])
            best, *others = np.argsort(sizes, kind="stable")
            margin = float(1 - sizes[best] / sizes[others[0]]) if others else 1.0
            # A code of n bytes stands for a likelihood of 256^-n.
            score = 1 / np.exp2(8.0 * np.maximum(sizes[best] - sizes, -120)).sum()
            rows.append((doc_id.as_py(), languages[best], float(score), margin, margin >= min_margin))
        yield pa.record_batch([pa.array(column) for column in zip(*rows)] if rows else
                              [pa.array([], kind) for kind in (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_())],
                              PREDICTION_SCHEMA_NAMES)


PREDICTION_SCHEMA_NAMES = [field.split()[0] for field in PREDICTION_SCHEMA.split(", ")]


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """Language of every text: ``doc_id, lang_pred, score, margin, accepted``.

    ``lang_pred`` is the language whose dictionary compresses the text best (the
    first by name among equals), ``score`` its probability with all languages
    equally likely beforehand, ``margin`` the share of bytes that it saves against
    the second best.  ``accepted`` is false when the margin is below
    ``min_margin``.  A text that is null or has no letter is ``und`` with score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict_batches, dictionaries=tuple(sorted(dictionaries.items())), min_margin=min_margin), PREDICTION_SCHEMA)
