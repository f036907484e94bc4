"""Token ids of a corpus in compact binary files.

Documents are stored in ascending ``doc_id`` order over a series of files.  One
file holds, all little-endian:

* the ids of its documents one after another, in two bytes each when the
  vocabulary allows, else in four;
* the ``doc_id`` of each document, in eight bytes;
* the boundaries between documents as an Elias-Fano sequence: the low bits of
  each boundary packed side by side, the high bits in unary code, and the place
  of every 256th one in the unary code, from which any boundary is found without
  a table of offsets;
* a fixed-size footer with the lengths of these parts.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflows.llm.memo import Memo
from tradeflows.paths import open_file_system, qualified
from tradeflows.runtime import stage_table

MAGIC = b"TOKIDS01"
FOOTER = struct.Struct("<8sQQQQQ")  # magic, id width, documents, ids, low bits, bytes of unary code
SAMPLE = 256
NO_DOC_ID = np.iinfo(np.int64).min

# Texts are encoded in units that repeat often: a word of Latin letters with the
# blank before it, or a run of white space with all that follows up to the next
# white space.  A byte-level tokenizer never joins characters across the ends of
# such a unit.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
UNITS = re.compile(rf"{_WORD}(?=[\x00-@\[-`{{-\x7f]|\Z)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
WORD = re.compile(_WORD)

# Byte-level vocabularies write a byte as the Latin-1 character of its value if
# that is printable, else as the next free character from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte)]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        low_bits = max(0, int(values[-1]) // len(values)).bit_length() - 1 if len(values) and values[-1] >= len(values) else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        bits[ones] = 1
        return cls(len(values), low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u8"))

    def select(self, k: int) -> int:
        """The ``k``-th value, read from the stretch of unary code after the nearest sample."""
        place = int(self.samples[k // SAMPLE])
        end = int(self.samples[k // SAMPLE + 1]) + 1 if k // SAMPLE + 1 < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[place // 8:(end + 7) // 8], bitorder="little")
        bits[:place % 8] = 0
        one = place // 8 * 8 + int(np.flatnonzero(bits)[k % SAMPLE])
        first = k * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (one - k) << self.low_bits | (part >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.int64) << self.low_bits
        if not self.low_bits:
            return high
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        return high | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


class TokenFile:
    """Random access to one file's documents; ``data`` is its bytes or a memory map of them."""

    def __init__(self, data):
        magic, width, docs, ids, low_bits, high_bytes = FOOTER.unpack(bytes(data[len(data) - FOOTER.size:]))
        if magic != MAGIC:
            raise ValueError("not a token file")
        sizes = [ids * width, docs * 8, ((docs + 1) * low_bits + 7) // 8, high_bytes, -(-(docs + 1) // SAMPLE) * 8]
        kinds = ["<u2" if width == 2 else "<u4", "<i8", "u1", "u1", "<u8"]
        starts = np.cumsum([0, *sizes])
        parts = [np.frombuffer(data, kind, size // np.dtype(kind).itemsize, int(start))
                 for kind, size, start in zip(kinds, sizes, starts)]
        self.ids, self.doc_ids = parts[:2]
        self.boundaries = EliasFano(docs + 1, low_bits, *parts[2:])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def document(self, k: int) -> np.ndarray:
        """Ids of the ``k``-th document of the file."""
        return self.ids[self.boundaries.select(k):self.boundaries.select(k + 1)]


def write_token_file(out, documents: Iterator[tuple[int, bytes]], width: int) -> tuple[int, int]:
    """Write (doc_id, id bytes) pairs to an open file; returns the numbers of documents and ids.

    Ids go out as they come, so only one boundary per document is held.
    """
    doc_ids, ends = [], [0]
    for doc_id, ids in documents:
        out.write(ids)
        doc_ids.append(doc_id)
        ends.append(ends[-1] + len(ids) // width)
    index = EliasFano.encode(np.array(ends))
    for part in (np.array(doc_ids, "<i8"), index.low, index.high, index.samples):
        out.write(part.tobytes())
    out.write(FOOTER.pack(MAGIC, width, len(doc_ids), ends[-1], index.low_bits, len(index.high)))
    return len(doc_ids), ends[-1]


@lru_cache(maxsize=1)
def _unit_encoder(tokenizer_json: str, kind: str) -> Memo:
    """Id bytes of a unit; kept between the tasks of one worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, code = tokenizer.model, "H" if kind == "<u2" else "I"

    def encode(unit: str) -> bytes:
        if WORD.fullmatch(unit):
            # A single word needs no splitting, so it goes straight to the merges.
            ids = [token.id for token in model.tokenize(unit.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = tokenizer.encode(unit, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{code}", *ids)

    return Memo(encode)


def _encode_batches(batches, tokenizer_json: str, end_id: int, width: int, bounds: np.ndarray):
    kind = "<u2" if width == 2 else "<u4"
    memo, end = _unit_encoder(tokenizer_json, kind), np.array([end_id], kind).tobytes()
    for batch in batches:
        doc_ids, texts = batch.columns
        ids = [b"".join(map(memo.__getitem__, UNITS.findall(text.as_py() or ""))) + end for text in texts]
        shards = np.searchsorted(bounds, doc_ids.fill_null(int(NO_DOC_ID)).to_numpy(), side="right")
        yield pa.record_batch([pa.array(shards, pa.int32()), doc_ids, pa.array(ids, pa.binary())], ["shard", "doc_id", "ids"])


def _write_batches(batches, folder: str, width: int):
    documents = ((row["doc_id"], row["ids"], row["shard"]) for batch in batches for row in batch.to_pylist())
    first = next(documents, None)
    if first is None:
        return
    file_system, plain = open_file_system(f"{folder}/{uuid.uuid4().hex}.tokens")

    def pairs():
        yield NO_DOC_ID if first[0] is None else first[0], first[1]
        for doc_id, ids, _ in documents:
            yield NO_DOC_ID if doc_id is None else doc_id, ids

    with file_system.open_output_stream(plain) as out:
        docs, ids = write_token_file(out, pairs(), width)
    name = plain.rpartition("/")[2]
    yield pa.RecordBatch.from_pylist([{"shard": first[2], "name": name, "docs": docs, "ids": ids}])


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, file_bytes: int = 256 << 20) -> DataFrame:
    """Encode every text and store the ids under ``folder``; returns the list of files.

``tokenizer_json`` is the content of a ``tokenizers`` file of a byte-level
    tokenizer; each document's ids are followed by ``end_id``.  A null text counts as empty; a document without a ``doc_id``
    comes first.  The list (``shard, name, docs, ids``) is kept in ``folder`` as
    well: a file that a lost or repeated task left behind is not on it.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    folder = qualified(spark, folder)
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // file_bytes)
    cuts = [k / files for k in range(1, files)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", cuts, max(10_000, 10 * files))).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))
    encode = partial(_encode_batches, tokenizer_json=tokenizer_json, end_id=end_id, width=width, bounds=bounds)
    written = (
        docs.mapInArrow(encode, "shard int, doc_id long, ids binary")
        .repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("doc_id")
        .mapInArrow(partial(_write_batches, folder=folder, width=width), "shard long, name string, docs long, ids long")
    )
    open_file_system(folder)[0].create_dir(open_file_system(folder)[1], recursive=True)
    written.write.parquet(f"{folder}/files.parquet")
    return spark.read.parquet(f"{folder}/files.parquet")


def _read_batches(batches, folder: str):
    for batch in batches:
        for row in batch.to_pylist():
            file_system, plain = open_file_system(f"{folder}/{row['name']}")
            with file_system.open_input_file(plain) as source:
                tokens = TokenFile(source.read_buffer())
            ends = tokens.boundaries.values()
            for first in range(0, len(tokens), 512):
                cuts = ends[first:first + 513]
                ids = tokens.ids[cuts[0]:cuts[-1]].astype("<u4").tobytes()
                doc_ids = tokens.doc_ids[first:first + 512]
                yield pa.record_batch([
                    pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_DOC_ID),
                    pa.array(cuts[:-1] + row["before"], pa.int64()),
                    pa.array([ids[4 * (a - cuts[0]):4 * (b - cuts[0])] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ], ["doc_id", "start", "ids"])


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids
    as little-endian unsigned 32-bit numbers.
    """
    spark = files.sparkSession
    # One row per file; the running sum needs them in order.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("shard", "name", before.alias("before"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "shard").mapInArrow(
        partial(_read_batches, folder=qualified(spark, folder)), "doc_id long, start long, ids binary")
