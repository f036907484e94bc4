"""Compression of vectors into short codes, by a codebook for each part of the vector.

Each part of a vector is replaced by the number of the nearest entry in the part's
codebook; the codebooks move to the means of their parts in rounds.  All numbers
are integers, so results don't depend on how the rows are split.

Most parts keep their entry between rounds.  To see that without comparing all entries, each
part remembers a lower bound of its distance to the entries it didn't take, and the round in
which that was measured.  Since then an entry has come nearer by no more than the
distance between its place of that round and its place now (the norm of the sum of its
moves, which is at most the sum of their norms).  The codebooks of all rounds are kept for this.
Parts that the bound doesn't settle are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflows.runtime import stage_table

# Components are stored as floor(SCALE * x), within +-LIMIT, so that squared distances stay exact in doubles.
SCALE = 256
LIMIT = 1 << 21


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` without rows whose vector is null or has null or non-finite components."""
    x = F.col(f"`{vector}`")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(x.isNotNull() & ~F.coalesce(odd, F.lit(True)))


def _integers(column: pa.Array, parts: int) -> np.ndarray:
    """Scaled vectors as whole numbers, an array of rows, parts and components."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.float64).reshape(len(column), parts, -1)
    values = np.floor(SCALE * np.asarray(column.flatten(), np.float64))
    return np.clip(values, -LIMIT, LIMIT).reshape(len(column), parts, -1)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries; exact, as every term is a whole number below 2**53."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(1)


class Moves:
    """How far entries have moved between an earlier round and now, rounded up."""

    def __init__(self, history: list[np.ndarray]):
        now = history[-1]
        # Rounds, parts, entries.
        moved = np.ceil(np.sqrt(np.stack([((now - then) ** 2).sum(2) for then in history])))
        order = np.sort(moved, axis=2)
        self.most, self.next = order[:, :, -1], order[:, :, -2] if moved.shape[2] > 1 else order[:, :, -1]
        self.moved = moved

    def of_others(self, part: int, stamps: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The largest move of any entry but the one taken, since the round of each stamp."""
        most = self.most[stamps, part]
        return np.where(self.moved[stamps, part, codes] == most, self.next[stamps, part], most)


def assign(points: np.ndarray, history: list[np.ndarray], codes=None, bounds=None, stamps=None):
    """Nearest entries of the last codebooks, for ``points`` of shape (rows, parts, components).

    ``codes``, ``bounds`` and ``stamps`` are the results of an earlier round, if any.
    Returns the new ones, the squared distances, and how many parts were compared with all entries.
    """
    rows, parts, _ = points.shape
    books, first = history[-1], codes is None
    codes = np.zeros((rows, parts), np.uint8) if first else codes.copy()
    bounds = np.zeros((rows, parts), np.int32) if first else bounds.copy()
    stamps = np.zeros((rows, parts), np.uint16) if first else stamps.copy()
    errors, scans, moves = np.zeros((rows, parts)), 0, Moves(history)
    for part in range(parts):
        own = points[:, part]
        if first:
            left = np.arange(rows)
        else:
            errors[:, part] = ((own - books[part, codes[:, part]]) ** 2).sum(1)
            # Strictly nearer than any other entry can be, so not even a tie is missed.
            room = bounds[:, part] - moves.of_others(part, stamps[:, part], codes[:, part])
            left = np.flatnonzero(~(room > np.sqrt(errors[:, part])))
        if len(left):
            found = _distances(own[left], books[part])
            nearest = found.argmin(1)
            taken = np.arange(len(left)), nearest
            codes[left, part], errors[left, part] = nearest, found[taken]
            found[taken] = np.inf
            others = np.minimum(found.min(1), float(2 ** 60))
            bounds[left, part] = np.floor(np.sqrt(others))
            stamps[left, part] = len(history) - 1
            scans += len(left)
    return codes, bounds, stamps, errors.astype(np.int64), scans


def _unpack(column, kind: str, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, parts)


def _pack(values: np.ndarray) -> pa.Array:
    width = values.dtype.itemsize * values.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _assign_batches(batches: Iterator[pa.RecordBatch], history: list[np.ndarray], parts: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Codes and errors; unless it is the ``last`` round, also the scaled vector and what the next round needs."""
    for batch in batches:
        if not len(batch):
            continue
        earlier = ()
        if "codes" in batch.schema.names:
            earlier = (_unpack(batch.column("codes"), "u1", parts), _unpack(batch.column("bounds"), "<i4", parts),
                       _unpack(batch.column("stamps"), "<u2", parts))
        points = _integers(batch.column("vector"), parts)
        codes, bounds, stamps, errors, _ = assign(points, history, *earlier)
        columns = {"row": batch.column("row"), "codes": _pack(codes)}
        if last:
            columns["error"] = pa.array(errors.sum(1))
        else:
            columns |= {"vector": _pack(points.reshape(len(points), -1).astype("<i4")), "bounds": _pack(bounds), "stamps": _pack(stamps)}
        yield pa.record_batch(columns)


def _sum_batches(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """One task's counts and component sums for each part and entry."""
    parts, entries, width = shape
    counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        cells = (_unpack(batch.column("codes"), "u1", parts) + np.arange(parts) * entries).ravel()
        points = _integers(batch.column("vector"), parts).reshape(-1, width)
        counts += np.bincount(cells, minlength=len(counts))
        for k in range(width):
            sums[:, k] += np.bincount(cells, points[:, k], len(counts)).astype(np.int64)
    used = np.flatnonzero(counts)
    cells, places = np.repeat(used, width + 1), np.tile(np.arange(width + 1), len(used))
    values = np.concatenate([sums[used], counts[used, None]], 1).ravel()
    yield pa.record_batch([pa.array(cells), pa.array(places), pa.array(values)], ["cell", "place", "total"])


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the floor of its parts' mean; unused entries stay."""
    width = books.shape[2]
    totals = assigned.select("codes", "vector").mapInArrow(
        partial(_sum_batches, shape=books.shape), "cell long, place long, total long").groupBy("cell", "place").agg(F.sum("total").alias("total"))
    # One number for each component of each entry, whatever the number of vectors.
    found = {(row["cell"], row["place"]): row["total"] for row in totals.collect()}
    moved = books.copy().reshape(-1, width)
    for cell in {cell for cell, _ in found}:
        moved[cell] = [found[cell, place] // found[cell, width] for place in range(width)]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (one byte a part) and ``error``, and the codebooks (parts, entries, components).

    Rows whose vector is null or has null or non-finite components are dropped; all others need one
    length, a multiple of ``parts``.  Components count as ``floor(256 * x)``, and beyond +-8192 as that bound.  The codebooks start as
    the parts of the first ``entries`` vectors by ``key``, or of all if there are fewer, and move ``rounds`` times.  A part takes the
    nearest entry, the lower number among equals; ``error`` sums the squared distances.  Without any
    vector, the result is empty and so are the codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    names = vectors.columns
    row = F.struct(*[F.col(f"`{name}`") for name in names if name != vector]).alias("row")
    kept = whole_vectors(vectors, vector).select(row, F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    first = kept.orderBy(F.col("row")[key].asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    lengths = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if first and (lengths[0] != lengths[1] or lengths[0] % parts or not lengths[0]):
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components, not one multiple of {parts}")
    history = [np.zeros((parts, 0, 0))]
    if first:
        start = _integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts)
        history = [start.transpose(1, 0, 2)]
    state = {name: T.BinaryType() for name in ("vector", "bounds", "stamps")}
    assigned = kept
    for done in range(rounds + 1):
        last = done == rounds
        assign_all = partial(_assign_batches, history=history, parts=parts, last=last)
        schema = T.StructType([kept.schema["row"], T.StructField("codes", T.BinaryType())])
        for name, kind in ({"error": T.LongType()} if last else state).items():
            schema.add(name, kind)
        assigned = stage_table(assigned.mapInArrow(assign_all, schema), "vector-codes")
        if first and not last:
            history.append(_moved_books(assigned, history[-1]))
    others = [F.col("row")[name].alias(name) for name in names if name != vector]
    return assigned.select(*others, F.col("codes").alias("code"), "error"), history[-1].astype(np.int64)
