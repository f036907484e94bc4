"""Quality scores of texts, learned from pairs of which one text is better than the other.

In the Bradley-Terry model, text a is preferred to text b with probability
``sigmoid(score(a) - score(b))``.  With scores linear in the features of a text,
fitting it is logistic regression on the differences of features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflows.runtime import small_side, stage_table

# Bytes by kind: capital letters, small letters and non-ASCII, digits, white space, line ends, sentence marks, other marks.
_KINDS = np.full(128, 6)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[[9, 11, 12, 13, 32]], _KINDS[10] = 0, 1, 2, 3, 4
_KINDS[[ord(mark) for mark in ".,;:?'\"()-"]] = 5


def text_features(text: str) -> list[float]:
    """What tells prose from junk: shares of kinds of characters, word lengths and repetition."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, counts[:128], 7)
    kinds[1] += counts[128:].sum()
    size = max(1.0, kinds.sum())
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    distinct = len(set(words))
    repeats = sum(map(eq, words, words[1:])) / count
    variety = np.log1p(distinct) / np.log1p(count)
    length = sum(map(len, words)) / count
    shares = [*np.sqrt(kinds / size)]
    return [*shares, np.sqrt(repeats), variety, variety ** 2, distinct / count, np.log1p(length), np.log1p(length) ** 2,
            np.log1p(count), 1 - len(set(lines)) / len(lines), float(not words)]


@dataclass(frozen=True)
class QualityModel:
    """Linear scores over standardised features; ``cut`` is the score at which a text passes."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    cut: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.means) / self.scales, -6, 6)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut, -500, 500)))


# Scores are grouped this finely, out to this distance from 0, when texts are compared.
_STEP, _REACH = 0.25, 16.0
_GROUPS = int(2 * _REACH / _STEP) + 1


def _totals(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum, over all rows, of the ``size`` numbers that ``measure`` makes of the features and verdicts of some."""

    def parts(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                total += measure(features, batch.column("better").to_numpy(zero_copy_only=False)).ravel()
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], ["place", "value"])

    found = rows.mapInArrow(parts, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    result = np.zeros(size)
    for row in found:
        result[row["place"]] = row["value"]
    return result


def _moments(features: np.ndarray, better: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(better), better.sum()], features.sum(axis=0), (features ** 2).sum(axis=0)])


def _fit_weights(rows: DataFrame, model: QualityModel, penalty: float = 1e-4) -> np.ndarray:
    """Newton's method on the mean logistic loss of all pairs of a good and a bad text.

    The loss depends on a pair's scores alone.  So texts of nearly equal score are summed up
    first, and then groups are compared instead of texts.
    """
    width = len(model.means)
    weights = np.zeros(width)
    for _ in range(30):
        current = replace(model, weights=weights)

        def grouped(features: np.ndarray, better: np.ndarray, current: QualityModel = current) -> np.ndarray:
            x = np.column_stack([np.ones(len(features)), current.standard(features)])
            group = np.rint((np.clip(x[:, 1:] @ current.weights, -_REACH, _REACH) + _REACH) / _STEP).astype(int) + _GROUPS * better
            sums = np.zeros((2 * _GROUPS, width + 1, width + 1))
            for number in np.unique(group):
                members = x[group == number]
                sums[number] = members.T @ members
            return sums

        bad, good = _totals(rows, grouped, 2 * _GROUPS * (width + 1) ** 2).reshape(2, _GROUPS, width + 1, width + 1)
        bad, good = bad[bad[:, 0, 0] > 0], good[good[:, 0, 0] > 0]
        (n_bad, x_bad), (n_good, x_good) = ((side[:, 0, 0], side[:, 0, 1:]) for side in (bad, good))
        pairs = n_bad.sum() * n_good.sum()
        gaps = (x_good @ weights / n_good)[:, None] - (x_bad @ weights / n_bad)[None, :]
        doubt = 1 / (1 + np.exp(np.clip(gaps, -500, 500)))
        curve = doubt * (1 - doubt)
        slope = penalty * weights - ((doubt @ n_bad) @ x_good - (n_good @ doubt) @ x_bad) / pairs
        cross = x_good.T @ curve @ x_bad
        bend = (np.tensordot(curve @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ curve, bad[:, 1:, 1:], 1) - cross - cross.T) / pairs
        step = np.linalg.solve(bend + penalty * np.eye(width), slope)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _place_cut(rows: DataFrame, model: QualityModel, below: int) -> float:
    """The score that ``below`` of all texts fall short of, halfway to the next one."""
    size = 4096
    reach = 6 * float(np.abs(model.weights).sum()) + 1
    low, high = -reach, reach
    for _ in range(4):
        edges = np.linspace(low, high, size + 1)

        def counts(features: np.ndarray, better: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            return np.bincount(np.searchsorted(edges, model.raw(features), "right"), minlength=size + 2)

        # The text after those that fall short lies between these edges.
        at = int(np.searchsorted(np.cumsum(_totals(rows, counts, size + 2)), below, "right"))
        low, high = edges[max(at, 1) - 1], edges[min(at, size)]

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.raw(features.flatten().to_numpy().reshape(len(features), -1)), pa.float64())

    scores = rows.select(score("features").alias("score"))
    last, first = scores.agg(F.max(F.when(F.col("score") < low, F.col("score"))), F.min(F.when(F.col("score") >= low, F.col("score")))).first()
    return float(np.mean([value for value in (last, first) if value is not None]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id, quality``) of ``docs``.

    Every good text is compared with every bad one.  The cut is the score below which lies
    the share of bad texts.  If all texts are of one kind, every text gets that
    kind's verdict.  Labels that are null or have no document are left out; without any
    label every text passes.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py() or "") for text in texts], pa.list_(pa.float64()))

    known = labels.select("doc_id", (F.col("quality") == 1).alias("better")).where("doc_id is not null and better is not null")
    # Features are taken before the join, so that no text is moved.
    rows = stage_table(docs.select("doc_id", features("text").alias("features")).join(small_side(known), "doc_id")
                       .select("better", "features"), "quality-features")
    width = len(text_features(""))
    count, good, *sums = _totals(rows, _moments, 2 + 2 * width)
    means = np.array(sums[:width]) / max(1, count)
    scales = np.sqrt(np.maximum(np.array(sums[width:]) / max(1, count) - means ** 2, 0)) + 1e-6
    # The order of sums varies from run to run; rounded, the model stays the same.
    model = QualityModel(means.round(9), scales.round(9), np.zeros(width), -1.0 if good or not count else 1.0)
    if not 0 < good < count:
        return model
    model = replace(model, weights=_fit_weights(rows, model).round(6))
    return replace(model, cut=_place_cut(rows, model, int(count - good)))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability-like score of a text, 0 to 1; texts pass from 0.5 on.  A null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(text.as_py() or "") for text in texts])
        return pa.array(model.probability(features) if len(texts) else [], pa.float64())

    return score(text)


def keep_good_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of ``docs`` whose text passes."""
    return docs.where(quality_score(model, F.col("text")) >= 0.5)
