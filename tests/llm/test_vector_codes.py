"""Vector codes against plain integer arithmetic.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tradeflows.llm.vector_codes import Moves, assign, compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, codes string, `row.x` int"


def brute_force(vectors, parts, entries, rounds):
    """Codes and errors of (key, vector) pairs by comparing everything with everything."""
    points = [np.floor(256 * np.array(v)).astype(object).reshape(parts, -1) for _, v in sorted(vectors)]
    books = [[point[part] for point in points[:entries]] for part in range(parts)]

    def nearest(part, x):
        return min((sum((x - entry) ** 2), k) for k, entry in enumerate(books[part]))

    for _ in range(rounds):
        taken = [[nearest(part, point[part])[1] for part in range(parts)] for point in points]
        for part in range(parts):
            for k in range(len(books[part])):
                own = [point[part] for point, codes in zip(points, taken) if codes[part] == k]
                if own:
                    books[part][k] = sum(own) // len(own)
    best = [[nearest(part, point[part]) for part in range(parts)] for point in points]
    return {key: (bytes(k for _, k in found), sum(d for d, _ in found)) for (key, _), found in zip(sorted(vectors), best)}, books


@pytest.mark.parametrize("count,entries,rounds", [(300, 16, 4), (5, 16, 2), (40, 1, 2)])
def test_codes_equal_brute_force(spark, count, entries, rounds):
    draw = np.random.default_rng(count)
    # Coarse steps make many equal distances.
    vectors = [(k, (draw.integers(-6, 7, 8) / 256 + (k % 5) / 64).tolist()) for k in range(count)]
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [math.nan] * 8), (903, [math.inf] + [0.0] * 7), (904, [-math.inf] * 8)]
    rows = [(key, vector, key % 3, "x", 1) for key, vector in vectors + odd]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries, rounds=rounds)
    want, want_books = brute_force(vectors, 4, entries, rounds)
    assert {row.vec_id: (bytes(row.code), row.error) for row in coded.collect()} == want
    assert books.tolist() == [[list(entry) for entry in book] for book in want_books]
    assert coded.columns == ["vec_id", "label", "codes", "row.x", "code", "error"]


def test_no_vectors_and_unfit_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA), parts=4)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="components"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 8, 1, "x", 1), (2, [1.0] * 4, 1, "x", 1)], SCHEMA), parts=4)
    coded, _ = compress_vectors(spark.createDataFrame([(1, [1e300, -1e300, 0.0, 0.0], 1, "x", 1)], SCHEMA), parts=2)
    assert coded.first().error == 0


def test_bounds_settle_most_parts_and_change_nothing():
    draw = np.random.default_rng(1)
    centres = draw.integers(-2000, 2000, (1, 12, 4))
    points = (centres[0][draw.integers(0, 12, 4000)] + draw.integers(-60, 61, (4000, 4)))[:, None, :].astype(float)
    history, state, scanned = [centres + draw.integers(-90, 91, centres.shape).astype(float)], (), []
    for _ in range(5):
        codes, bounds, stamps, errors, scans = assign(points, history, *state)
        state = codes, bounds, stamps
        alone = assign(points, history)
        assert (codes == alone[0]).all() and (errors == alone[3]).all()
        scanned.append(scans)
        history.append(np.array([[points[codes[:, 0] == k, 0].mean(0).round() if (codes[:, 0] == k).any() else history[-1][0, k] for k in range(12)]]))
    assert scanned[0] == 4000 and max(scanned[1:]) < 2000


def test_net_moves_are_no_larger_than_the_sum_of_steps():
    # One entry goes out and comes back; the other stays.
    history = [np.array([[[float(x), 0.0], [50.0, 0.0]]]) for x in (0, 9, 1)]
    moves = Moves(history)
    assert moves.moved[:, 0, 0].tolist() == [1, 8, 0]
    assert moves.of_others(0, np.array([0, 1, 0]), np.array([1, 1, 0])).tolist() == [1, 8, 0]
