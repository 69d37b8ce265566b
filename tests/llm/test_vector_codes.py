"""Vector codes against plain k-means over all entries, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from logalerts.llm import vector_codes


def _nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((x[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [1, 3, 500])
def test_ball_assignment_equals_a_full_search(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (60, 3)).astype(float)
    x = rng.integers(-spread, spread + 1, (3000, 3)).astype(float)
    want, error = _nearest(x, entries)
    for own in (np.zeros(len(x), np.int64), rng.integers(60, size=len(x)), want):
        best, found = vector_codes.ball_assign(x, entries, own)
        assert (found == error).all() and (best == want).all()


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-40, 40, (400, 8)), np.repeat(rng.integers(-40, 40, (2, 8)), 150, axis=0)])
    made = [(i, v.tolist(), "a", i % 3) for i, v in enumerate(vectors)]
    odd = [(2000, None, "a", 0), (2001, [1, None, 1, 1, 1, 1, 1, 1], "a", 0)]
    frame = spark.createDataFrame(made + odd, "vec_id long, vector array<long>, entry string, code int").repartition(5)
    codes, books = vector_codes.compress_vectors(frame, entries=20, rounds=3)
    want = [vectors[:20, 2 * p:2 * p + 2].copy() for p in range(4)]
    for _ in range(3):
        for p, entries in enumerate(want):
            own = _nearest(vectors[:, 2 * p:2 * p + 2], entries)[0]
            for e in set(own.tolist()):
                entries[e] = vectors[own == e, 2 * p:2 * p + 2].sum(axis=0) // (own == e).sum()
    assert (books == np.array(want)).all()
    last = [_nearest(vectors[:, 2 * p:2 * p + 2], want[p]) for p in range(4)]
    assert {(r.vec_id, r.entry, bytes(r.code), r.error) for r in codes.collect()} == {
        (i, "a", bytes(int(last[p][0][i]) for p in range(4)), int(sum(last[p][1][i] for p in range(4)))) for i in range(len(vectors))}


def test_few_uneven_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [5, 5, 5, 5, 5]), (2, [5]), (3, []), (None, [1 << 40])], "vec_id long, vector array<long>")
    codes, books = vector_codes.compress_vectors(frame)
    assert books.shape == (4, 4, 2) and {r.vec_id: r.error for r in codes.collect()} == {1: 0, 2: 0, 3: 0, None: 0}
    codes, books = vector_codes.compress_vectors(frame.limit(0))
    assert codes.collect() == [] and books.size == 0
