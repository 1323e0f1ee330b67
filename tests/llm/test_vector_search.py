"""Both vector searches against brute force, with vectors that take no part."""

import numpy as np
import pytest

from ledgerlens.llm.curve_neighbours import hilbert_keys, nearest_on_curves
from ledgerlens.llm.pivot_search import exact_nearest, quantised

SCHEMA = "vec_id long, embedding array<float>, rank string, score int"


def table(spark, vectors, more=()):
    rows = [(i, [float(x) for x in v], "r", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in more], SCHEMA)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 16))
    vectors[100:140] = vectors[100]  # copies tie
    return vectors.astype(np.float32)


ODD = [
    (2000, None), (2050, [float("nan")] * 16), (2100, [float("inf")] + [0.0] * 15), (2150, [None] + [1.0] * 15),
    (None, [1.0] * 16), (2200, [1.0, 2.0]), (2250, []),
]


def brute(vectors, every, k):
    scores = vectors @ vectors.T
    out = {}
    for q in range(0, len(vectors), every):
        ids = np.delete(np.arange(len(vectors)), q)
        order = np.lexsort((ids, -scores[q, ids]))[:k]
        out[q] = [(int(ids[j]), scores[q, ids[j]]) for j in order]
    return out


def found(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_pivot_search_is_exact(spark, clustered):
    got = found(exact_nearest(table(spark, clustered, ODD), 50, 5))
    assert got == brute(np.floor(clustered.astype(float) * 256).astype(np.int64), 50, 5)


def test_scores_of_long_vectors_are_exact_or_refused():
    long = quantised(np.array([[1e6] * 64, [-1e6] * 64]))
    assert int(long[0] @ long[1]) == -64 * 256_000_000**2
    for matrix in ([[1e7] * 64], [[1e300, 1.0]]):
        with pytest.raises(OverflowError):
            quantised(np.array(matrix))


def test_curve_search_with_a_full_window_is_exact(spark, clustered):
    got = found(nearest_on_curves(table(spark, clustered, ODD), 20, 20, window=1))
    want = brute(clustered.astype(float), 20, 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]], abs=1e-9)


def test_curve_search_finds_nine_in_ten(spark, clustered):
    got = found(nearest_on_curves(table(spark, clustered), 20, 20))
    want = brute(clustered.astype(float), 20, 20)
    hits = sum(s >= want[q][-1][1] - 1e-9 for q in want for _, s in got[q])
    assert hits >= 0.9 * 20 * len(want)


@pytest.mark.parametrize("search", [exact_nearest, nearest_on_curves])
def test_few_vectors(spark, search):
    assert search(table(spark, []), 50).count() == 0
    assert search(table(spark, [[1.0, 0.0]]), 50).count() == 0
    assert found(search(table(spark, [[1.0, 0.0], [0.5, 1.0]]), 50)).keys() == {0}
    assert search(table(spark, [], [(0, None)]), 50).count() == 0


def test_neighbouring_hilbert_keys_are_neighbouring_cells():
    cells = np.array([(x, y) for x in range(8) for y in range(8)])
    path = cells[np.argsort(np.ravel(hilbert_keys(cells, 3)))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
