"""Near-duplicate vectors against comparing all pairs, on made-up vectors."""

import itertools

import numpy as np
import pytest

from ledgerlens.llm import lattice_hashing
from ledgerlens.llm.lattice_hashing import LatticeTables, fitted_tables, near_duplicate_vectors, nearest_cells, pairs_at

SCHEMA = "vec_id long, embedding array<float>, component string, copies int"


def table(spark, vectors, more=()):
    rows = [(i, [float(x) for x in v], "c", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in more], SCHEMA)


def brute(vectors, least):
    """Links and the smallest linked id of each vector, from all cosines."""
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    while True:
        lower = np.minimum(group, np.where(linked, group[None, :], len(unit)).min(axis=1))
        if (lower == group).all():
            return {i: (int(n), int(g), bool(g == i)) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group))}
        group = lower


def found(result):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result.collect()}


@pytest.fixture(scope="module")
def with_copies():
    """Vectors of which some have copies: equal ones, close ones, and chains of them."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 64))
    vectors[100:400] = vectors[100] + 0.15 * rng.normal(size=(300, 64))
    vectors[400:460] = vectors[400]
    vectors[460:470] = 3 * vectors[400]
    for i in range(500, 530):
        vectors[i] = vectors[i - 1] + 0.3 * rng.normal(size=64)
    return vectors.astype(np.float32)


ODD = [(5000, None), (5001, [0.0] * 64), (5002, [float("nan")] * 64), (5003, [None] + [1.0] * 63), (5004, [1.0]), (5005, [])]


@pytest.mark.parametrize("block", [2048, 32])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, with_copies, block):
    monkeypatch.setattr(lattice_hashing, "BLOCK", block)  # large cells and clusters are dealt in blocks
    got = found(near_duplicate_vectors(table(spark, with_copies, ODD)))
    assert got == brute(with_copies, 0.9) | {i: (0, i, True) for i, _ in ODD}


def test_pairs_right_at_the_threshold_are_found(spark):
    pairs = np.concatenate(pairs_at(0.901, 48, 2000, 4)).astype(np.float32)
    got = found(near_duplicate_vectors(table(spark, pairs)))
    assert sum(got[i + 2000] == (1, i, False) for i in range(2000)) >= 0.95 * 2000


def test_finer_cells_for_larger_tables_keep_the_recall():
    one, near = pairs_at(0.9, 32, 2000, 5)
    sizes = []
    for rows in (10**4, 10**7, 10**9):
        tables = fitted_tables(rows, 32, 0.9)
        a, b = tables.keys(one), tables.keys(near)
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.95
        sizes.append(tables.projections.shape[2])
    assert sizes[0] < sizes[1] <= sizes[2]


def test_cells_are_the_nearest_lattice_points():
    points = np.random.default_rng(6).normal(size=(300, 8))
    cells = nearest_cells(points)
    assert (2 * cells % 2 == (2 * cells[:, :1]) % 2).all() and (cells.sum(axis=1) % 2 == 0).all()
    apart = ((points - cells) ** 2).sum(axis=1)
    for step in lattice_hashing.NEIGHBOURS:
        assert (((points - cells - step) ** 2).sum(axis=1) >= apart - 1e-9).all()


def test_a_vector_enters_different_cells():
    keys = LatticeTables(16, 3, 2, 0.9).keys(np.random.default_rng(7).normal(size=(50, 16)))
    assert all(a != b for row in keys for a, b in itertools.combinations(row.tolist(), 2))


def test_few_vectors(spark):
    assert near_duplicate_vectors(table(spark, [])).count() == 0
    assert found(near_duplicate_vectors(table(spark, [], [(7, None)]))) == {7: (0, 7, True)}
    assert found(near_duplicate_vectors(table(spark, [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]))) == {
        0: (1, 0, True), 1: (1, 0, False), 2: (0, 2, True)
    }
