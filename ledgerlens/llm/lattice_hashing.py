"""Near-duplicate vectors by lattice hashing.

Random projections send vectors to eight dimensions, where each is decoded to its nearest point
of the E8 lattice; vectors of one cell are candidates. Each vector is entered into its own cell
and the neighbouring cells it lies closest to, in several tables, so similar vectors on both
sides of a border still meet. Short copies of the vectors rule out most candidates. What is left
forms clusters, inside which the full vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.groups import vectors, whole_groups
from ledgerlens.llm.vectors import usable_vectors
from ledgerlens.llm.words import mix
from ledgerlens.operators.common import is_small, saved

SIMILARITY = 0.9
PROBES = 3  # neighbouring cells entered beside a vector's own
MISS = 0.02  # highest probability that a pair right at the threshold meets in no table
CELL = 4.5  # size of the cells, in typical distances of a pair at the threshold
CANDIDATES = 65_536  # vectors that one vector may meet by chance before cells are made finer
BLOCK = 2048  # members of a cell or cluster compared in one task with as many others
ROUNDING = 0.002  # most that half-precision copies change a cosine


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    pairs = [(i, j, s, t) for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, s, t) in zip(whole, pairs):
        row[i], row[j] = s, t
    halves = np.array([signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])
    return np.concatenate([whole, halves])


NEIGHBOURS = _shortest()


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum."""
    near = np.rint(points)
    off = points - near
    worst = np.abs(off).argmax(axis=1)[:, None]
    step = np.where(np.take_along_axis(off, worst, 1) >= 0, 1.0, -1.0) * (near.sum(axis=1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, 1) + step, 1)
    return near


def nearest_cells(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each eight-dimensional point."""
    whole, halves = _even(points), _even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - halves) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, halves)


class LatticeTables:
    """Cells of unit vectors in several tables, each of one or more projections to eight dimensions."""

    def __init__(self, dimensions: int, tables: int, blocks: int, similarity: float) -> None:
        rng = np.random.default_rng(8)
        size = CELL * sqrt(2 - 2 * similarity)
        self.projections = rng.normal(size=(tables, dimensions, 8 * blocks)) / size
        self.factors = rng.integers(1, 2**63, 8 * blocks, dtype=np.uint64) | np.uint64(1)

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """For each vector its own cell and the ``PROBES`` closest neighbouring ones, in all tables."""
        found = []
        for table, projection in enumerate(self.projections):
            points = (matrix @ projection).reshape(-1, 8)
            cells = nearest_cells(points)
            own = (2 * cells).astype(np.int64).astype(np.uint64).reshape(len(matrix), -1) * self.factors
            closest = ((points - cells) @ NEIGHBOURS.T).reshape(len(matrix), -1)
            closest = np.argpartition(-closest, PROBES, axis=1)[:, :PROBES]
            block, step = np.divmod(closest, len(NEIGHBOURS))
            steps = (2 * NEIGHBOURS).astype(np.int64).astype(np.uint64)[step]
            moves = (steps * self.factors.reshape(-1, 8)[block]).sum(axis=2)
            base = own.sum(axis=1, keepdims=True)
            found.append(mix(np.concatenate([base, base + moves], axis=1) + mix(np.array([table + 1], np.uint64))))
        return np.concatenate(found, axis=1).view(np.int64)


def pairs_at(similarity: float, dimensions: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random pairs of unit vectors with exactly this cosine."""
    one, other = np.random.default_rng(seed).normal(size=(2, n, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, similarity * one + sqrt(1 - similarity**2) * other


def fitted_tables(rows: int, dimensions: int, similarity: float) -> LatticeTables:
    """Tables in which a pair right at the threshold meets, but for ``MISS``.

    How often pairs meet is measured on random vectors. The more rows there are, the more
    projections make up a table, so that a vector meets few others by chance.
    """
    one, near = pairs_at(similarity, 64, 4000, 1)
    for blocks in range(1, 9):
        table = LatticeTables(64, 1, blocks, similarity)
        a, b = table.keys(one), table.keys(near)
        meet = max((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean(), 1e-3)
        tables = ceil(log(MISS) / log(1 - min(meet, 1 - 1e-9)))
        _, sizes = np.unique(a, return_counts=True)
        chance = (sizes * (sizes - 1.0)).sum() / (4000 * 3999)
        if rows * chance * tables <= CANDIDATES:
            break
    return LatticeTables(dimensions, tables, blocks, similarity)


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group to tasks so that every two of them meet in exactly one.

    A group of at most ``BLOCK`` is one task's. A larger one is dealt in blocks (``own``), and
    every two blocks meet. Adds ``task`` and ``own``.
    """
    large = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK)
    large = saved(large.select(group, F.ceil(F.col("n") / BLOCK).alias("blocks")))
    large = F.broadcast(large) if is_small(large) else large
    dealt = members.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, cast(blocks - 1 as int))")))
    pair = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("task", F.when(F.col("blocks") == 1, F.col(group)).otherwise(pair)).drop("other", "blocks", group)


def _close_pairs(matrix: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of one task's unit vectors with at least this cosine: across its two blocks, or within its only one."""
    a = np.flatnonzero(own == own.min())
    b = np.flatnonzero(own == own.max())
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(a), 512):
        close = matrix[a[at : at + 512]] @ matrix[b].T >= least
        if own[a[0]] == own[b[0]]:
            close = np.triu(close, at + 1)
        i, j = np.nonzero(close)
        found.append((a[at + i], b[j]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it reaches over the pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b, before[a], before[b]):
            np.minimum.at(root, end, low)
        root = root[root]
        if (root == before).all():
            return root


def _candidates(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that span the members of each cell whose short copies are similar enough."""
    for group, offsets in whole_groups(batches, "task"):
        ids, own = group.column("vec_id").to_numpy(), group.column("own").to_numpy()
        short = np.frombuffer(b"".join(group.column("short").to_pylist()), np.float16).reshape(len(ids), -1).astype(np.float32)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a > 1:
                root = _roots(*_close_pairs(short[a:b], own[a:b], least), b - a)
                moved = np.flatnonzero(root != np.arange(b - a))
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a + moved]), pa.array(ids[a + root[moved]])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each member of a cluster the number of vectors linked to it, and a linked or reached one."""
    for group, offsets in whole_groups(batches, "task"):
        ids, own, copies = (group.column(c).to_numpy() for c in ("vec_id", "own", "copies"))
        matrix = vectors(group.column("embedding"))
        matrix = matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))
        for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            a, b = _close_pairs(matrix[s:e], own[s:e], least)
            linked = np.bincount(a, copies[s + b], e - s) + np.bincount(b, copies[s + a], e - s)
            at = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[s + at]), pa.array(ids[s + _roots(a, b, e - s)[at]]), pa.array(linked[at].astype(np.int64))],
                ["a", "b", "linked"],
            )


def near_duplicate_vectors(table: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``table`` (vec_id, embedding, any other columns): links and group.

    Vectors are linked when their cosine, in double precision, is at least ``similarity``.
    ``n_links`` is the number of other vectors linked directly, ``component_id`` the smallest
    vec_id reachable over links, itself included, and ``kept`` tells whether that is the row's
    own. Every link listed is exact; a pair right at the threshold is missed with a probability
    of ``MISS``, closer pairs less often, and equal vectors never.

    See ``usable_vectors`` for the rows that take part (zero vectors do not); the others have no
    links and are kept. Rows that share a vec_id are one vector. A row without vec_id is a group
    of its own with a null component_id.
    """
    if not 0 < similarity < 1:
        raise ValueError("similarity must be between 0 and 1")
    rows = saved(usable_vectors(table))
    # Equal vectors are one member; the smallest id speaks for all.
    members = saved(rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    repeated = members.filter("copies > 1")
    repeated = F.broadcast(repeated) if is_small(repeated, 10_000) else repeated
    copies = rows.join(repeated.withColumnRenamed("vec_id", "rep"), "embedding").select("vec_id", "rep", "copies")
    first = members.first()
    if first is None:
        return table.select(
            F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"),
        )
    tables = fitted_tables(members.count(), len(first["embedding"]), similarity)

    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = vectors(batch.column("embedding"))
                matrix = matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))
                keys, short = tables.keys(matrix), matrix.astype(np.float16)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([s.tobytes() for s in short], pa.binary()), lists],
                    ["vec_id", "short", "cells"],
                )

    met = saved(members.select("vec_id", "embedding").mapInArrow(entered, "vec_id long, short binary, cells array<long>"))
    met = _dealt(met.select("vec_id", "short", F.explode("cells").alias("cell")), "cell")
    maybe = met.repartition("task").sortWithinPartitions("task").mapInArrow(
        lambda batches: _candidates(batches, similarity - ROUNDING), "a long, b long"
    )
    clusters = saved(components(maybe))
    clusters = F.broadcast(clusters) if is_small(clusters) else clusters
    full = _dealt(members.join(clusters.withColumnRenamed("id", "vec_id"), "vec_id"), "component")
    links = saved(full.repartition("task").sortWithinPartitions("task").mapInArrow(
        lambda batches: _links(batches, similarity), "a long, b long, linked long"
    ))
    same = copies.filter("vec_id != rep").select(F.col("vec_id").alias("a"), F.col("rep").alias("b"))
    groups = components(links.select("a", "b").union(same)).withColumnRenamed("id", "vec_id")
    linked = links.groupBy(F.col("a").alias("rep")).agg(F.sum("linked").alias("linked"))
    shared = copies.withColumn("linked", F.col("copies") - 1).select("vec_id", "rep", "linked")
    counts = linked.select(F.col("rep").alias("vec_id"), "linked").union(
        shared.select("vec_id", "linked")
    ).union(shared.filter("vec_id != rep").join(linked.withColumnRenamed("linked", "more"), "rep").select("vec_id", "more"))
    counts = counts.groupBy("vec_id").agg(F.sum("linked").alias("n_links"))
    return table.select(F.col("vec_id").cast("long")).join(groups, "vec_id", "left").join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored embedding, at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
