"""Approximate nearest neighbours along shifted Hilbert curves.

Every vector is projected onto a few random directions, shifted, and given its place on a
Hilbert curve; several curves with directions and shifts of their own make up for what one
misses. Spark range-partitions each curve's keys. A query meets the vectors in a window around
its place on each curve, and the exact scores of all it met decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.groups import vectors, whole_groups
from ledgerlens.llm.vectors import sampled, usable_vectors
from ledgerlens.operators.common import global_positions, saved

NEAREST = 20
QUERY_EVERY = 20
CURVES = 8
DIRECTIONS, BITS = 8, 7  # key of 56 bits
WINDOW = 0.1  # share of all vectors that a query meets on each side of its place on a curve
SAMPLE = 2000  # vectors that set the range of the projections
BLOCK_ROWS = 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of grid cells (rows of coordinates below 2**bits)."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):  # undo the rotations, from the coarsest cells to the finest
        bit, low = np.uint64(1 << b), np.uint64((1 << b) - 1)
        for i in range(len(x)):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(b)) & one != 0, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(b)) & one)
    return key


class Curves:
    """Projections, shifts and ranges of several curves, fitted on a bounded sample."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        n = min(DIRECTIONS, size)
        self.directions = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :n] for _ in range(curves)]
        self.shifts = rng.random((curves, n))
        spans = [np.quantile(sample @ d, [0.001, 0.999], axis=0) for d in self.directions]
        self.low = np.array([s[0] for s in spans])
        self.span = np.maximum([s[1] - s[0] for s in spans], 1e-300)

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """One row of keys per curve."""
        top = (1 << BITS) - 1
        keys = []
        for d, shift, low, span in zip(self.directions, self.shifts, self.low, self.span):
            cells = ((matrix @ d - low) / span + shift) / 2 * top
            keys.append(hilbert_keys(np.clip(cells, 0, top).astype(np.uint64), BITS))
        return np.array(keys).astype(np.int64)


def best_in_block(queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, own: np.ndarray, k: int):
    """(query row, id, score) of each query's ``k`` largest inner products, ties to smaller ids."""
    rough = queries @ matrix.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    found = []
    for q, scores in enumerate(rough):
        cut = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        slack = 1e-9 * (1 + abs(cut)) if np.isfinite(cut) else 0
        near = np.flatnonzero((scores >= cut - slack) & (scores > -np.inf))
        exact = (matrix[near] * queries[q]).sum(axis=1)  # the same sum for equal vectors, wherever they lie
        best = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(best), q), ids[near[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_on_curves(
    table: DataFrame, query_every: int, k: int = NEAREST, curves: int = CURVES, window: float = WINDOW
) -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose id is divisible by ``query_every``.

    ``table`` has vec_id and embedding; see ``usable_vectors`` for the rows that take part.
    Nearness is the largest inner product. Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller id. ``window`` trades work for recall: vectors without any structure
    need a tenth of all rows, clustered ones far less. A window of 1 makes the search exact.
    """
    rows = saved(usable_vectors(table))
    sample = sampled(rows, SAMPLE)
    schema = "query_id long, vec_id long, score double"
    if not sample:
        found = rows.sparkSession.createDataFrame([], schema)
        return found.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    fitted = Curves(np.array(sample), curves)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for curve, keys in enumerate(fitted.keys(vectors(batch.column("embedding")))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), curve)), pa.array(keys), *batch.columns],
                        ["curve", "key", "vec_id", "embedding"],
                    )

    total = rows.count()
    reach = max(k, int(np.ceil(window * total)))
    block = min(max(reach, 1), BLOCK_ROWS)
    blocks = -(-total // block)
    placed = global_positions(
        rows.mapInArrow(keyed, "curve long, key long, vec_id long, embedding array<double>"),
        [F.col("curve"), F.col("key"), F.col("vec_id")],
    ).withColumn("place", F.col("position") - 1 - F.col("curve") * total)
    stored = placed.select(
        F.expr(f"curve * {blocks} + place div {block}").alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding"
    )
    first = F.expr(f"greatest(0, place - {reach}) div {block}")
    last = F.expr(f"least({total - 1}, place + {reach}) div {block}")
    asking = placed.filter(F.col("vec_id") % query_every == 0).select(
        F.explode(F.sequence(first, last)).alias("b"), "curve", "vec_id", "embedding"
    ).select((F.col("curve") * blocks + F.col("b")).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, offsets in whole_groups(batches, "block"):
            asks, ids = group.column("asks").to_numpy(), group.column("vec_id").to_numpy()
            matrix = vectors(group.column("embedding"))
            for a, b in zip(offsets[:-1], offsets[1:]):
                q, c = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                for at in range(0, len(q) if len(c) else 0, 256):
                    part = q[at : at + 256]
                    own, found, score = best_in_block(matrix[part], ids[c], matrix[c], ids[part], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part][own]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

    met = stored.union(asking).repartition("block").sortWithinPartitions("block").mapInArrow(search, schema)
    met = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one, by inner product."""
    return nearest_on_curves(spark.read.parquet(f"{root}/embeddings.parquet"), QUERY_EVERY)
