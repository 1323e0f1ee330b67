"""Exact top-k inner products through a table of distances to pivots.

The distances of all vectors to a few pivots are computed once. For a query and a candidate
the largest difference of their distances to a pivot bounds their own distance from below, and
so their inner product from above. Candidates are evaluated in the order of their bounds until
no bound can reach the k-th best score, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.groups import vectors, whole_groups
from ledgerlens.llm.vectors import sampled, usable_vectors
from ledgerlens.operators.common import saved

NEAREST = 5
QUERY_EVERY = 50
SCALE = 256
PIVOTS = 32
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4096
STEP = 512  # candidates evaluated between two looks at the bounds


def quantised(matrix: np.ndarray) -> np.ndarray:
    """Components times 256, rounded down.

    Raises OverflowError for vectors so long that their scores might not fit 64 bits: with 64
    components, that takes values of about a million.
    """
    whole = np.floor(matrix * SCALE)
    with np.errstate(over="ignore"):
        if (whole**2).sum(axis=1).max(initial=0) >= 2.0**62:
            raise OverflowError("vectors are too long for 64-bit scores; scale them down before the search")
    return whole.astype(np.int64)


def distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((matrix - p) ** 2.0).sum(axis=1)) for p in pivots.astype(float)], axis=1)


def best_by_bound(query, own_id, own_table, ids, matrix, table, squares, k) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products with ``query``, found in bound order."""
    apart = np.abs(table - own_table).max(axis=1)
    size = float((query.astype(float) ** 2).sum())
    slack = 1e-6 * (size + squares) + 1  # covers the rounding of the distances
    bound = (size + squares - apart**2) / 2 + slack
    order = np.argsort(-bound)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(best) == k and bound[order[at]] < best[-1]:
            break
        near = order[at : at + STEP]
        near = near[ids[near] != own_id]
        best_ids, best = np.r_[best_ids, ids[near]], np.r_[best, matrix[near] @ query]
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def exact_nearest(table: DataFrame, query_every: int, k: int = NEAREST, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` largest integer inner products of every vector whose id is divisible by ``query_every``.

    ``table`` has vec_id and embedding; see ``usable_vectors`` for the rows that take part (zero
    vectors do). Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    Queries and candidates meet block by block, so no task holds more than one block of each.
    A vector too long for 64-bit scores fails the search; see ``quantised``.
    """
    rows = saved(usable_vectors(table, zero=True))
    chosen = sampled(rows, pivots)
    schema = "query_id long, vec_id long, score long"
    if not chosen:
        found = rows.sparkSession.createDataFrame([], schema)
        return found.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    points = quantised(np.array(chosen))

    def tabled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = quantised(vectors(batch.column("embedding")))
                lists = [
                    pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                    for x in (whole, distances(whole, points))
                ]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *lists], ["vec_id", "vector", "pivots"])

    known = saved(rows.mapInArrow(tabled, "vec_id long, vector array<long>, pivots array<double>"))
    asking = known.filter(F.col("vec_id") % query_every == 0)
    blocks, groups = -(-known.count() // BLOCK_ROWS), max(1, -(-asking.count() // BLOCK_QUERIES))

    def spread(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    stored = known.select("*", every(groups).alias("g")).select(
        (spread(blocks) * groups + F.col("g")).alias("block"), F.lit(False).alias("asks"), *known.columns
    )
    asked = asking.select("*", every(blocks).alias("b")).select(
        (F.col("b") * groups + spread(groups)).alias("block"), F.lit(True).alias("asks"), *known.columns
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, offsets in whole_groups(batches, "block"):
            asks, ids = group.column("asks").to_numpy(), group.column("vec_id").to_numpy()
            matrix, near = vectors(group.column("vector"), np.int64), vectors(group.column("pivots"))
            squares = (matrix.astype(float) ** 2).sum(axis=1)
            for a, b in zip(offsets[:-1], offsets[1:]):
                c = a + np.flatnonzero(~asks[a:b])
                held = ids[c], matrix[c], near[c], squares[c]
                for q in (a + np.flatnonzero(asks[a:b])).tolist():
                    found, score = best_by_bound(matrix[q], ids[q], near[q], *held, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), ids[q])), pa.array(found), pa.array(score)],
                        ["query_id", "vec_id", "score"],
                    )

    met = stored.union(asked).repartition("block").sortWithinPartitions("block").mapInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_top_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth stored embedding with all others."""
    return exact_nearest(spark.read.parquet(f"{root}/embeddings.parquet"), QUERY_EVERY)
