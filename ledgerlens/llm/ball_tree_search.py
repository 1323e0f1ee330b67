"""Exact ranked lexical search: inner products of queries and texts, pruned by a sparse ball tree.

A text is a sparse vector of saturated term counts and a query one of term weights; the score is
their inner product. Texts are put into trees whose nodes know a centroid and a radius, which
bound every score below them. A query opens the node with the highest bound first and stops when
no bound reaches the worst of its best scores, so nothing is missed. Leaves are scored in whole
numbers, and a query keeps its best scores from one tree to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import saved

NEAREST = 10
QUERY_BYTES = 1 << 18  # query text answered in one pass over the texts
TREE_ROWS = 8192
TREE_TERMS = 1 << 21  # stored terms after which a tree is closed early
LEAF_ROWS = 16
SLACK = 1e-9  # relative, far above the rounding of sums of doubles

# Letters, digits and everything beyond ASCII make up terms; only A-Z is lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a text in order."""
    return text.translate(_TERM_BYTES).split() if text else []


class Rows:
    """Sparse rows: row i holds ``columns`` and ``counts`` from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> None:
        self.ids, self.first, self.columns, self.counts = ids, first, columns, counts

    def __len__(self) -> int:
        return len(self.ids)

    def dot(self, weights: np.ndarray, factors: np.ndarray | None = None) -> np.ndarray:
        """Each row's inner product with a dense vector."""
        products = self.counts * weights[self.columns]
        return np.add.reduceat(products if factors is None else products * factors[self.columns], self.first[:-1])

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.first)[rows]
        first = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(self.first[rows] - first[:-1], sizes) + np.arange(first[-1])
        return Rows(self.ids[rows], first, self.columns[at], self.counts[at])


class Ball:
    """A node: the highest score each query could reach in it, and two smaller balls or its rows.

    A score is at most the query's product with the centroid plus its length times the radius.
    A query has few of all terms, so the radius along each term's own axis often bounds it closer.
    """

    def __init__(self, rows: Rows, queries: Queries) -> None:
        scale = queries.scale
        values = rows.counts * scale[rows.columns]
        centre = np.bincount(rows.columns, values, len(scale)) / len(rows)
        squares = np.add.reduceat(values**2, rows.first[:-1])
        middle = float(centre @ centre)
        apart = squares - 2 * rows.dot(centre, scale) + middle
        radius = float(np.sqrt(max(apart.max(), 0) + SLACK * (squares.max() + middle)))
        if len(rows) > LEAF_ROWS:
            self.rows, self.parts = None, self._split(rows, queries, squares, apart)
            self.along = np.maximum(*(part.along for part in self.parts))
            for part in self.parts:
                part.along = None
        else:
            self.rows, self.parts, self.along = rows, None, -centre
            np.maximum.at(self.along, rows.columns, values - centre[rows.columns])
            self.along += centre  # the centroid and the radius along each term
        reach = np.minimum(queries.inner(centre) + queries.length * radius, queries.inner(self.along))
        self.bounds = (reach * (1 + SLACK) + 1).tolist()

    @staticmethod
    def _split(rows: Rows, queries: Queries, squares: np.ndarray, apart: np.ndarray) -> tuple[Ball, Ball]:
        """Two balls around rows that lie far apart, or equal halves where one would hold too little."""
        def distances(row: int) -> np.ndarray:
            point = np.zeros(len(queries.scale))
            own = slice(rows.first[row], rows.first[row + 1])
            point[rows.columns[own]] = rows.counts[own] * queries.scale[rows.columns[own]]
            return squares - 2 * rows.dot(point, queries.scale) + squares[row]

        near = distances(int(apart.argmax()))
        nearer = near - distances(int(near.argmax()))
        order = np.argsort(nearer, kind="stable")
        cut = int(np.searchsorted(nearer[order], 0))
        if min(cut, len(rows) - cut) < 1 + len(rows) // 16:
            cut = len(rows) // 2
        return Ball(rows.take(order[:cut]), queries), Ball(rows.take(order[cut:]), queries)


class Queries:
    """Sparse queries: the terms of query i lie from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        self.first, self.terms, self.weights = first, terms, weights
        self.scale = np.sqrt(weights.astype(float))  # half of each weight lies in the texts, half in the queries
        self.length = np.sqrt(np.add.reduceat(weights[terms].astype(float), first[:-1]))
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(len(first) - 1)]

    def inner(self, point: np.ndarray) -> np.ndarray:
        """Each query's inner product with a dense vector in the space of the texts."""
        return np.add.reduceat((point * self.scale)[self.terms], self.first[:-1])

    def search(self, tree: Ball, k: int) -> None:
        """Bring every query's ``k`` best (score, -id) up to date with the rows of a tree."""
        weights = np.zeros(len(self.weights), np.int64)
        for query, best in enumerate(self.best):
            own = self.terms[self.first[query] : self.first[query + 1]]
            weights[own] = self.weights[own]
            worst = best[0][0] if len(best) == k else 1
            waiting = [(-tree.bounds[query], 0, tree)]
            number = 0
            while waiting and -waiting[0][0] >= worst:
                _, _, ball = heappop(waiting)
                if ball.parts:
                    for part in ball.parts:
                        number += 1
                        heappush(waiting, (-part.bounds[query], number, part))
                    continue
                scores = ball.rows.dot(weights)
                for row in np.flatnonzero(scores >= worst).tolist():
                    found = int(scores[row]), -int(ball.rows.ids[row])
                    if len(best) < k:
                        heappush(best, found)
                    elif found > best[0]:
                        heappushpop(best, found)
                worst = best[0][0] if len(best) == k else 1
            weights[own] = 0


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms and its counts of the vocabulary's terms, then one row of totals."""
    names = ["doc_id", "n_terms", "terms", "counts", "documents", "holding"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int64())]
    holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
    look = vocabulary.get
    for batch in batches:
        known, sizes = [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = terms_of(text)
            sizes.append(len(words))
            known.append(np.array([t for t in map(look, words) if t is not None], np.int64))
        documents, total = documents + sum(map(bool, sizes)), total + sum(sizes)
        row = np.repeat(np.arange(len(known)), [len(t) for t in known])
        pair, count = np.unique(row * len(vocabulary) + np.concatenate([np.zeros(0, np.int64), *known]), return_counts=True)
        row, term = pair // len(vocabulary), pair % len(vocabulary)
        holding += np.bincount(term, minlength=len(vocabulary))
        first = np.searchsorted(row, np.arange(len(known) + 1))
        kept = np.flatnonzero((np.diff(first) > 0) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
        lists = [
            [values[a:b].tobytes() for a, b in zip(first[kept].tolist(), first[kept + 1].tolist())]
            for values in (term.astype(np.int32), count.astype(np.int32))
        ]
        columns = [batch.column("doc_id").take(pa.array(kept)), np.array(sizes, np.int64)[kept], *lists, *[[None] * len(kept)] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    columns = [[None], [total], [None], [None], [documents], [holding]]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _trees(batches: Iterator[pa.RecordBatch], queries: Queries, documents: int, total: int, most: int) -> Iterator[Ball]:
    """Ball trees of the counted texts, about ``most`` to a tree."""
    held, rows, size = [], 0, 0

    def tree() -> Ball:
        ids = np.concatenate([b.column("doc_id").to_numpy() for b in held])
        sizes = [n for b in held for n in b.column("n_terms").to_pylist()]
        terms = [t for b in held for t in b.column("terms").to_pylist()]
        first = np.r_[0, np.cumsum([len(t) // 4 for t in terms])]
        columns = np.frombuffer(b"".join(terms), np.int32).astype(np.int64)
        counts = np.frombuffer(b"".join(c for b in held for c in b.column("counts").to_pylist()), np.int32).astype(np.int64)
        share = np.array([10 + 90 * n * documents // total for n in sizes], np.int64)  # longer texts count for less
        return Ball(Rows(ids, first, columns, 10**9 * counts // (1000 * counts + 8 * np.repeat(share, np.diff(first)))), queries)

    for batch in batches:
        for at in range(0, batch.num_rows, most // 8):
            part = batch.slice(at, most // 8)
            held.append(part)
            rows, size = rows + part.num_rows, size + part.nbytes // 8
            if rows >= most or size >= TREE_TERMS:
                yield tree()
                held, rows, size = [], 0, 0
    if held:
        yield tree()


def _ranked_block(docs: DataFrame, items: pa.Table, k: int, tree_rows: int, item_type: str) -> DataFrame | None:
    """The best documents for a bounded block of items; None if no item has a term."""
    asked: dict = {}
    for item, text in zip(items.column("item_id").to_pylist(), items.column("text").cast(pa.binary()).to_pylist()):
        asked.setdefault(item, set()).update(terms_of(text))
    asked = {item: sorted(terms) for item, terms in asked.items() if terms}
    if not asked:
        return None
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counted = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _counted(batches, vocabulary),
        "doc_id long, n_terms long, terms binary, counts binary, documents long, holding array<long>",
    ))
    totals = counted.filter("documents is not null")
    documents, total = totals.agg(F.sum("documents"), F.sum("n_terms")).first()
    holding = totals.select(F.posexplode("holding").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in holding.collect():  # a row per term of this block of items
        weights[term] = floor(1000 * log((2 * (documents or 0) + 2) / (2 * n + 1)))
    first = np.r_[0, np.cumsum([len(terms) for terms in asked.values()])]
    terms = np.array([vocabulary[t] for own in asked.values() for t in own])
    ids = pa.array(asked, items.schema.field("item_id").type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(first, terms, weights)
        for tree in _trees(batches, queries, documents, total, tree_rows):
            queries.search(tree, k)
        found = [(i, -doc, score) for i, best in enumerate(queries.best) for score, doc in best]
        item, doc, score = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item, pa.int64())), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
            ["item_id", "doc_id", "score"],
        )

    texts = counted.filter("documents is null").select("doc_id", "n_terms", "terms", "counts")
    return texts.mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = NEAREST, tree_rows: int = TREE_ROWS) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case. A term
    weighs more the fewer texts hold it, repeats within a text count ever less, and long texts
    count for less than short ones. Returns item_id, rank (from 1), doc_id and score, ties to the
    smaller doc_id; only scores above 0 are listed.

    Null, empty and termless texts are found by nothing and ask for nothing. Rows that share an
    item_id, null included, are one item with the terms of all. Rows with a repeated doc_id are
    documents of their own; those without one count in the statistics, but are not listed. Items
    are answered in blocks of bounded text, each against all documents.
    """
    if k < 1 or tree_rows < 8:
        raise ValueError("k must be at least 1 and tree_rows at least 8")
    asking = items.select("item_id", "text")
    size = asking.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    found = None
    for block in range(blocks):
        own = asking.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        part = _ranked_block(docs, own, k, tree_rows, items.schema["item_id"].dataType.simpleString())
        if part is not None:
            found = part if found is None else found.union(part)
    if found is None:
        found = asking.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
