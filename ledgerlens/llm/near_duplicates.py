"""Groups of near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Documents that share a band of their MinHash signatures are candidates. Their signatures are
compared batch by batch, and a pair is dropped as soon as the posterior probability that it is
similar enough falls below the chosen miss probability. What survives joins clusters, inside
which the full shingle sets decide. Groups are handed on as spanning links, never as all their
pairs, and large ones are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.groups import whole_groups
from ledgerlens.llm.words import shingle_hashes, slabs, word_hashes
from ledgerlens.operators.common import is_small, saved

WORDS = 5
SIMILARITY = 85  # percent
UNMET = 1e-5  # highest probability that a pair at the threshold shares no band
VALUES = 256  # signature values that the bands may take; more of them let fewer unlike pairs meet
BATCH = 35  # signature values compared between two looks at the posterior
MISS = 1e-6
BLOCK = 512  # members of a bucket or cluster compared in one task with as many others


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for slab in slabs(texts):
        shingles, counts = shingle_hashes(*word_hashes(slab), WORDS)
        ends = np.cumsum(counts)
        for a, b in zip(ends - counts, ends):
            own = np.sort(shingles[a:b])
            yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


@lru_cache(maxsize=8)
def banding(percent: int) -> tuple[int, int]:
    """Number of bands and rows a band at which pairs of this similarity meet, but for ``UNMET``.

    Takes the longest bands that fit into ``VALUES``; a very low similarity needs more values.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    t, best = min(percent, 99) / 100, None
    for rows in range(1, VALUES + 1):
        bands = ceil(log(UNMET) / log1p(-(t**rows)))
        if best and bands * rows > VALUES:
            break
        best = bands, rows
    return best


@lru_cache(maxsize=8)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return tuple(rng.integers(0, 2**32, (2, n), dtype=np.uint64).astype(np.uint32) | np.uint32([[1], [0]]))


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of a non-empty shingle set."""
    factor, shift = _permutations(n)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at : at + 256, None] * factor + shift).min(axis=0), out=least)
    return least


def _described(batches: Iterator[pa.RecordBatch], n_bands: int, n_rows: int) -> Iterator[pa.RecordBatch]:
    """Size, identity, signature bytes and band keys of each document's shingle set."""
    salts = np.arange(1, n_bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    factors = np.arange(3, 2 * n_rows + 3, 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    for batch in batches:
        sizes, same, short, bands = [], [], [], []
        for own in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(own))
            if not len(own):
                same.append(None), short.append(None), bands.append(None)
                continue
            values = signature(own, n_bands * n_rows)
            keys = (values.reshape(n_bands, n_rows) * factors).sum(axis=1) ^ salts
            keys ^= keys >> np.uint64(29)
            keys *= np.uint64(0xBF58476D1CE4E5B9)
            same.append(np.array([own.sum(), np.bitwise_xor.reduce(own * (own | np.uint64(1)))]).tobytes())
            short.append(values.astype(np.uint8).tobytes())  # the low bytes: minima of long texts all begin with zeros
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
             pa.array(short, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "same", "signature", "bands"],
        )


@lru_cache(maxsize=8)
def fewest_matches(percent: int, miss: float, values: int) -> tuple[int, ...]:
    """After each batch of the signature's ``values``, the fewest matches that keep a pair in the race.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1, n - m + 1)
    posterior, whose mass above the threshold is a binomial sum.
    """
    t, needed = percent / 100, []
    for n in [*range(BATCH, values, BATCH), values]:
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def _survivors(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, needed: tuple[int, ...]):
    """The pairs (a, b) of signature rows that no batch rules out."""
    matches = np.zeros(len(a), np.int64)
    for k, least in enumerate(needed):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches += (left[a, part] == right[b, part]).sum(axis=1)
        keep = matches >= least
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each of ``n`` nodes to the smallest node it reaches over the pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def _met(members: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Deal the members of each group to tasks so that every two of them meet in one.

    ``sizes`` has each group's number of members ``n``. A group of at most ``BLOCK`` is one
    task's; a larger one is dealt in blocks, and every two blocks meet. Adds ``task``.
    """
    dealt = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    pair = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("task", F.when(F.col("blocks") == 1, F.xxhash64(group)).otherwise(pair))


def _candidates(batches: Iterator[pa.RecordBatch], needed: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Spanning links between the members of each bucket that may be similar enough."""
    for group, offsets in whole_groups(batches, "task"):
        ids = group.column("doc_id").to_numpy()
        rows = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        found = []
        sizes = np.diff(offsets)
        for n in np.unique(sizes[sizes > 1]).tolist():  # all groups of one size together
            first = offsets[:-1][sizes == n]
            i, j = np.triu_indices(n, 1)
            step = max(1, 200_000 // len(i))
            for at in range(0, len(first), step):
                base = first[at : at + step, None]
                a, b = _survivors(rows, rows, (base + i).ravel(), (base + j).ravel(), needed)
                found.append((a, b))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            a, b = _forest(a, b, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = count[column] > 1
        owner, column = owner[common], column[common]
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float64)
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [low, low + width])
            block = np.zeros((len(sets), width), np.float32)
            block[owner[a:b], column[a:b] - low] = 1
            shared += block @ block.T
    union = sizes[:, None] + sizes[None, :] - shared
    return np.nonzero(np.triu(100 * shared >= percent * union, 1))


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of the members of each cluster whose full shingle sets are similar enough."""
    for group, offsets in whole_groups(batches, "task"):
        ids = group.column("doc_id").to_numpy()
        sets = group.column("shingles")
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a > 1:
                own = [np.frombuffer(s, np.uint64) for s in sets.slice(a, b - a).to_pylist()]
                one, other = _forest(*_similar(own, percent), b - a)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a + one]), pa.array(ids[a + other])], ["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text").to_pylist())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "task")), sets], ["doc_id", "task", "shingles"]
        )


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY, miss: float = MISS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when ``100 * |intersection| >= percent * |union|`` holds for their
    sets of five-word shingles; a group's component_id is its smallest doc_id, whose document
    is the one kept. Shorter texts are one shingle; null and empty texts have none and are
    linked with nothing. A doc_id on several rows is one document per different text, all
    with the group that any of them is in; rows without doc_id are groups of their own (null
    component_id, kept).
    """
    n_bands, n_rows = banding(percent)
    needed = fewest_matches(percent, miss, n_bands * n_rows)
    described = saved(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _described(batches, n_bands, n_rows),
            "doc_id long, n_shingles long, same binary, signature binary, bands array<long>"
        )
    )
    full = described.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets are one member; its smallest id speaks for all.
    classes = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("rep"))
    copies = full.join(classes, ["same", "n_shingles"]).select("doc_id", "rep", "signature", "bands")
    members = copies.filter("doc_id = rep").dropDuplicates(["doc_id", "bands"])
    buckets = members.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = _met(buckets, "bucket", sizes).select("doc_id", "task")
    met = met.join(members.select("doc_id", "signature"), "doc_id")
    maybe = met.repartition("task").sortWithinPartitions("task").select("task", "doc_id", "signature").mapInArrow(
        lambda batches: _candidates(batches, needed), "a long, b long"
    )
    clusters = saved(components(maybe))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    tasks = saved(_met(clusters.withColumnRenamed("id", "doc_id"), "component", sizes).select("doc_id", "task"))
    tasks = F.broadcast(tasks) if is_small(tasks) else tasks
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(tasks, "doc_id").select("doc_id", "task", "text")
    sets = texts.mapInArrow(_with_shingles, "doc_id long, task long, shingles binary")
    linked = sets.repartition("task").sortWithinPartitions("task").mapInArrow(
        lambda batches: _links(batches, percent), "a long, b long"
    )
    same = copies.filter("doc_id != rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    groups = components(linked.union(same)).withColumnRenamed("id", "doc_id")
    return described.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
