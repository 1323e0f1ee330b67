"""Code lengths of texts under context-tree weighting, learned from a corpus of any size.

A text is modelled as its lower-cased words with one space between them and an end mark. Each
byte is eight binary decisions, and each decision has a tree of contexts: the empty one, the
last byte, the last two, up to the last five. Every node holds a Krichevsky-Trofimov estimate,
and the weighting mixes the estimates of all depths by how well they fitted the training texts.
The tree of a decision splits by its last two bytes into subtrees that Spark deals to tasks;
only the part above them, whose size is fixed, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.groups import whole_groups
from ledgerlens.llm.words import slabs, word_hashes
from ledgerlens.operators.common import saved

DEPTH = 5  # bytes of context
CHUNK_BYTES = 24 << 20  # text scored together with one table of estimates
MAX_SHARDS = 65_536
HELD_OUT = (7, 2)  # documents whose checksum has this remainder are not learned from

_END = 255  # never a byte of UTF-8: ends a text and stands before its beginning
_WORD = np.uint64(1 << 63)  # marks keys of words among those of byte sequences
_END_WORD = np.uint64((1 << 64) - 1)
_HALF = np.log(0.5)


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte and end of the normalised texts, and each text's number of keys.

    A key holds the five bytes before, the latest first, and then the byte itself, so that
    sorted keys lie in the order of the context tree.
    """
    pad = bytes([_END]) * DEPTH
    raw = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    keys = raw[DEPTH:].astype(np.uint64)
    for k in range(1, DEPTH + 1):
        keys |= raw[DEPTH - k : len(raw) - k].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - k))
    real = np.ones(len(keys), bool)
    ends = np.cumsum(sizes + DEPTH - 1) - DEPTH  # of each text's end mark
    for k in range(1, DEPTH):
        real[ends + k] = False
    return keys[real], sizes


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word of the normalised texts, and each text's number of words."""
    hashes, counts = word_hashes(texts)
    return hashes | _WORD, counts


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, weights, len(distinct))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Words by their hash; byte sequences by their last two context bytes, so subtrees stay whole."""
    own = np.where(keys >= _WORD, keys, (keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20))
    return (own % np.uint64(shards)).astype(np.int64)


def _gathered(shards: int, most: int = 3_000_000):
    """Count the keys of each chunk's texts; one row per chunk and shard."""

    def rows(chunk: int, parts: list) -> pa.RecordBatch:
        keys, counts = _merged(parts)
        shard = _shard(keys, shards)
        order = np.argsort(shard, kind="stable")
        keys, counts, shard = keys[order], counts[order].astype(np.uint32), shard[order]
        cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[cuts[:-1]]), pa.array(np.full(len(spans), chunk)),
             pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())],
            ["shard", "chunk", "keys", "counts"],
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        total = 0
        for batch in batches:
            table = batch.to_pandas()
            for chunk, own in table.groupby("chunk"):
                learn = own["learn"].to_numpy().astype(float)
                parts, at = held.setdefault(chunk, []), 0
                for texts in slabs(own["text"]):
                    use = learn[at : at + len(texts)]
                    at += len(texts)
                    for keys, sizes in (byte_keys(texts), word_keys(texts)):
                        parts.append(_counted(keys, np.repeat(use, sizes)))
                        total += len(parts[-1][0])
                    parts.append((np.array([_END_WORD]), np.array([use.sum()])))
            if total > most:
                held = {c: [_merged(p)] for c, p in held.items()}
                total = sum(len(p[0][0]) for p in held.values())
                if total > most / 2:
                    yield from (rows(c, p) for c, p in held.items())
                    held, total = {}, 0
        yield from (rows(c, p) for c, p in held.items())

    return gather


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up where it is exact to double precision."""
    z = x + 8
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - below


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class _Level:
    """The nodes of one decision (after ``bit`` bits of the byte) at one depth of context."""

    def __init__(self, keys, counts, order, depth: int, bit: int) -> None:
        nodes = (keys >> np.uint64(48 - 8 * depth) << np.uint64(8)) | ((keys & np.uint64(255)) >> np.uint64(8 - bit))
        nodes = nodes[order]
        new = np.r_[True, nodes[1:] != nodes[:-1]]
        self.of = np.empty(len(keys), np.int64)  # each key's node
        self.of[order] = np.cumsum(new) - 1
        self.nodes = nodes[new]
        ones = (keys >> np.uint64(7 - bit)) & np.uint64(1)
        self.all = np.bincount(self.of, counts, len(self.nodes))
        self.ones = np.bincount(self.of, counts * ones, len(self.nodes))
        self.estimate = _log_estimate(self.all - self.ones, self.ones)
        self.weighted = self.estimate
        self.first = np.empty(len(self.nodes), np.int64)
        self.first[self.of] = np.arange(len(keys))  # any key of the node

    def mix(self, below: _Level) -> None:
        """Weigh this depth's estimates against what the next depth makes of the same texts."""
        inside = np.bincount(self.of[below.first], below.weighted, len(self.nodes))
        self.weighted = np.logaddexp(_HALF + self.estimate, _HALF + inside)


def _mixed(share, ones, all_, one, below, seen) -> np.ndarray:
    """The probability of a bit at a node: its own estimate, mixed with the next depth's if that was seen."""
    own = np.where(one, ones + 0.5, all_ - ones + 0.5) / (all_ + 1)
    return np.where(seen, share * own + (1 - share) * below, own)


def _subtrees(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, list[_Level]]]:
    """The levels of depth 2 to 5 of each of a byte's eight decisions, weighted."""
    byte = keys & np.uint64(255)
    orders = [np.lexsort((byte, keys >> np.uint64(48 - 8 * d))) for d in range(2, DEPTH + 1)]
    for bit in range(8):
        levels = [_Level(keys, counts, o, d, bit) for d, o in enumerate(orders, 2)]
        for upper, lower in zip(levels[-2::-1], levels[:0:-1]):
            upper.mix(lower)
        yield bit, levels


def _shard_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _merged([
        (np.frombuffer(k, np.uint64), np.frombuffer(c, np.uint32).astype(float))
        for k, c in zip(group.column("keys").to_pylist(), group.column("counts").to_pylist())
    ])


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the upper tree and the word counts need of each shard: sums by (kind, a, b)."""
    for group, offsets in whole_groups(batches, "shard"):
        for a, b in zip(offsets[:-1], offsets[1:]):
            keys, counts = _shard_counts(group.slice(a, b - a))
            words = keys >= _WORD
            known = counts[words]
            out = [(np.array([2, 2]), np.array([0, 1]), np.zeros(2, int), np.array([known.sum(), (known > 0).sum()]))]
            keys, counts = keys[~words], counts[~words]
            if len(keys):
                pairs = (keys >> np.uint64(40) << np.uint64(8)) | (keys & np.uint64(255))
                distinct, place = np.unique(pairs, return_inverse=True)
                n = np.bincount(place, counts)
                out.append((np.ones(len(n), int), distinct >> np.uint64(8), distinct & np.uint64(255), n))
                for bit, levels in _subtrees(keys, counts):
                    top = levels[0]
                    last = (top.nodes >> np.uint64(16)).astype(np.int64)
                    prefix = (top.nodes & np.uint64(255)).astype(np.int64) | (1 << bit)
                    out.append((np.zeros(len(last), int), last, prefix, top.weighted))
            kind, x, y, value = (np.concatenate([np.asarray(v, float) for v in c]) for c in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(v.astype(np.int64)) for v in (kind, x, y)), pa.array(value)], ["kind", "a", "b", "value"]
            )


class _UpperTree:
    """The nodes without context and with one byte of it, for all 255 decisions."""

    def __init__(self, counts: np.ndarray, inside: np.ndarray) -> None:
        byte = np.arange(256)
        self.all, self.ones = np.zeros((257, 256)), np.zeros((257, 256))
        for bit in range(8):
            node, one = (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit)) & 1
            for b in range(256):
                self.all[:256, node[b]] += counts[:, b]
                self.ones[:256, node[b]] += counts[:, b] * one[b]
        self.all[256], self.ones[256] = self.all[:256].sum(axis=0), self.ones[:256].sum(axis=0)
        estimate = _log_estimate(self.all - self.ones, self.ones)
        weighted = np.logaddexp(_HALF + estimate[:256], _HALF + inside)
        root = np.logaddexp(_HALF + estimate[256], _HALF + np.where(self.all[:256] > 0, weighted, 0).sum(axis=0))
        self.share = np.exp(_HALF + estimate - np.vstack([weighted, root]))


def log_probabilities(keys: np.ndarray, counts: np.ndarray, upper: _UpperTree) -> np.ndarray:
    """Log10 of each key's byte given its context; ``keys`` hold whole subtrees, in order."""
    total = np.zeros(len(keys))
    last = (keys >> np.uint64(40)).astype(np.int64)
    byte = (keys & np.uint64(255)).astype(np.int64)
    for bit, levels in _subtrees(keys, counts):
        one = (byte >> (7 - bit)) & 1 == 1
        chance, seen = np.zeros(len(keys)), np.zeros(len(keys), bool)
        for level in reversed(levels):
            share = np.exp(_HALF + level.estimate - level.weighted) if level is not levels[-1] else level.all * 0 + 1
            n = level.all[level.of]
            chance = _mixed(share[level.of], level.ones[level.of], n, one, chance, seen)
            seen = n > 0
        node = (1 << bit) | (byte >> (8 - bit))
        for row in (last, np.full(len(keys), 256)):
            n = upper.all[row, node]
            chance = _mixed(upper.share[row, node], upper.ones[row, node], n, one, chance, seen)
            seen = n > 0
        total += np.log10(chance)
    return total


def _scored_keys(upper: _UpperTree):
    """Give every chunk one number for each of its keys: a byte's log10 probability or a word's count.

    Four bytes each will do: counts are exact up to 2**24, and nearly so beyond.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, offsets in whole_groups(batches, "shard"):
            for a, b in zip(offsets[:-1], offsets[1:]):
                part = group.slice(a, b - a)
                keys, counts = _shard_counts(part)
                words = int(np.searchsorted(keys, _WORD))
                chance = log_probabilities(keys[:words], counts[:words], upper) if words else np.zeros(0)
                value = np.r_[chance, counts[words:]].astype(np.float32)
                own = [np.frombuffer(k, np.uint64) for k in part.column("keys").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("chunk").combine_chunks(), pa.array([k.tobytes() for k in own], pa.binary()),
                     pa.array([value[np.searchsorted(keys, k)].tobytes() for k in own], pa.binary())],
                    ["chunk", "keys", "values"],
                )

    return score


def _score_chunk(tokens: float, distinct: float):
    base = tokens + distinct + 1

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in values.column("keys").to_pylist()])
        value = np.concatenate([np.frombuffer(v, np.float32) for v in values.column("values").to_pylist()]).astype(float)
        order = np.argsort(keys, kind="stable")
        keys, value = keys[order], value[order]
        end = value[np.searchsorted(keys, _END_WORD)]
        out = []

        def looked_up(own: np.ndarray) -> np.ndarray:
            codes, new = pd.factorize(own)
            return value[np.searchsorted(keys, new)][codes]

        for slab in slabs(texts.column("text").to_pylist()):
            own, sizes = byte_keys(slab)
            chance = np.add.reduceat(looked_up(own), np.cumsum(sizes) - sizes)
            own, n = word_keys(slab)
            count = looked_up(own) if len(own) else np.zeros(0)
            place = np.repeat(np.arange(len(slab)), n)
            known = np.bincount(place, count > 0, len(slab)) + (end > 0)
            plain = np.bincount(place, np.log10((count + 1) / base), len(slab)) + np.log10((end + 1) / base)
            out.append((n + 1, known, plain, chance, -chance / np.log10(2) / sizes))
        n, known, plain, chance, bits = (np.concatenate(x) for x in zip(*out))
        return pa.table({
            "doc_id": texts.column("doc_id"), "learn": texts.column("learn"), "n_tokens": pa.array(n),
            "n_known": pa.array(known.astype(np.int64)), "base_score": pa.array(plain), "score": pa.array(chance),
            "bits_per_byte": pa.array(bits),
        })

    return score


def code_lengths(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, learn) under a model of those with ``learn`` set.

    Returns doc_id, learn, n_tokens and n_known (words and one end, and those that occur in
    training texts), train_tokens, base_score (log10 probability under add-one word counts),
    score (log10 probability under the context trees) and bits_per_byte, the code length. A
    null or empty text is its end alone; a null ``learn`` means no. Rows with a repeated or
    null doc_id are texts of their own. Without any training text all bytes are equally likely.

    Each chunk of texts is scored with a table of just the byte sequences and words in it.
    Chunks are ranges of doc_id, so that tables stay small when documents are stored in order.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")
    )
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parallel = docs.sparkSession.sparkContext.defaultParallelism
    chunks = max(1, -(-size // CHUNK_BYTES), min(2 * parallel, size >> 21))
    ranges = min(chunks, 10_000)
    cuts = docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    salts = -(-chunks // ranges)
    place = _range_of("doc_id", sorted(set(cuts)))
    docs = docs.withColumn("chunk", place * salts + F.pmod(F.xxhash64("doc_id"), F.lit(salts)))

    shards = min(MAX_SHARDS, max(48, 2 * chunks))
    counted = saved(
        docs.mapInArrow(_gathered(shards), "shard long, chunk long, keys binary, counts binary")
        .repartition("shard").sortWithinPartitions("shard")
    )
    sums = counted.mapInArrow(_tops, "kind long, a long, b long, value double").groupBy("kind", "a", "b").agg(F.sum("value"))
    counts, inside, totals = np.zeros((256, 256)), np.zeros((256, 256)), [0.0, 0.0]
    for kind, a, b, value in sums.collect():  # at most 2 * 256 * 256 + 2 rows, whatever the corpus
        if kind == 2:
            totals[a] = value
        else:
            (counts if kind else inside)[a, b] = value
    values = counted.mapInArrow(
        _scored_keys(_UpperTree(counts, inside)), "chunk long, keys binary, values binary"
    )
    scored = docs.groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(
        _score_chunk(*totals),
        "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    )
    return scored.withColumn("train_tokens", F.lit(int(totals[0])).cast("long"))


def _range_of(column: str, cuts: list[float]):
    """The number of ``cuts`` at or below the column's value; 0 for null."""
    value = F.coalesce(F.col(column), F.lit(-(2**63))).cast("double")
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)).cast("long") if cuts else F.lit(0).cast("long")


def document_code_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model that has not seen one seventh of them."""
    modulus, rest = HELD_OUT
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == rest, F.lit(False))
    scored = code_lengths(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte",
    )
