"""A text quality classifier: a factorisation machine over hashed words and text structure.

A text's features are its hashed words, weighted by how often they occur, and the ranges its
structure statistics fall into (length, letter case, symbols, repetition and the like). The
machine adds a low-rank weight for every pair of features, summed in linear time through the
sum-of-squares identity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import slabs, word_hashes

WORD_SLOTS = 1 << 16
RANK = 6
TRAINING_ROWS = 12_000  # labelled documents that the machine is fitted on, at most
HELD_OUT = (3, 1)  # documents whose checksum has this remainder are not learned from
BINS = 24
STATISTICS = 12
FEATURES = WORD_SLOTS + STATISTICS * BINS


def _structure(text: str, words: np.ndarray) -> np.ndarray:
    """Structure statistics of one text, each scaled to 0..1."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) if text else np.zeros(1, np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=8) / len(raw)
    n = max(len(words), 1)
    _, counts = np.unique(words, return_counts=True)
    most = counts.max() / n if len(counts) else 0
    twice = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    letters = kinds[1] + kinds[2] + kinds[3]
    return np.array([
        np.log2(len(raw)) / 24, min(len(raw) / n / 20, 1), kinds[1] / max(letters, 1e-9), kinds[4] * 2,
        kinds[5] * 4, kinds[6] * 4, kinds[7] * 8, len(counts) / n, most, twice, np.log2(n) / 20, letters,
    ])


def _kinds() -> np.ndarray:
    """What each byte is: 0 blank, 1 capital, 2 small letter, 3 other script, 4 digit, 5 stop, 6 symbol, 7 line end."""
    kind = np.full(256, 6)
    kind[:33], kind[10] = 0, 7
    kind[65:91], kind[97:123], kind[128:], kind[48:58] = 1, 2, 3, 4
    kind[[ord(c) for c in ".,;:'\"()-"]] = 5
    return kind


_KIND = _kinds()


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and each text's number of features.

    A null text is an empty one, which has structure features only.
    """
    ids, values, sizes = [], [], []
    at = 0
    for slab in slabs(texts):
        hashes, counts = word_hashes(slab)
        ends = np.cumsum(counts)
        for a, b in zip(ends - counts, ends):
            own = hashes[a:b]
            word, n = np.unique(own % np.uint64(WORD_SLOTS), return_counts=True)
            weight = np.log1p(n)
            bins = np.minimum(np.clip(_structure(texts[at] or "", own), 0, 1) * BINS, BINS - 1).astype(np.int64)
            ids += [word.astype(np.int64), WORD_SLOTS + np.arange(STATISTICS) * BINS + bins]
            values += [weight / max(np.sqrt((weight**2).sum()), 1e-9), np.full(STATISTICS, 1 / np.sqrt(STATISTICS))]
            sizes.append(len(word) + STATISTICS)
            at += 1
    if not sizes:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    return np.concatenate(ids), np.concatenate(values), np.array(sizes)


class FactorisationMachine:
    """Weights of features and, as products of low-rank vectors, of their pairs."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.linear = np.zeros(FEATURES)
        self.factors = rng.normal(0, 0.05, (FEATURES, RANK))

    def raw_scores(self, ids, values, sizes) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums over its features that the pairs share."""
        starts = np.cumsum(sizes) - sizes
        weighted = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat((weighted**2).sum(axis=1), starts)
        linear = np.add.reduceat(self.linear[ids] * values, starts)
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    def fit(self, ids, values, sizes, labels, epochs: int = 12, batch: int = 64, rate: float = 0.1) -> None:
        """Minimise the log loss with AdaGrad steps over small batches."""
        rng = np.random.default_rng(3)
        ends = np.cumsum(sizes)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen_linear, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, RANK), 1e-2)
        for _ in range(epochs):
            order = rng.permutation(len(sizes))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                n = sizes[rows]
                take = np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(n.sum())
                own, x = ids[take], values[take]
                scores, sums = self.raw_scores(own, x, n)
                error = np.repeat(1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels[rows], n)
                slope = error * x
                pair = slope[:, None] * (np.repeat(sums, n, axis=0) - self.factors[own] * x[:, None])
                used, place = np.unique(own, return_inverse=True)
                step = np.bincount(place, slope, len(used)) / batch + 1e-6 * self.linear[used]
                steps = np.stack([np.bincount(place, p, len(used)) for p in pair.T], axis=1) / batch
                steps += 1e-5 * self.factors[used]
                seen_linear[used] += step**2
                seen_factors[used] += steps**2
                self.linear[used] -= 5 * rate * step / np.sqrt(seen_linear[used])
                self.factors[used] -= rate * steps / np.sqrt(seen_factors[used])


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        ids, values, sizes = features(texts.tolist())
        cuts = np.cumsum(sizes)[:-1]
        yield pd.DataFrame({
            "ids": np.split(ids.astype(np.int32), cuts) if len(sizes) else [],
            "values": np.split(values.astype(np.float32), cuts) if len(sizes) else [],
        }, dtype=object)


def fitted(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A machine fitted on at most ``rows`` labelled documents, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and a label of 0 or 1; other labels and
    null ids are left out. Without any labelled document every text scores one half.
    """
    labels = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids
    described = F.pandas_udf(_features, "ids array<int>, values array<float>")
    found = sample.select("label", described("text").alias("f")).select("label", "f.*").toArrow()
    machine = FactorisationMachine()
    if len(found):
        ids, values = (found.column(c).combine_chunks() for c in ("ids", "values"))
        machine.fit(
            ids.flatten().to_numpy(), values.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64),
            found.column("label").to_numpy().astype(float),
        )
    else:
        machine.factors[:] = 0
    return machine


def quality_score(text: Column, machine: FactorisationMachine) -> Column:
    """The probability (0 to 1) that a text is of good quality; a null text is an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [np.zeros(0)]
            for at in range(0, len(texts), 256):
                found = features(texts.iloc[at : at + 256].tolist())
                parts.append(1 / (1 + np.exp(-np.clip(machine.raw_scores(*found)[0], -30, 30))))
            yield pd.Series(np.concatenate(parts))

    return score(text)


def _held_out() -> Column:
    modulus, rest = HELD_OUT
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == rest, F.lit(False))


def machine_of(spark: SparkSession, root: str) -> FactorisationMachine:
    """The machine that the quality labels of ``root`` train, without the held-out documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return fitted(docs, labels.filter(~_held_out()))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; one third of them are never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = docs.select(
        "doc_id", _held_out().alias("held_out"), quality_score(F.col("text"), machine_of(spark, root)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
