"""Periodic runs of words in whole texts, found by internal pattern matching.

A run is a stretch of words in which words ``period`` apart are identical and which repeats its
period at least three times. Such a run holds a dyadic block (a block of 8, 16, 32, ... words
at a multiple of its length) that occurs again one period later. All occurrences of a block are
neighbours in the suffix array, so a wavelet tree over that array answers where the next one in
a window lies. Several occurrences in one window form an arithmetic progression, from which the
ends of the block's own, shorter period tell the period of the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix

REPEATS = 3  # a run holds its period at least this often
MIN_WORDS = 24  # and at least this many words
BLOCK = 8  # words of the shortest dyadic block; three of them are the shortest run
SLAB = 1 << 21  # bytes of text searched together
_BASE = np.uint64(0x9E3779B97F4A7C15)


class WaveletTree:
    """Counts and selects within ranges of a permutation of 0 to n - 1, many queries at a time."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.bits = max(1, int(self.size - 1).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.r_[0, np.cumsum(zero)].astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries at places low to high - 1 are smaller than ``value``."""
        every = value >= self.size
        count = np.where(every, high - low, 0)
        for level, zeros in enumerate(self.zeros):
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(one & ~every, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest entry (from 0) at places low to high - 1."""
        value = np.zeros(len(k), np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            value = 2 * value + one
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


class _Matches:
    """How far two places of the words read alike, by prefix hashes and bisection.

    Equal stretches always have equal hashes, so an answer is never too short.
    """

    def __init__(self, words: np.ndarray, document: np.ndarray) -> None:
        salted = mix(words.astype(np.uint64) + mix(document.astype(np.uint64) + np.uint64(1)))
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _BASE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(salted * self.powers[:-1])]
        self.size = len(words)

    def _same(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        left = (self.sums[i + length] - self.sums[i]) * self.powers[j - i]
        return left == self.sums[j + length] - self.sums[j]

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from places i and j > i on."""
        low, high = np.zeros_like(i), self.size - j
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self._same(i, j, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree right before places i and j > i."""
        low, high = np.zeros_like(i), i.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self._same(i - half, j - half, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _repeated_starts(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a block of ``BLOCK`` words begins that its document holds twice, and its class."""
    n = len(words) - BLOCK + 1
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = document[:n].astype(np.uint64)
    for k in range(BLOCK):
        key = mix(key * _BASE + words[k : k + n].astype(np.uint64))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    places = np.sort(order[np.r_[False, same] | np.r_[same, False]])
    places = places[document[places] == document[places + BLOCK - 1]]
    if not len(places):
        return places, places
    # Hashes only chose the places; the blocks' own words decide.
    columns = [words[places + k] for k in range(BLOCK)] + [document[places]]
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order][1:] != column[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    return places, group


def _suffix_array(places: np.ndarray, group: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple]]:
    """Order ``places`` so that for every block length the starts of equal blocks are neighbours.

    Doubles the length while blocks repeat and a run of ``longest`` words could hold one.
    Returns the order, and for each length the dyadic blocks that repeat: the length, their
    numbers in ``places`` and their ranges in the order.
    """
    n = len(places)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]])
    rank, size = np.empty(n, np.int64), np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    size[order] = np.repeat(np.diff(np.r_[first, n]), np.diff(np.r_[first, n]))
    blocks, length = [], BLOCK
    while True:
        own = np.flatnonzero((size > 1) & (places % length == 0))
        blocks.append((length, own, rank[own], rank[own] + size[own]))
        members = np.flatnonzero(size > 1)
        if not len(members) or 2 * REPEATS * length > longest:
            return order, blocks
        after = np.minimum(np.searchsorted(places, places[members] + length), n - 1)
        repeats = (places[after] == places[members] + length) & (size[after] > 1)
        key = np.where(repeats, rank[after], n + members)  # a block of its own where the second half is unique
        by_key = np.lexsort([key, rank[members]])
        slots, sorted_members = _slots(rank, size, members), members[by_key]
        order[slots] = sorted_members
        old, new = rank[sorted_members], key[by_key]
        first = np.flatnonzero(np.r_[True, (old[1:] != old[:-1]) | (new[1:] != new[:-1])])
        sizes = np.diff(np.r_[first, len(slots)])
        rank[sorted_members], size[sorted_members] = np.repeat(slots[first], sizes), np.repeat(sizes, sizes)
        length *= 2


def _slots(rank: np.ndarray, size: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The places in the order that belong to the groups of ``members``."""
    starts, at = np.unique(rank[members], return_index=True)
    sizes = size[members[at]]
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _candidates(places: np.ndarray, order: np.ndarray, blocks: list[tuple], match: _Matches):
    """Places and distances at which a dyadic block occurs again and that may be periods."""
    tree = WaveletTree(order)
    found = []

    def occurrences(block: tuple, nearest: int, furthest: int):
        """The repeated blocks that occur again at a distance in this range, and where."""
        _, own, low, high = block
        i = places[own]
        start = tree.below(low, high, np.searchsorted(places, i + nearest))
        end = tree.below(low, high, np.searchsorted(places, i + furthest + 1))
        keep = end > start
        return i[keep], low[keep], high[keep], start[keep], end[keep]

    i, low, high, start, _ = occurrences(blocks[0], 1, BLOCK)  # of short periods the nearest is the right one
    found.append((i, places[tree.smallest(low, high, start)] - i))
    for block in blocks:
        i, low, high, start, end = occurrences(block, block[0] + 1, 2 * block[0])
        first = places[tree.smallest(low, high, start)]
        found += [(i, first - i), (i, places[tree.smallest(low, high, end - 1)] - i)]
        many = end - start > 2
        i, low, high, start, first = i[many], low[many], high[many], start[many], first[many]
        step = places[tree.smallest(low, high, start + 1)] - first
        # The block has this shorter period; where it ends, before or after the block, repeats too.
        found.append((i, first + match.ahead(first, first + step) - i - match.ahead(i, i + step)))
        found.append((i, first - match.behind(first, first + step) - i + match.behind(i, i + step)))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) within the documents of a slab of word numbers.

    ``document`` has the document number of each word, in ascending order.
    """
    places, group = _repeated_starts(words, document)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    match = _Matches(words, document)
    order, blocks = _suffix_array(places, group, int(np.bincount(document).max()))
    i, period = _candidates(places, order, blocks, match)
    fits = (period > 0) & (i + period < len(words))
    i, period = np.unique(np.stack([i[fits], period[fits]]), axis=1)
    start = i - match.behind(i, i + period)
    end = i + period + match.ahead(i, i + period)
    long = end - start >= np.maximum(MIN_WORDS, REPEATS * period)
    rows, at = np.unique(np.stack([start, end, period], axis=1)[long], axis=0, return_index=True)
    runs: dict[tuple[int, int], int] = {}
    for (a, b, p), inside in zip(rows.tolist(), i[long][at].tolist()):
        if (a, b) in runs:
            continue  # a multiple of the smallest period
        apart = np.flatnonzero((words[a : b - p] != words[a + p : b]) | (document[a : b - p] != document[a + p : b])) + a
        if len(apart):  # two unlike stretches shared a hash: cut the run where its words differ
            cut = np.searchsorted(apart, inside)
            a = int(apart[cut - 1]) + 1 if cut else a
            b = int(apart[cut]) + p if cut < len(apart) else b
        if b - a >= max(MIN_WORDS, REPEATS * p):
            runs[a, b] = min(p, runs.get((a, b), p))
    return np.array([(a, b - a, p) for (a, b), p in sorted(runs.items())], np.int64).reshape(-1, 3)


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of texts with single blanks, equal for equal words, and its text's number."""
    raw = np.frombuffer(b"".join(t + b" " for t in texts if t), np.uint8)
    ends = np.r_[0, np.flatnonzero(raw == 32) + 1]
    words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw)])
    counts = [t.count(b" ") + 1 if t else 0 for t in texts]
    return words.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), counts)


def _without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """The text without the words of each run that come after its first period."""
    words = np.array(text.split(b" "), object)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[np.cumsum(edge[:-1]) == 0])


def _slabs(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Texts with single blanks between their words, in lists of about ``SLAB`` bytes."""
    held, total = [], 0
    for text in texts:
        held.append(b" ".join(text.split()) if text else b"")
        total += len(held[-1])
        if total > SLAB:
            yield held
            held, total = [], 0
    if held:
        yield held


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        at = 0
        for texts in _slabs(batch.column("text").cast(pa.binary()).to_pylist()):
            words, document = _numbered(texts)
            runs = find_runs(words, document)
            first = np.searchsorted(document, np.arange(len(texts)))
            owner = document[runs[:, 0]]
            runs[:, 0] -= first[owner]
            edges = np.searchsorted(owner, np.arange(len(texts) + 1))
            found, best, left = [], [], []
            for text, a, b in zip(texts, edges[:-1].tolist(), edges[1:].tolist()):
                own = [dict(zip(("start", "length", "period"), r)) for r in runs[a:b].tolist()]
                own.sort(key=lambda r: (r["start"], r["period"]))
                found.append(own)
                best.append(max(own, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                left.append(_without_repeats(text, runs[a:b]) if own else text)
            columns = [c.slice(at, len(texts)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, kind), pa.array(best, kind.value_type), pa.array(left, pa.binary())],
                [*batch.schema.names[:-1], "runs", "longest", "collapsed"],
            )
            at += len(texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs of the texts of ``docs`` (doc_id, text, any other columns).

    One row per row of ``docs``: doc_id; ``runs``, an array of (start, length, period) in words,
    by start, then period; ``longest``, the run with the greatest length per period, ties to the
    first (null without a run); and ``collapsed``, the text with single blanks and without the
    words of each run after its first period. Words are split at the six ASCII blanks and
    compared as they are. A null, empty or blank text has no runs and collapses to an empty one.
    Repeated rows and null ids are searched like any other row. No text is cut, and rows are
    searched where they lie, without a shuffle.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    found = docs.select("doc_id", "text").mapInArrow(
        _searched, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{run}>, longest {run}, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_lines(runs: Column) -> Column:
    """The runs as text: a line ``start,length,period`` for each."""
    line = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return F.concat(F.array_join(line, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive run, and digests of all runs and of what is left."""
    best = F.col("longest")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(run_lines(F.col("runs")), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
