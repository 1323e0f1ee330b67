"""Periodic runs against a search of every period, on made-up word sequences."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm.periodic_runs import find_runs


def brute(words):
    """All (start, length, period), by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, n):
    """Random words in which some stretches repeat periods that repeat in themselves."""
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(n)]
    for _ in range(rng.randrange(4) if n > 30 else 0):
        start, period = rng.randrange(n), rng.choice([1, 2, 7, 8, 9, 16, 17, 31, 33, rng.randint(1, n // 3)])
        if rng.random() < 0.5:
            inner = [0] * (period - 1) + [1]
            words[start : start + period] = inner[: len(words[start : start + period])]
        for i in range(start, min(n, start + period * rng.randint(2, 9) + rng.randrange(period))):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_those_of_an_exhaustive_search(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [repetitive(rng, rng.randrange(300)) for _ in range(rng.randint(1, 4))]
        first = np.r_[0, np.cumsum([len(t) for t in texts])]
        words = np.array([w for t in texts for w in t], np.int64)
        got = find_runs(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
        want = [(int(a) + s, n, p) for a, t in zip(first, texts) for s, n, p in brute(t)]
        assert sorted(map(tuple, got.tolist())) == sorted(want)
