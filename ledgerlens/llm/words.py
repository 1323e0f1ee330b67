"""Whole texts as numpy arrays: lower-cased words, 64-bit word hashes and word shingles.

A word is a run of bytes other than the six ASCII blanks (space and 0x09-0x0D); only A-Z is
lower-cased. Texts are handled as UTF-8 bytes, so every function sees a whole text, whatever
its length or language, and a null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a fixed bijection)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_INVERSE = pow(int(_PRIME), -1, 1 << 64)


SLAB = 1 << 19  # bytes of text hashed together


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, np.uint64(x))]) for x in (_PRIME, _INVERSE))


_SLAB_POWERS = _powers(SLAB + 2)  # a longer text gets its own, for as long as it is hashed


def normalised(text: str | None) -> bytes:
    """The text's lower-cased words with one space between them."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split()) if text else b""


def slabs(texts: Iterable[str | None], size: int = SLAB) -> Iterator[list[bytes]]:
    """Normalised texts in lists of about ``size`` bytes; a longer text is a list of its own."""
    held, total = [], 0
    for text in texts:
        words = normalised(text)
        if held and total + len(words) > size:
            yield held
            held, total = [], 0
        held.append(words)
        total += len(words)
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of normalised ``texts`` in order, and each text's number of words."""
    raw = np.frombuffer(b" ".join(texts), np.uint8)
    counts = np.fromiter((t.count(b" ") + 1 if t else 0 for t in texts), np.int64, len(texts))
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    up, down = _SLAB_POWERS if len(raw) < len(_SLAB_POWERS[0]) else _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    blank = np.flatnonzero(raw == 32)
    starts, ends = np.r_[0, blank + 1], np.r_[blank, len(raw)]
    full = ends > starts  # an empty text between two others leaves an empty span
    starts, ends = starts[full], ends[full]
    return mix((sums[ends] - sums[starts]) * down[starts]), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's number of runs.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    if not len(words):
        return np.zeros(0, np.uint64), runs
    padded = np.r_[words, np.zeros(size - 1, np.uint64)]
    first = np.cumsum(counts) - counts
    starts = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    left = np.repeat(counts, runs) - (starts - np.repeat(first, runs))  # words from here to the text's end
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        factor = np.uint64((int(_PRIME) * (2 * k + 3) | 1) & _MASK)
        part = padded[starts + k] * factor
        if k:
            part[left <= k] = 0
        total += part
    return mix(total), runs
