"""What a byte-level BPE tokenizer file says, as tables for numpy code inside Spark tasks."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import regex

# The split pattern of byte-level BPE files that ask for one (``use_regex``).
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in such files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Ids and merge ranks of a byte-level BPE tokenizer without normaliser."""

    text: str

    def __post_init__(self) -> None:
        file = json.loads(self.text)
        splitter = file.get("pre_tokenizer") or {}
        if file["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or file.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normaliser are supported")
        if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only the usual split pattern without an added first space is supported")
        self.ids: dict[str, int] = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = _byte_letters()
        self.byte_ids = np.array([self.ids[c] for c in letters], np.int64)
        value = {c: b for b, c in enumerate(letters)}
        self.token_bytes: list[bytes] = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        left = np.array([self.ids[a] for a, _ in merges], np.int64)
        right = np.array([self.ids[b] for _, b in merges], np.int64)
        made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.merges = np.stack([left, right, made], axis=1)  # by rank
        self._index((left << 32) | right)

    @cached_property
    def _special_pattern(self):
        return regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

    @cached_property
    def _pieces(self):
        return regex.compile(PIECES).findall

    def _index(self, keys: np.ndarray) -> None:
        """A hash table from pairs to ranks: a pair lies in its slot or, if that was taken, after it."""
        bits = max(4, int(2 * len(keys)).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._slot_keys = np.full((1 << bits) + len(keys), -1, np.int64)
        self._slot_ranks = np.full(len(self._slot_keys), len(keys), np.int64)
        rest = np.arange(len(keys))
        slots = self._slots(keys)
        while len(rest):
            free = self._slot_keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self._slot_keys[slots[first]], self._slot_ranks[slots[first]] = keys[rest[first]], rest[first]
            left = np.ones(len(rest), bool)
            left[first] = False
            rest, slots = rest[left], slots[left] + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; the number of merges where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        held = self._slot_keys[slots]
        ranks = np.where(held == keys, self._slot_ranks[slots], len(self.merges))
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] += 1
            held = self._slot_keys[slots[open_]]
            hit = held == keys[open_]
            ranks[open_[hit]] = self._slot_ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return ranks

    def pieces(self, text: str) -> list[str]:
        """The text's pre-tokens in order; strings of special tokens are pieces of their own."""
        if not self.special or not any(s in text for s in self.special):
            return self._pieces(text)
        found, start = [], 0
        for match in self._special_pattern.finditer(text):
            found += self._pieces(text[start : match.start()]) + [match[0]]
            start = match.end()
        return found + self._pieces(text[start:])


@lru_cache(maxsize=4)
def vocabulary(text: str) -> Vocabulary:
    """The parsed tokenizer file, once per Python worker."""
    return Vocabulary(text)


def symbols(pieces: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """One symbol id per byte of all ``pieces`` in a row, and each piece's number of symbols."""
    raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
    return vocab.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.fromiter(map(len, raw), np.int64, len(raw))
