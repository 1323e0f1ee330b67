"""Byte-level BPE encoding through an index of pair positions, and decoding.

All new pre-tokens of a slab of texts form one linked list of symbols. An index maps each
mergeable pair to all its positions in the slab. The pairs that occur are merged in ascending
order of their ranks, each at all its positions together, and the lists of the pairs that
arise next to a merge are extended.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe_vocabulary import Vocabulary, symbols, vocabulary
from ledgerlens.llm.token_counts import text_slabs
from ledgerlens.llm.tokenizer_files import read_tokenizer

SLAB_CHARS = 1 << 24  # a large slab spreads the cost of one pass over the ranks
KNOWN_PIECES = 1_500_000  # pre-tokens that a Python worker remembers before it starts anew


class PairIndex:
    """Positions of every mergeable pair in a linked list of symbols, by merge rank."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vocab: Vocabulary) -> None:
        # Position 0 and the last one are walls, and so is one position between two pre-tokens.
        n = len(ids) + len(lengths) + 1
        at = np.arange(1, len(ids) + 1, dtype=np.int32) + np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.vocab = vocab
        self.ids = np.full(n, -1, np.int32)
        self.ids[at] = ids
        self.next = np.arange(1, n + 1, dtype=np.int32)
        self.before = np.arange(-1, n - 1, dtype=np.int32)
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(at)

    def add(self, at: np.ndarray) -> None:
        """Enter the pairs that begin at the given live positions."""
        left, right = self.ids[at], self.ids[self.next[at]]
        real = (left >= 0) & (right >= 0)
        at = at[real]
        ranks = self.vocab.ranks(left[real], right[real])
        found = ranks < len(self.vocab.merges)
        at, ranks = at[found], ranks[found]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, positions in zip(ranks[np.r_[0, cuts]].tolist(), np.split(at, cuts)):
            if rank not in self.lists:
                self.lists[rank] = []
                heapq.heappush(self.active, rank)
            self.lists[rank].append(positions)

    def merge_all(self) -> None:
        """Merge until no pair is left."""
        while self.active:
            rank = heapq.heappop(self.active)
            lists = self.lists.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])
            left, right, made = self.vocab.merges[rank]
            # Earlier merges may have taken a symbol of the pair.
            at = at[(self.ids[at] == left) & (self.ids[self.next[at]] == right)]
            if left == right and len(at) > 1:
                at = self._every_other(at)
            if not len(at):
                continue
            gone = self.next[at]
            after = self.next[gone]
            self.ids[at], self.ids[gone] = made, -2
            self.next[at] = after
            self.before[after] = at
            previous = self.before[at]
            self.add(np.unique(np.concatenate([at, previous[self.ids[previous] >= 0]])))

    def _every_other(self, at: np.ndarray) -> np.ndarray:
        """Of overlapping positions, as in "aaa", those a pass from the left merges."""
        taken, free = [], -1
        for p in at.tolist():
            if p != free:
                taken.append(p)
                free = self.next[p]
            else:
                free = -1
        return np.array(taken, np.int32)


def encode_pieces(pieces: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens in a row, and each pre-token's number of ids."""
    ids, lengths = symbols(pieces, vocab)
    index = PairIndex(ids, lengths, vocab)
    index.merge_all()
    live = index.ids != -2
    walls = np.flatnonzero(index.ids[live] == -1)
    return index.ids[index.ids >= 0].astype(np.uint32), np.diff(walls) - 1


class Codec:
    """Encodes and decodes texts, remembering the ids of pre-tokens seen before."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self._forget()

    def _forget(self) -> None:
        self.places: defaultdict[str, int] = defaultdict()  # pre-tokens, numbered as they turn up
        self.places.default_factory = self.places.__len__
        self.codes = [np.uint32(i).tobytes() for i in self.vocab.special.values()]
        for special in self.vocab.special:
            self.places[special]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.codes) > KNOWN_PIECES:
            self._forget()
        place = self.places.__getitem__
        found = [np.fromiter(map(place, self.vocab.pieces(t) if t else []), np.int32) for t in texts]
        if new := list(islice(self.places, len(self.codes), None)):
            ids, lengths = encode_pieces(new, self.vocab)
            raw, ends = ids.tobytes(), (4 * np.cumsum(lengths)).tolist()
            self.codes += [raw[a:b] for a, b in zip([0, *ends], ends)]
        return [np.frombuffer(b"".join(map(self.codes.__getitem__, p.tolist())), np.uint32) for p in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocab.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column (binary, little-endian unsigned 32-bit) and the text they decode to.

    The result is a struct (ids, decoded). A null or empty text has no ids and decodes to an
    empty text. ``tokenizer`` is the content of a byte-level BPE tokenizer file.
    """

    @F.pandas_udf("ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(vocabulary(tokenizer))
        for batch in batches:
            found = [ids for slab in text_slabs(batch, SLAB_CHARS) for ids in codec.encode(slab)]
            yield pd.DataFrame({
                "ids": [i.astype("<u4").tobytes() for i in found],
                "decoded": [codec.decode(i) for i in found],
            }, dtype=object)

    return code(text)


def document_encoding_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    code = encoded(F.col("text"), read_tokenizer(tokenizer_file, "byte_bpe_50k.json"))
    coded = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", code.alias("code"))
    return coded.select(
        "doc_id",
        (F.octet_length("code.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("code.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
