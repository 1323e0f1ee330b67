"""Token counts by rank-synchronous merging of ragged arrays, without building token ids.

All new pre-tokens of a slab of texts lie one after another in one array of symbols. In each
step every pre-token merges its own lowest-ranked pair, all of them at once, until none has a
pair left to merge; the symbols that survive are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe_vocabulary import Vocabulary, symbols, vocabulary

SLAB_CHARS = 1 << 22
KNOWN_PIECES = 1_500_000  # pre-tokens whose count a Python worker remembers before it starts anew
LIMIT = 1024


def _pair_ranks(ids: np.ndarray, owner: np.ndarray, at: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """The merge ranks of the pairs that begin at ``at``; a pre-token's last symbol begins none."""
    ranks = np.full(len(at), len(vocab.merges))
    inner = np.flatnonzero(at < len(ids) - 1)
    inner = inner[owner[at[inner]] == owner[at[inner] + 1]]
    ranks[inner] = vocab.ranks(ids[at[inner]], ids[at[inner] + 1])
    return ranks


def surviving_symbols(pieces: list[str], vocab: Vocabulary) -> np.ndarray:
    """The number of tokens of each pre-token (none of them special)."""
    ids, lengths = symbols(pieces, vocab)
    counts = lengths.copy()
    owner = np.repeat(np.arange(len(pieces)), lengths)
    none = len(vocab.merges)
    rank = _pair_ranks(ids, owner, np.arange(len(ids)), vocab)
    while len(ids):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.minimum.reduceat(rank, starts)
        lengths = np.diff(np.r_[starts, len(ids)])
        at = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank < none))
        if len(at) > 1 and (near := np.diff(at) == 1).any():
            # In a run like "aaa" a symbol takes part in one merge only: every other pair, from the left.
            first = at[np.maximum.accumulate(np.where(np.r_[True, ~near], np.arange(len(at)), 0))]
            at = at[(at - first) % 2 == 0]
        ids[at] = vocab.merges[rank[at], 2]
        counts -= np.bincount(owner[at], minlength=len(counts))
        stale = np.zeros(len(ids) + 1, bool)  # pairs that a merge changed: its own and the one before
        stale[at] = stale[at - 1] = True
        keep = np.repeat(lowest < none, lengths)  # finished pre-tokens leave the arrays
        keep[at + 1] = False
        # Where the symbol before a merge was itself merged away, the pair before it begins one further left.
        stale[at[at > 1] - 2] |= ~keep[at[at > 1] - 1]
        ids, owner, rank = ids[keep], owner[keep], rank[keep]
        at = np.flatnonzero(stale[:-1][keep])
        rank[at] = _pair_ranks(ids, owner, at, vocab)
    return counts


class Counter:
    """Counts tokens of texts, remembering the counts of pre-tokens seen before."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.known = dict.fromkeys(vocab.special, 1)

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.vocab.pieces(t) if t else [] for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = dict.fromkeys(self.vocab.special, 1)
        if new := list(set(chain.from_iterable(pieces)) - self.known.keys()):
            self.known.update(zip(new, surviving_symbols(new, self.vocab).tolist()))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


def text_slabs(texts: pd.Series, chars: int = SLAB_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total >= chars:
            yield held
            held, total = [], 0
    if held:
        yield held


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of BPE tokens of a text column; a null or empty text has none.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Strings of special tokens
    inside a text count as that token, as the file's own library has it.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(vocabulary(tokenizer))
        for batch in batches:
            yield pd.Series([n for slab in text_slabs(batch) for n in counter.count(slab)], dtype="int64")

    return counted(text)


def document_token_counts_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context of 1024 tokens.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    from ledgerlens.llm.tokenizer_files import read_tokenizer

    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), read_tokenizer(tokenizer_file, "byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > LIMIT)
