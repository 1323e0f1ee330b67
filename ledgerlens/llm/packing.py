"""Training sequences of equal length, packed so that their attention costs are balanced.

A sequence of n pieces costs a linear part for its tokens and a quadratic part for the
attention inside each piece. Documents are cut where a sequence must be filled, and what is
left of them is assigned in descending length to the cheapest sequence with room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tokenizer_files import read_tokenizer

CAPACITY = 2048
END_ID = 1
POOL_TOKENS = 1 << 20  # tokens packed together: about 500 sequences
SLAB_BYTES = 1 << 22  # size of the texts that are encoded together
KNOWN_WORDS = 1_000_000  # words that a Python worker remembers, also between tasks, before it forgets the rarer ones
SEPARATOR = "\0"  # stands between words that are encoded as one text
PER_TOKEN, PER_PAIR = 1.0, 1.0 / 1024  # a piece of 1024 tokens pays as much for attention as for the rest

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long, "
    "sequence_cost double"
)


def attention_cost(length):
    """The estimated cost of one piece: linear in its tokens plus quadratic attention."""
    return PER_TOKEN * length + PER_PAIR * length * length


def balanced_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Pack documents of the given token lengths; all sequences but one's worth of tokens are full.

    Returns one row per piece: document, start in the document, length, sequence, offset in
    the sequence. As few sequences are opened as can hold all tokens.
    """
    full = lengths // capacity
    document = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack(
        [document, nth * capacity, np.full(len(document), capacity), np.arange(len(document)), 0 * document], axis=1
    )
    rest = lengths - full * capacity
    opened = -(-int(rest.sum()) // capacity)
    cost, room = np.zeros(opened), np.full(opened, capacity)
    placed = []
    for d in np.argsort(-rest, kind="stable").tolist():
        start, left = int(full[d]) * capacity, int(rest[d])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            s = int(fits.argmin())
            if fits[s] == np.inf:  # no sequence has room for all of it: fill up the roomiest
                s = int(room.argmax())
            taken = min(left, int(room[s]))
            placed.append((d, start, taken, len(document) + s, capacity - int(room[s])))
            cost[s] += attention_cost(taken)
            room[s] -= taken
            start, left = start + taken, left - taken
    return np.concatenate([whole, np.array(placed, np.int64).reshape(-1, 5)])


def stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


class WordTokenizer:
    """Ids of texts under a tokenizer that drops blanks, remembering the ids of words seen before."""

    def __init__(self, text: str, most: int = KNOWN_WORDS) -> None:
        self.most = most
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        if self._ids("a b\nc") != self._ids("a") + self._ids("b") + self._ids("c"):
            raise ValueError("packing needs a tokenizer that drops the blanks between words")
        self.lowers = self._ids("AÉ") == self._ids("aé")
        self.separator = self._ids(SEPARATOR)
        ends = "".join(e for e in ".,!?;:" if self._ids("a" + e) == self._ids("a " + e))
        letters = [c for c in map(chr, range(0x530)) if c.islower()]
        near, apart = (self.library.encode_batch_fast([c + end for c in letters]) for end in (".", " ."))
        letters = "".join(c for c, a, b in zip(letters, near, apart) if a.ids == b.ids)
        self.marked = f"^[{letters}]+[{ends}]$" if letters and ends else None
        self.words = pa.array([], pa.string())  # the ids of word i lie from starts[i] to starts[i + 1]
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _plain(self, text: str) -> str:
        """The text in lower case, so that fewer words are new, unless that could change its ids."""
        lower = text.lower() if self.lowers and "\u03a3" not in text else text  # a final sigma differs
        return text if any(s in lower for s in self.special) else lower

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after another, and how many each word has.

        The library takes much less time for one text of many words than for as many texts.
        """
        ids = np.array(self._ids(f" {SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else ids[:0]
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        coded = [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(coded)), np.uint32), np.array(list(map(len, coded)), np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the words stand among the known ones; new words are encoded and added."""
        known = len(self.words)
        both = pa.concat_arrays([self.words, words]).dictionary_encode()  # known words keep their places
        self.words = both.dictionary
        new = [self._encode_words(self.words[i : i + 5000].to_pylist()) for i in range(known, len(self.words), 5000)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in new)])
        self.starts = np.cumsum(np.concatenate([[0], np.diff(self.starts), *(n for _, n in new)]))
        return both.indices.to_numpy()[known:]

    def _forget_all_but(self, places: np.ndarray) -> None:
        lengths = np.diff(self.starts)[places]
        self.words, self.ids = self.words.take(pa.array(places)), stretches(self.ids, self.starts[places], lengths)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; the words of some megabytes of text are looked up together."""
        step = max(1, len(texts) * SLAB_BYTES // max(texts.nbytes, 1))
        for at in range(0, len(texts), step):
            yield from self._encode_slab(texts[at : at + step].to_pylist())
            pa.default_memory_pool().release_unused()

    def _encode_slab(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        words = pc.split_pattern(pa.array([self._plain(t).replace("\n", " ") if t else "" for t in texts]), " ")
        distinct = words.flatten().dictionary_encode()
        stems, marks = distinct.dictionary, pa.array([""] * len(distinct.dictionary))
        if self.marked:  # letters and one mark after them are encoded apart
            marked = pc.match_substring_regex(stems, self.marked)
            marks = pc.if_else(marked, pc.utf8_slice_codeunits(stems, -1), "")
            stems = pc.if_else(marked, pc.utf8_slice_codeunits(stems, 0, -1), stems)
        places = self._places(pa.concat_arrays([stems, marks])).reshape(2, -1).T
        lengths = np.diff(self.starts)[places]
        ids = stretches(self.ids, self.starts[places].ravel(), lengths.ravel())
        lengths = lengths.sum(axis=1)
        starts = np.cumsum(lengths) - lengths
        if len(self.words) > self.most:
            self._forget_all_but(np.unique(places))
        which, bounds = distinct.indices.to_numpy(), words.offsets.to_numpy()
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield stretches(ids, starts[which[a:b]], lengths[which[a:b]])


@lru_cache(maxsize=1)
def word_tokenizer(text: str, most: int) -> WordTokenizer:
    """The tokenizer of a file's content, once per Python worker, with all words that it has seen."""
    return WordTokenizer(text, most)


def packed(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_words: bool = True
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text, any other columns) into training sequences.

    One row per piece of a document: its place in the document (``start``, ``length``) and in
    its sequence (``sequence_id``, ``offset``), its token ids (binary, little-endian unsigned
    32-bit), the document's tokens and the sequence's estimated cost. ``tokenizer`` is the
    content of a tokenizer file that drops blanks. Each document is followed by ``end_id``, so
    a null or empty text is one token; rows with a repeated or null doc_id are documents of
    their own. Sequences are filled within a task from pools of about a million tokens,
    without any shuffle, and only one sequence's worth of places stays free in each pool.

    With ``keep_words`` a Python worker keeps the words that it knows for its next task. That
    saves time, but holds up to 100 MB that later stages of the same session may need. Without
    it a worker also remembers only a quarter as many at a time.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def pieces(doc_ids: list, ids: list[np.ndarray], first: int) -> pa.RecordBatch:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        d, start, length, sequence, offset = balanced_sequences(lengths, capacity).T
        cost = np.bincount(sequence, attention_cost(length))
        own = [ids[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(d.tolist(), start.tolist(), length.tolist())]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([doc_ids[i] for i in d.tolist()], pa.int64()), pa.array(start), pa.array(length),
                pa.array(own, pa.binary()), pa.array(lengths[d]), pa.array(sequence + first), pa.array(offset),
                pa.array(cost[sequence]),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, KNOWN_WORDS if keep_words else KNOWN_WORDS // 4)
        pa.default_memory_pool().release_unused()  # a worker may still hold what an earlier stage has freed
        doc_ids, ids, total, first = [], [], 0, None
        for batch in batches:
            coded = words.encode(batch.column("text"))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                first = part.column("_first")[0].as_py() if first is None else first
                doc_ids += part.column("doc_id").to_pylist()
                new = [np.append(i, np.uint32(end_id)) for i in islice(coded, 500)]
                ids += new
                total += sum(map(len, new))
                if total >= POOL_TOKENS:
                    out = pieces(doc_ids, ids, first)
                    first = max(out.column("sequence_id").to_numpy()) + 1
                    yield out
                    doc_ids, ids, total = [], [], 0
        if ids:
            yield pieces(doc_ids, ids, first)
        if not keep_words:
            word_tokenizer.cache_clear()

    # A task numbers its sequences from its own range of ids.
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.shiftleft(F.spark_partition_id().cast("long"), 33).alias("_first")
    )
    return rows.mapInArrow(pack, PIECES)


def document_packing_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, with a checksum of its ids.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    pieces = packed(
        spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(tokenizer_file, "word_bpe_49k.json")
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
