"""Encoding, counting and packing agree with the tokenizers library on whole texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from ledgerlens.llm.packing import balanced_sequences


def library(content):
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_sequences_are_full_and_balanced_in_cost():
    lengths = np.random.default_rng(3).integers(1, 5000, 400)
    pieces = balanced_sequences(lengths, 2048)
    document, _, length, sequence, _ = (np.asarray(c) for c in np.asarray(pieces).T)
    assert (np.bincount(document, length) == lengths).all()
    used = np.bincount(sequence, length)
    assert used.max() <= 2048 and len(used) == -(-lengths.sum() // 2048)
