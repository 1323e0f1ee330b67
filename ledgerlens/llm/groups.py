"""Complete key groups out of sorted Arrow batches, for operators that work group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding only complete groups of ``key``, each with the offsets of its groups.

    The batches must be sorted by ``key`` (a 64-bit integer without nulls). Only the group
    that a batch leaves unfinished is carried over, so memory follows the largest group.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))  # where the unfinished group begins
        if cut or (last is not None and keys[0] != last):
            done = held + ([batch.slice(0, cut)] if cut else [])
            if done:
                yield _with_offsets(pa.Table.from_batches(done), key)
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield _with_offsets(pa.Table.from_batches(held), key)


def _with_offsets(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def vectors(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
