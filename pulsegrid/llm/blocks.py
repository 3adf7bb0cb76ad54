"""Arrow helpers for tasks that work on blocks of whole texts at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task holds at once, unless one text alone is longer.
BLOCK_BYTES = 12 << 20

_LIBC = ctypes.CDLL(None)
_MIX = tuple(np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def free_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python workers outlive their tasks, and what they hold is missing to the
    stages after them.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Regroup record batches so that each block holds about ``limit`` bytes of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + limit - size, side="right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
                start = stop
            if start < batch.num_rows or size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.Table.from_batches(held)
    held = []
    free_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[1]
    values = (values ^ (values >> np.uint64(27))) * _MIX[2]
    return values ^ (values >> np.uint64(31))


def buffer_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary array without nulls."""
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(strings.type)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        strings.offset:strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def hash_words(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, taken in over eight bytes at a time."""
    offsets, data = buffer_of(strings)
    starts, left = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64)
    hashes = mix(left.astype(np.uint64) + _MIX[0])
    padded = np.concatenate([data[:offsets[-1]], np.zeros(8, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    rows = np.flatnonzero(left)
    while len(rows):
        spare = np.maximum(8 - left[rows], 0).astype(np.uint64) * np.uint64(8)
        hashes[rows] = mix(hashes[rows] ^ ((eights[starts[rows]] << spare) * _MIX[0]))
        starts[rows] += 8
        left[rows] -= 8
        rows = rows[left[rows] > 0]
    return hashes


def visible_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts, and their number in each text.

    ``lower`` turns A-Z, and nothing else, into a-z.  A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    full = pc.not_equal(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(lists).filter(full).to_numpy()
    return words.filter(full), np.bincount(owner, minlength=len(texts)).astype(np.int64)


def column_of(table: pa.Table, name: str) -> pa.Array:
    """One column of a block as a single array."""
    column = table.column(name).combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
