"""Text columns as flat byte buffers, and hashes of the words in them.

Python tasks receive string columns as Arrow batches.  Working on the batch's
one UTF-8 buffer with NumPy avoids a Python object per word, so a pass over the
corpus costs a few nanoseconds per byte.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 22
_PIECE = 1 << 17
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = (1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table of the bytes inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
NEW_LINE = byte_class((0x0A, 0x0A))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks and wait for the next one beside the executor's other workers.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def releasing(tasks: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function on batches, which gives its memory back once the last batch is done."""

    @functools.wraps(tasks)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from tasks(batches)
        release_memory()

    return run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``limit`` text bytes each, or a single row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run without separators, and each row's range of runs.

    Runs never cross rows.  Row ``r`` owns the runs ``bounds[r]:bounds[r + 1]``.
    """
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_STEPS[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_STEPS[2])
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FORWARD = np.cumprod(np.full(_PIECE + 1, _BASE, dtype=np.uint64)) * np.uint64(_BASE_INVERSE)
_BACKWARD = np.cumprod(np.full(_PIECE + 1, _BASE_INVERSE, dtype=np.uint64)) * np.uint64(_BASE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; ``starts`` and ``ends`` are ascending.

    A polynomial hash read off running sums, taken piece by piece so that memory
    does not grow with the buffer.
    """
    at_start = np.zeros(len(starts), np.uint64)
    at_end = np.zeros(len(ends), np.uint64)
    scale = np.ones(len(starts), np.uint64)
    total = 0
    for low in range(0, max(len(data), 1), _PIECE):
        piece = data[low : low + _PIECE]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _BACKWARD[: len(piece)], out=sums[1:])
        sums = sums * np.uint64(pow(_BASE_INVERSE, low, 1 << 64)) + np.uint64(total)
        a, b = np.searchsorted(starts, (low, low + len(piece)))
        at_start[a:b] = sums[starts[a:b] - low]
        scale[a:b] = _FORWARD[starts[a:b] - low] * np.uint64(pow(_BASE, low, 1 << 64))
        a, b = np.searchsorted(ends, (low, low + len(piece)), "right")
        at_end[a:b] = sums[ends[a:b] - low]
        total = int(sums[-1])
    return mix((at_end - at_start) * scale)


def gram_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words inside a row, and each row's range of them.

    A row with fewer words, but at least one, has its whole sequence as its only gram.
    """
    counts = np.diff(bounds)
    grams = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ranges = np.concatenate([[0], np.cumsum(grams)])
    first = np.repeat(bounds[:-1] - ranges[:-1], grams) + np.arange(ranges[-1])
    left = np.repeat(bounds[1:], grams) - first
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        term = padded[first + k] if k else words[first]
        if k:
            term = np.where(left > k, term, np.uint64(k))
        total = total * np.uint64(_BASE) + term
    return mix(total), ranges


def free_name(columns: list[str], name: str) -> str:
    """The name, with as many underscores before it as make it unlike any of the columns."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
