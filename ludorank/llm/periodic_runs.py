"""Stretches of a text in which a sequence of words repeats back to back.

A run is a longest stretch of words that are equal ``period`` words apart, with at
least two full periods.  Seeds and extensions find all of them:

* Words ``period`` apart agree over a whole period, and over half the shortest run, so
  a run shares a gram of a known length with itself.  Grams of 4, 8, 16, ... words are
  indexed per document, each for the periods it suits, and anchors at fixed distances
  look up the same gram within reach.  Even one word repeated throughout a text gives
  only a few pairs a word.
* Pairs are taken by lag and place.  One that starts where its lag is covered already
  belongs to the same stretch; only the others are extended.

Grams are numbered exactly by pairs of shorter grams, which also makes an extension a
few lookups.  A text is worked on in one piece; it takes up to 100 bytes of memory a word,
and for texts that repeat over long stretches 4 more for each doubling of the repeated length.

Null and empty texts, and texts without words, have no runs and collapse to an empty text.
Every row of ``docs`` gives one row, repeated and null ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludorank.llm.buffers import WHITE_SPACE, row_blocks, text_bytes, word_spans

#: Words of the shortest run that counts.
LEAST_WORDS = 12
_PAIRS_AT_ONCE = 1 << 21
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """The same number for equal keys, and -1 for a key that occurs once."""
    order = np.argsort(keys)
    ordered = keys[order]
    opens = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    once = opens & np.concatenate([opens[1:], [True]])
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.where(once, -1, np.cumsum(opens) - 1)
    return numbers


def _repeated_grams(codes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Numbers of the grams of 1, 2, 4, ... words that start at each word.

    Grams have the same number if they are equal and of the same row; -1 stands for those
    without an equal.  The last entry of each array is -1.
    """
    n = len(codes)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][row]
    levels = [np.append(_numbered(row * (int(codes.max(initial=0)) + 1) + codes), np.int32(-1))]
    while (levels[-1] >= 0).any():
        size, shorter = 1 << (len(levels) - 1), levels[-1]
        at = np.flatnonzero(shorter[:n] >= 0)
        at = at[at + 2 * size <= end[at]]
        at = at[shorter[at + size] >= 0]
        longer = np.full(n + 1, -1, np.int32)
        if len(at):
            longer[at] = _numbered(shorter[at].astype(np.int64) * n + shorter[at + size])
        levels.append(longer)
    return levels[:-1]


def _seeds(numbers: np.ndarray, every: int, lags: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchors, one place in ``every``, and the lags at which their gram occurs again."""
    n = len(numbers) - 1
    places = np.flatnonzero(numbers >= 0)
    index = np.sort(numbers[places].astype(np.int64) * n + places)
    anchors = places[places % every == 0]
    base = numbers[anchors].astype(np.int64) * n
    low = np.searchsorted(index, base + np.minimum(anchors + lags[0], n))
    found = np.searchsorted(index, base + np.minimum(anchors + lags[1], n)) - low
    total = np.cumsum(found)
    start = 0
    while start < len(anchors):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + _PAIRS_AT_ONCE)))
        times = found[start:stop]
        which = np.repeat(np.arange(start, stop), times)
        partner = index[low[which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)] - base[which]
        yield anchors[which], partner - anchors[which]
        start = stop


def _extended(place: np.ndarray, lag: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each place whose words equal those ``lag`` later."""
    first, last, pad = place.copy(), place.copy(), len(levels[0]) - 1
    for k in reversed(range(len(levels))):
        numbers, size = levels[k], 1 << k
        here = numbers[last]
        last += size * ((here >= 0) & (here == numbers[np.minimum(last + lag, pad)]))
        back = first - size
        here = numbers[np.where(back >= 0, back, pad)]
        first -= size * ((here >= 0) & (here == numbers[np.where(back >= 0, back + lag, pad)]))
    return first, last


def find_runs(codes: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run of at least ``least_words`` words, by start and period.

    ``codes`` has a number for each word and row ``r`` has the words
    ``bounds[r]:bounds[r + 1]``.  Runs never cross rows.
    """
    levels = _repeated_grams(codes, bounds)
    overlap = -(-least_words // 2)  # that any run has with itself, one period later
    shortest = overlap.bit_length() - 1
    none = np.zeros(0, np.int64)
    found = [(none, none, none)]
    for k in range(shortest, len(levels)):
        size = 1 << k
        every, lags = (overlap - size + 1, (1, 4 * size)) if k == shortest else (size, (2 * size, 4 * size))
        for place, lag in _seeds(levels[k], every, lags):
            order = np.lexsort([place, lag])
            place, lag = place[order], lag[order]
            covered = (lag[1:] == lag[:-1]) & (place[1:] <= place[:-1] + size)
            fresh = np.concatenate([[True], ~covered])[: len(place)]
            place, lag = place[fresh], lag[fresh]
            first, last = _extended(place, lag, levels)
            long = last + lag - first >= np.maximum(least_words, 2 * lag)
            found.append((first[long], (last + lag)[long], lag[long]))
    start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A multiple of a run's period gives the same stretch again.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each row with one space between them."""
    kept = np.flatnonzero(keep)
    row_ends = np.searchsorted(kept, bounds[1:])
    joined = ends[kept] + 1  # white space follows every word but a row's last
    last = row_ends[row_ends > np.searchsorted(kept, bounds[:-1])] - 1
    joined[last] -= 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[kept]] += 1
    np.subtract.at(inside, joined, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(joined - starts[kept])])
    text = np.where(WHITE_SPACE[data[inside]], np.uint8(0x20), data[inside])
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(np.concatenate([[0], sizes[row_ends]]).astype(np.int64)), pa.py_buffer(text.tobytes())])


def _block_runs(texts: pa.Array, least_words: int) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[~WHITE_SPACE[data]].tobytes())])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    first, end, period = find_runs(codes, bounds, least_words)
    again = np.zeros(len(codes) + 1, np.int64)
    np.add.at(again, first + period, 1)
    np.add.at(again, end, -1)
    keep = np.cumsum(again[:-1]) == 0
    row = np.searchsorted(bounds, first, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(first - bounds[row]), pa.array(end - first), pa.array(period)], names=RUN.names)
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), runs)
    return [pa.array(np.diff(bounds)), lists, _collapsed(data, starts, ends, bounds, keep).cast(pa.string())]


def collapse_runs(docs: DataFrame, *, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (a word number from 0), length and period of each run, by start
    and period.  ``collapsed`` is the text with only the first period of every run, its
    words joined by single spaces.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()),
    ])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, text_column):
                yield pa.record_batch([block.column(id_column), *_block_runs(block.column(text_column), least_words)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(tasks, schema)
