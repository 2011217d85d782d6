"""Benchmark decontamination: find test phrases in training documents.

The words of each test item are cut into phrases of ten consecutive words.  Each
task indexes its documents shard by shard with an FM-index, searches all phrases
backwards at once, locates their occurrences and merges them into spans of words
to remove.

Words are maximal runs without ASCII characters other than letters and digits,
with A-Z lower-cased.  An item with fewer words is one phrase.  Null and empty
texts have no words.  Repeated items and documents give the same result as one;
every document row gets a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludorank.llm.buffers import LOWER, NOT_ALPHANUMERIC, free_name, releasing, row_blocks, span_hashes, text_bytes, word_spans
from ludorank.llm.fm_index import FMIndex

PHRASE_WORDS = 10
#: Test text that one search carries to the tasks; a larger test set takes several searches.
PHRASE_BYTES = 32 << 20
SHARD_WORDS = 1 << 20
_OTHER = 1
_MERGE_SPANS = """aggregate(array_sort(flatten(array({spans}))), cast(array() as array<struct<start:bigint,end:bigint>>),
  (merged, s) -> if(size(merged) > 0 and s.start <= element_at(merged, -1).end,
    concat(slice(merged, 1, size(merged) - 1), array(struct(element_at(merged, -1).start as start, greatest(element_at(merged, -1).end, s.end) as end))),
    concat(merged, array(s))))"""


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of a column's words and each row's range of them."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, NOT_ALPHANUMERIC)
    return span_hashes(data, starts, ends), starts, ends, bounds


class Phrases:
    """Distinct phrases of the test items as rows of word numbers, grouped by length."""

    def __init__(self, items: list[str | None], texts: list[str | None], size: int):
        words, _, _, bounds = _words(pa.array(texts, pa.string()))
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        numbers = numbers + _OTHER + 1
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.vocabulary >> np.uint64(44)] = True
        names = sorted({i for i in items if i is not None})
        place = {name: k for k, name in enumerate(names)}
        self.items = np.array(names, dtype=object)
        found: dict[int, tuple[list, list]] = {}
        for item, low, high in zip(items, bounds[:-1], bounds[1:], strict=True):
            length = min(size, int(high - low))
            if length:
                rows = np.lib.stride_tricks.sliding_window_view(numbers[low:high], length)
                phrases, owners = found.setdefault(length, ([], []))
                phrases.append(rows)
                owners.append(np.full(len(rows), place.get(item, -1)))
        #: By length: the phrases, and for each the slice of ``owners`` with its items.
        self.groups = []
        for phrases, owners in found.values():
            rows, which = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
            self.groups.append((rows, pairs[1], np.searchsorted(pairs[0], np.arange(len(rows) + 1))))

    def number(self, words: np.ndarray) -> np.ndarray:
        """Word numbers; words that no phrase has share one number."""
        numbers = np.full(len(words), _OTHER, np.int32)
        maybe = np.flatnonzero(self.filter[words >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[place] == words[maybe] if len(maybe) else np.zeros(0, bool)
        numbers[maybe[known]] = place[known] + _OTHER + 1
        return numbers


def _occurrences(numbers: np.ndarray, phrases: Phrases, longest: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each shard and phrase length: start words, the length, phrase numbers, and the phrases' items."""
    keep = numbers != _OTHER
    keep[1:] |= numbers[:-1] != _OTHER  # one such word parts phrases as well as many
    kept = np.flatnonzero(keep)
    for start in range(0, len(kept), SHARD_WORDS):
        shard = kept[start : start + SHARD_WORDS + longest - 1]
        index = FMIndex(numbers[shard])
        for rows, owners, ranges in phrases.groups:
            low, high = index.search(rows)
            times = high - low
            which = np.repeat(np.arange(len(rows)), times)
            places = np.arange(len(which)) + np.repeat(low - np.cumsum(times) + times, times)
            yield shard[index.locate(places)], rows.shape[1], which, owners, ranges


def _search(docs: DataFrame, items: list, texts: list, size: int, text_column: str, output: str) -> tuple[Callable, T.StructType]:
    """What adds a struct of ``n_words``, ``spans`` and ``items`` to batches of rows, and the new schema."""
    shared = docs.sparkSession.sparkContext.broadcast((items, texts))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    found = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(T.StringType()))])
    schema = T.StructType([*docs.schema.fields, T.StructField(output, found)])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = None
        for batch in batches:
            phrases = phrases or Phrases(*shared.value, size)
            for block in row_blocks(batch, text_column, 2 * SHARD_WORDS * 4):
                words, _, _, bounds = _words(block.column(text_column))
                # A separator in front of each row keeps phrases inside it.
                row = np.repeat(np.arange(block.num_rows), np.diff(bounds))
                numbers = np.full(len(words) + block.num_rows, _OTHER, np.int32)
                numbers[np.arange(len(words)) + row + 1] = phrases.number(words)
                first = bounds + np.arange(block.num_rows + 1)
                change = np.zeros(len(numbers) + 1, np.int64)
                pairs = [np.zeros((2, 0), np.int64)]
                for start, length, which, owners, ranges in _occurrences(numbers, phrases, size):
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                    hit = np.unique(np.stack([np.searchsorted(first, start, "right") - 1, which]), axis=1)
                    times = np.diff(ranges)[hit[1]]
                    item = owners[np.arange(times.sum()) + np.repeat(ranges[hit[1]] - np.cumsum(times) + times, times)]
                    pairs.append(np.unique(np.stack([np.repeat(hit[0], times), item]), axis=1))
                covered = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
                edges = np.diff(covered)
                low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                owner = np.searchsorted(first, low, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(low - first[owner] - 1), pa.array(high - first[owner] - 1)], ["start", "end"])
                pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
                pairs = pairs[:, pairs[1] >= 0]
                rows = np.arange(block.num_rows + 1)
                result = pa.StructArray.from_arrays([
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, rows), pa.int32()), spans),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], rows), pa.int32()), pa.array(phrases.items[pairs[1]], pa.string())),
                ], names=found.names)
                yield pa.record_batch([*block.columns, result], names=schema.names)

    return tasks, schema


def _mark(docs: DataFrame, tests: DataFrame, output: str, size: int, text_column: str, test_id_column: str, test_text_column: str, finish: Callable | None = None, result: T.StructType | None = None) -> DataFrame:
    """The rows with the result of all searches, each row by itself, whatever its id.

    ``finish`` then turns batches of them into batches of the schema ``result``.
    """
    tests = tests.select(F.col(test_id_column).cast("string").alias("item"), F.col(test_text_column).alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PHRASE_BYTES) or 1
    if parts == 1:  # one pass, and one Python worker, for the search and what follows
        rows = tests.collect()
        search, schema = _search(docs, [r["item"] for r in rows], [r["text"] for r in rows], size, text_column, output)
        if finish is None:
            return docs.mapInArrow(releasing(search), schema)
        return docs.mapInArrow(releasing(lambda batches: finish(search(batches))), result)
    columns, found = docs.columns, []
    for part in range(parts):
        rows = tests.where(F.expr(f"pmod(xxhash64(text), {parts}) = {part}")).collect()
        if part:
            docs = docs.hint("rebalance")  # a stage for each search, so that a task holds the phrases of one
        found.append(free_name(docs.columns, f"{output}_{part}"))
        docs = docs.mapInArrow(*_search(docs, [r["item"] for r in rows], [r["text"] for r in rows], size, text_column, found[-1]))
    spans, items = (", ".join(f"{name}.{field}" for name in found) for field in ("spans", "items"))
    merged = F.struct(F.col(f"{found[0]}.n_words"), F.expr(_MERGE_SPANS.format(spans=spans)).alias("spans"), F.expr(f"array_sort(array_distinct(flatten(array({items}))))").alias("items"))
    merged = docs.select(*columns, merged.alias(output))
    return merged if finish is None else merged.mapInArrow(finish, result)


def find_phrases(docs: DataFrame, tests: DataFrame, *, size: int = PHRASE_WORDS, id_column: str = "doc_id", text_column: str = "text", test_id_column: str = "item_id", test_text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``spans`` of contaminated words and the ``items`` found.

    Spans are half-open ranges of word numbers, merged and ascending.  Items are
    the sorted ids, as strings, of those with a phrase in the document; an item
    without an id marks words but is not listed.
    """
    found = free_name([id_column, text_column], "found")
    marked = _mark(docs.select(id_column, text_column), tests, found, size, text_column, test_id_column, test_text_column)
    return marked.select(id_column, f"{found}.*")


def cut_phrases(docs: DataFrame, tests: DataFrame, *, size: int = PHRASE_WORDS, text_column: str = "text", test_id_column: str = "item_id", test_text_column: str = "text") -> DataFrame:
    """The documents without their contaminated words; other columns stay as they are.

    Text between a span's first and last word goes with it.  A document of which no
    word is left is dropped; documents without spans are returned unchanged.
    """
    found = free_name(docs.columns, "found")
    schema = docs.schema

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            marks = batch.column(found).field("spans")
            cut, keep = [], np.ones(batch.num_rows, bool)
            for row in np.flatnonzero(marks.value_lengths().to_numpy()):
                text = texts.slice(int(row), 1)
                data, _ = text_bytes(text)
                _, starts, ends, _ = _words(text)
                left, at, words = [], 0, len(starts)
                for s in marks[int(row)].as_py():
                    left.append(data[at : starts[s["start"]]].tobytes())
                    at = ends[s["end"] - 1]
                    words -= s["end"] - s["start"]
                left.append(data[at:].tobytes())
                keep[row] = words > 0
                cut.append((int(row), b"".join(left).decode()))
            values = texts.to_pylist() if cut else None
            for row, text in cut:
                values[row] = text
            columns = [pa.array(values, texts.type) if values and c == text_column else batch.column(c) for c in schema.names]
            yield pa.record_batch(columns, names=schema.names).filter(pa.array(keep))

    return _mark(docs, tests, found, size, text_column, test_id_column, test_text_column, tasks, schema)
