"""Removal of passages that repeat anywhere in the corpus.

Each text is cut into chunks of lines where a rolling hash over the last line hashes says
so, so that the same passage is cut alike wherever it stands and inserted lines only move
nearby cuts.  A chunk of three lines or more that an earlier document has is removed,
however short its lines are: menus, notices and lists.

Prose that other text surrounds may hold no whole chunk.  The shortest stretches of lines
with more than 50 words that start or end at each line are therefore looked up, too; they
cover every repeated passage of more than 50 words in whole lines.  One or two shorter lines that
happen to repeat stay where they are.

Stretches are looked up by 128 bits of their SHA-256, so that most of the text stays out
of the shuffle.  Those found are then compared byte by byte with the first one, and only
equal ones are removed.  Repeats inside one block of documents are settled there, so that a
passage that very many documents share sends few copies to one task.

A document is an id with a text: rows that repeat both count as one and are reduced to
one.  Different texts under one id are different documents, and so are those without an
id, which come first.  Null and empty texts stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludorank.llm.buffers import NEW_LINE, WHITE_SPACE, free_name, mix, releasing, row_blocks, span_hashes, text_bytes, word_spans
from ludorank.llm.id_filter import probably_among
from ludorank.workspace import materialize

ROLLING_LINES = 3
#: One line in so many ends a chunk.
LINES_PER_CUT = 4
#: Chunks with fewer lines stay, unless they are in a repeated passage with more words than this.
LEAST_LINES = 3
PASSAGE_WORDS = 50
DIGEST_BYTES = 16


def _chunks(lines: np.ndarray, row: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of every chunk, from the hashes of all lines."""
    rolling = np.zeros(len(lines), np.uint64)
    for k in range(ROLLING_LINES):
        same = row[k:] == row[: len(row) - k]
        rolling[k:] += np.where(same, lines[: len(lines) - k] * np.uint64(2 * k + 1), np.uint64(0))
    cut = mix(rolling) % np.uint64(LINES_PER_CUT) == 0
    opening, closing = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    cut[opening] = False
    cut[1:] &= ~cut[:-1]  # no chunk of a single line between two cuts
    cut[closing[closing > opening] - 1] = False  # nor of a last line, which would be left of a whole copy
    cut[closing] = True
    last = np.flatnonzero(cut)
    first = np.concatenate([[0], last[:-1] + 1])[: len(last)]
    return first, last


def _passages(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest passages from and up to each line, by the lines' word counts."""
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    last = np.searchsorted(total, total[:-1] + PASSAGE_WORDS, "right") - 1
    first = np.searchsorted(total, total[1:] - PASSAGE_WORDS, "left") - 1
    whole = last < len(words)
    whole[whole] = row[last[whole]] == row[whole]
    from_row = first >= 0
    from_row[from_row] = row[first[from_row]] == row[from_row]
    return np.concatenate([line[whole], first[from_row]]), np.concatenate([last[whole], line[from_row]])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, end and following start (in bytes) of every stretch to look up, in order.

    Blank lines belong to the stretch around them.
    """
    starts, ends, bounds = word_spans(data, offsets, NEW_LINE)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first, last = _chunks(span_hashes(data, starts, ends), row, bounds)
    long = last - first + 1 >= LEAST_LINES
    words, _, _ = word_spans(data, offsets, WHITE_SPACE)
    opening, closing = _passages(np.searchsorted(words, ends) - np.searchsorted(words, starts), row)
    lines = max(1, len(starts))
    first, last = np.divmod(np.unique(np.concatenate([first[long] * lines + last[long], opening * lines + closing])), lines)
    after = np.minimum(np.concatenate([starts, [len(data)]])[last + 1], offsets[1:][row[last]])
    return row[first], starts[first], ends[last], after


def _document(id_column: str, text_column: str) -> Column:
    """A digest of id and text, never null."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("string").cast("binary"), 256), F.lit("-")) for c in (id_column, text_column)]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, DIGEST_BYTES)


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Stretches with their digests; those that equal an earlier one of their block are ``settled``.

    ``size`` is the length without the blank lines that follow, which ``end`` includes.
    """
    id_field = T.StructField("id", docs.schema[id_column].dataType)
    schema = T.StructType([T.StructField("key", T.BinaryType()), id_field, T.StructField("document", T.BinaryType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("size", T.LongType()), T.StructField("settled", T.BooleanType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_order = pc.sort_indices(batch, [("id", "ascending"), ("document", "ascending")], null_placement="at_start")
            document = batch.column("document").take(in_order)
            first_row = pa.array([True] * min(1, len(document)) + pc.not_equal(document[1:], document[:-1]).to_pylist(), pa.bool_())
            for block in row_blocks(batch.take(in_order.filter(first_row)), "text"):
                data, offsets = text_bytes(block.column("text"))
                row, start, end, after = stretches(data, offsets)
                view = memoryview(data.tobytes())
                parts = [view[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                keys = [sha256(part).digest()[:DIGEST_BYTES] for part in parts]
                first: dict[bytes, int] = {}
                earlier = [first.setdefault(key, k) for k, key in enumerate(keys)]
                settled = [e != k and parts[e] == parts[k] for k, e in enumerate(earlier)]
                for k in np.flatnonzero(settled).tolist():
                    keys[k] = keys[k][:8] + k.to_bytes(8)  # any key will do that spreads the rows
                at = offsets[row]
                yield pa.record_batch([pa.array(keys, pa.binary()), *block.select(["id", "document"]).take(pa.array(row)).columns, pa.array(start - at), pa.array(after - at), pa.array(end - start), pa.array(settled, pa.bool_())], names=schema.names)

    return docs.select(F.col(id_column).alias("id"), _document(id_column, text_column).alias("document"), F.col(text_column).alias("text")).mapInArrow(releasing(tasks), schema)


def _equal_to_first(docs: DataFrame, found: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``document`` and ``repeats`` of the stretches whose bytes equal those of the ``first`` with their digest."""
    pairs = found.groupBy("document", F.col("first.document").alias("source")).agg(
        F.min("start").alias("low"), F.max(F.col("start") + F.col("size")).alias("high"),
        F.min("first.start").alias("source_low"), F.max(F.col("first.start") + F.col("size")).alias("source_high"),
        F.collect_list(F.struct("start", "end", "size", F.col("first.start").alias("source_start"))).alias("stretches"),
    )
    pairs = materialize(pairs, "repeats")
    texts = docs.select(_document(id_column, text_column).alias("document"), F.col(text_column).cast("binary").alias("bytes"))

    def with_part(rows: DataFrame, document: str, low: str, high: str, name: str) -> DataFrame:
        """The rows with the bytes from ``low`` to ``high`` of a document."""
        wanted = probably_among(texts, pairs.select(F.col(document).alias("document")), "document").dropDuplicates(["document"])
        part = F.substring("bytes", F.col(low).cast("int") + 1, (F.col(high) - F.col(low)).cast("int"))
        return rows.join(wanted.withColumnRenamed("document", document), document).withColumn(name, part).drop("bytes")

    both = with_part(with_part(pairs, "source", "source_low", "source_high", "source_part"), "document", "low", "high", "part")
    cut = lambda part, start, low, size: F.substring(part, (start - F.col(low)).cast("int") + 1, size.cast("int"))
    equal = F.filter("stretches", lambda s: cut("part", s["start"], "low", s["size"]) == cut("source_part", s["source_start"], "source_low", s["size"]))
    return both.select("document", F.transform(equal, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("repeats"))


def _find_repeats(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per ``document`` with repeated stretches: ``repeats``, the byte ranges to remove, which may overlap."""
    in_order = Window.partitionBy("key", "settled").orderBy("id", "document", "start")
    # Rows of one document share their rank, so that none counts as a repeat of the other.
    ranked = _digests(docs, id_column, text_column).withColumn("place", F.rank().over(in_order)).withColumn("first", F.first(F.struct("document", "start")).over(in_order))
    found = materialize(ranked.where("settled or place > 1").drop("key", "id", "place"), "repeated-stretches")
    settled = found.where("settled").groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    compared = _equal_to_first(docs, found.where("not settled"), id_column, text_column)
    return settled.unionByName(compared).groupBy("document").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", output: str = "removed_bytes") -> DataFrame:
    """The documents with repeated stretches cut out of the text, and the bytes removed of each.

    Every document keeps one row, if with an empty text.  A column that has the
    output's name is replaced.
    """
    columns = [c for c in docs.columns if c != output]
    repeats, document = free_name(columns, "repeats"), free_name(columns, "document")
    found = _find_repeats(docs, id_column, text_column).withColumnsRenamed({"repeats": repeats, "document": document})
    joined = docs.select(*columns, _document(id_column, text_column).alias(document)).join(found, document, "left").dropDuplicates([document])
    schema = T.StructType([*docs.select(*columns).schema.fields, T.StructField(output, T.LongType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, text_column):
                text, marks = block.column(text_column), block.column(repeats)
                data, offsets = text_bytes(text)
                gone = np.zeros(len(data) + 1, np.int32)
                at = np.repeat(offsets[:-1], marks.value_lengths().fill_null(0).to_numpy())
                ranges = marks.flatten()
                np.add.at(gone, ranges.field("start").to_numpy() + at, 1)
                np.add.at(gone, ranges.field("end").to_numpy() + at, -1)
                keep = np.cumsum(gone[:-1]) == 0
                ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
                kept = pa.Array.from_buffers(pa.large_string(), len(text), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep].tobytes())])
                kept = pc.if_else(text.is_valid(), kept, pa.scalar(None, pa.large_string())).cast(text.type)
                yield pa.record_batch([*(kept if c == text_column else block.column(c) for c in columns), pa.array(np.diff(offsets) - np.diff(ends))], names=schema.names)

    return joined.select(*columns, repeats).mapInArrow(releasing(tasks), schema)
