"""Fill-in-the-middle arrangement of documents, and its reversal.

A model learns to fill gaps from documents whose middle was moved to the end.  Texts are
handled as piece tables: a document is a list of descriptors ``(buffer, start, end)`` over two
buffers that never change, its text and the sentinels.  Cutting splits a descriptor,
arranging permutes descriptors, the inverse permutation restores the document, and hashes read
the bytes that the descriptors name without joining them.

The text is cut between units: a word with the white space before it, or white space at the end
of the text.  Cuts and form depend on the seed and the document's id alone, so they repeat on
any layout.  Forms are

* ``plain``: the text as it is;
* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.

Empty and null texts, and texts that contain a sentinel, stay plain; null becomes an empty text.
A null id counts as an empty one.  Every row of ``docs`` gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludorank.llm.buffers import WHITE_SPACE, free_name, row_blocks, text_bytes, word_spans

#: Documents that are rearranged, and those of them that get the suffix first, in percent.
REARRANGED = 50
SUFFIX_FIRST = 80

Piece = tuple[int, int, int]
TEXT, SENTINELS = 0, 1
_MARKS = b"<P><S><M>"
_PIECES_OF_MARKS = [(SENTINELS, 0, 3), (SENTINELS, 3, 6), (SENTINELS, 6, 9)]
#: Places of [prefix, middle, suffix, <P>, <S>, <M>] in each form.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


def cut(pieces: list[Piece], *places: int) -> list[Piece]:
    """Split the pieces at the given distances from the start of the document, which ascend."""
    parts, before = [], 0
    waiting = list(places)
    for buffer, start, end in pieces:
        size = end - start
        while waiting and waiting[0] <= before + size:
            at = start + waiting.pop(0) - before
            parts.append((buffer, start, at))
            before, start = before + at - start, at
            size = end - start
        parts.append((buffer, start, end))
        before += size
    return parts


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of the form, with sentinels before them."""
    every = pieces + _PIECES_OF_MARKS
    return [every[k] for k in ARRANGEMENTS[form]]


def disarrange(pieces: list[Piece], form: str) -> list[Piece]:
    """Undo ``arrange``: the pieces of the document, without sentinels."""
    every = [pieces[0]] * len(pieces)
    for piece, k in zip(pieces, ARRANGEMENTS[form], strict=True):
        every[k] = piece
    return every[: -len(_PIECES_OF_MARKS)]


def _at_sentinels(text: bytes, form: str) -> list[Piece]:
    """An arranged text cut into its six pieces."""
    places = []
    for k in ARRANGEMENTS[form]:
        if k > 2:
            mark = _MARKS[3 * (k - 3) : 3 * (k - 2)]
            at = text.index(mark, places[-1] if places else 0)
            places += [at, at + len(mark)]
    return cut([(TEXT, 0, len(text))], *places[1:])


def _bytes(pieces: list[Piece], text: memoryview) -> tuple[bytes, str]:
    """The document that the pieces describe, and its SHA-256."""
    buffers = (text, memoryview(_MARKS))
    views = [buffers[b][start:end] for b, start, end in pieces]
    digest = sha256()
    for view in views:
        digest.update(view)
    return b"".join(views), digest.hexdigest()


def _draws(seed: int, name: object) -> list[int]:
    digest = sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every unit ends, and each row's range of units."""
    _, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
    filled = offsets[1:] > offsets[:-1]
    open_end = np.zeros(len(filled), bool)
    open_end[filled] = WHITE_SPACE[data[offsets[1:][filled] - 1]]
    ranges = bounds + np.concatenate([[0], np.cumsum(open_end)])
    return np.insert(ends, bounds[1:][open_end], offsets[1:][open_end]), ranges


def rearrange(docs: DataFrame, *, seed: int, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``
    and ``output_sha256``.  The two lengths count characters and are null in plain form."""
    long = T.LongType()
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n_units", long), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", long), T.StructField("middle_chars", long), T.StructField("output", T.StringType()), T.StructField("output_sha256", T.StringType()),
    ])

    def one(name: object, text: memoryview, ends: np.ndarray) -> tuple:
        n = len(ends)
        first, second, chance, order = _draws(seed, name)
        whole = [(TEXT, 0, len(text))]
        held = bytes(text)
        if chance % 100 >= rearranged or not held or any(_MARKS[k : k + 3] in held for k in (0, 3, 6)):
            return n, "plain", None, None, *_bytes(whole, text)
        form = "spm" if order % 100 < suffix_first else "psm"
        places = [int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1)))]
        parts = cut(whole, *places)
        characters = [len(str(text[start:end], "utf-8")) for _, start, end in parts[:2]]
        return n, form, *characters, *_bytes(arrange(parts, form), text)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, text_column):
                data, offsets = text_bytes(block.column(text_column))
                ends, ranges = _unit_ends(data, offsets)
                view = memoryview(np.ascontiguousarray(data))
                names = block.column(id_column).to_pylist()
                rows = [one(name, view[offsets[r] : offsets[r + 1]], ends[ranges[r] : ranges[r + 1]] - offsets[r]) for r, name in enumerate(names)]
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                columns[4] = columns[4].cast(pa.string())
                yield pa.record_batch([block.column(id_column), *columns], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(tasks, schema)


def restore(arranged: DataFrame, *, text_column: str = "output", form_column: str = "form", output: str = "restored") -> DataFrame:
    """The rows with the original text as ``output``, rebuilt from the arranged text and its form, and
    its hash as ``<output>_sha256``.  The arranged text leaves.  A null text stays null."""
    columns = [c for c in arranged.columns if c != text_column]
    output = free_name(columns, output)
    schema = T.StructType([*arranged.select(*columns).schema.fields, T.StructField(output, T.StringType()), T.StructField(f"{output}_sha256", T.StringType())])

    def one(text: bytes | None, form: str) -> tuple[bytes | None, str | None]:
        if text is None:
            return None, None
        pieces = disarrange(_at_sentinels(text, form), form) if form in ARRANGEMENTS else [(TEXT, 0, len(text))]
        return _bytes(pieces, memoryview(text))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, text_column):
                texts = block.column(text_column).cast(pa.binary()).to_pylist()
                rows = [one(text, form) for text, form in zip(texts, block.column(form_column).to_pylist(), strict=True)]
                restored, digests = zip(*rows, strict=True)
                yield pa.record_batch([*(block.column(c) for c in columns), pa.array(restored, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())], names=schema.names)

    return arranged.mapInArrow(tasks, schema)
