"""Byte-level BPE encoding and decoding with a local rank file.

Ranks are read once on the driver (a vocabulary has a fixed size) and sent to
the tasks.  A long text is cut before encoding, only where the split pattern can
never match across, so the ids equal those of the uncut text while the encoder's
working memory stays bounded.

Null and empty texts give an empty id list; an empty id list decodes to empty
bytes and a null list to null.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludorank.llm.buffers import releasing, row_blocks

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_TEXT = 1 << 16
#: Between these neighbours every match of the pattern ends: white space after anything else,
#: punctuation or a digit after a letter, a letter after a digit.
_SAFE_CUT = regex.compile(
    r"(?<=\S)(?=[ \n\t])|(?<=\p{L})(?=[!-&(-@\[-`{-~、。，！？；：])|(?<=[0-9])(?=[A-Za-z])"
)

#: The split pattern cannot match such long white space.  Its match is known: all of the run at the
#: end of a text, else all but the last character, which may belong to the word after it.
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_TEXT},}}")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, from any path that Spark reads."""
    if "://" in path:
        lines = [r[0].encode() for r in spark.read.text(path).toLocalIterator()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def cut_safely(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """Pieces of about ``limit`` characters whose separate encodings join to that of the text.

    A stretch without a safe place to cut stays whole.
    """
    start = 0
    while len(text) - start > limit:
        cut = _SAFE_CUT.search(text, start + limit)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encode_text(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    pieces = [np.array(encoder.encode_ordinary(piece), dtype=np.int32) for piece in cut_safely(text)]
    return pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def _encode_spacious(encoder: tiktoken.Encoding, undivided: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text with long white space, which ``undivided`` encodes as one match."""
    pieces, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        pieces += [_encode_text(encoder, text[start : run.start()]), np.array(undivided.encode_ordinary(text[run.start() : end]), np.int32)]
        start = end
    return np.concatenate([*pieces, _encode_text(encoder, text[start:])])


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids`` for its whole text.

    Special-token strings in a text are ordinary text.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = undivided = None

        def ids_of(text: str | None) -> np.ndarray:
            nonlocal undivided
            if len(text or "") < LONG_TEXT or not _LONG_SPACE.search(text):
                return _encode_text(encoder, text or "")
            undivided = undivided or _encoding(shared.value, "(?s:.+)")
            return _encode_spacious(encoder, undivided, text)

        for batch in batches:
            encoder = encoder or _encoding(shared.value, pattern)
            for block in row_blocks(batch, text_column):
                ids = [ids_of(text) for text in block.column(text_column).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch([block.column(id_column), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=[id_column, "token_ids"])

    return docs.select(id_column, text_column).mapInArrow(releasing(tasks), schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], *, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Replace the id lists by the bytes they stand for; other columns stay.

    The bytes are raw: an id list cut inside a character gives its partial bytes.
    An id that the rank file lacks fails the job.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in tokens.columns if c not in (ids_column, output)]
    schema = T.StructType([*(tokens.schema[c] for c in kept), T.StructField(output, T.BinaryType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = None
        for batch in batches:
            pieces = pieces or {rank: token for token, rank in shared.value.items()}
            for start in range(0, batch.num_rows, 1000):
                block = batch.slice(start, 1000)
                texts = [None if ids is None else b"".join(map(pieces.__getitem__, ids)) for ids in (x.values.to_pylist() if x.is_valid else None for x in block.column(ids_column))]
                yield pa.record_batch([*(block.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, output])

    return tokens.select(*kept, ids_column).mapInArrow(releasing(tasks), schema)
