"""Token ids in bit-packed binary files for training jobs.

A file holds the ids of consecutive documents, each in the fewest bits that the
vocabulary needs::

    magic "TOKBITS1" | packed blocks | block offsets | document ids | document ends | footer

A block has 4,096 ids and starts on a byte, so any range of ids is found from the
block offsets and unpacked with NumPy without reading what stands before it.
The footer (five little-endian 64-bit numbers) gives the bits per id and the
counts of ids, blocks and documents, and the position of the offsets.

Files are written by Spark tasks in ascending order of document id.  A task
writes under a name of its own and the returned table lists the files of the
tasks that succeeded; files of lost attempts are never read.
"""

from __future__ import annotations

import re
import unicodedata
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ludorank.workspace import materialize

MAGIC = b"TOKBITS1"
BLOCK_IDS = 4096
#: Stands for a missing document id in a file.
NO_ID = -(1 << 63)
_KNOWN_WORDS = 1 << 20
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Capital letters whose lower case depends on their neighbours or is not one letter.
_UNUSUAL = re.compile("[\u03a3\u0130]")
#: Byte-level vocabularies write bytes that are no printable Latin-1 characters as those from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)} | {0x0A: 0x0A}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest first, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(single, bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    single = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :bits] = single
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to one file; blocks leave memory as they fill."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting, self.n_waiting, self.total = [], 0, 0
        self.blocks, self.documents, self.ends = [], [], []
        stream.write(MAGIC)

    def add(self, document: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        self.documents.append(document)
        self.ends.append(self.total)
        if self.n_waiting >= 64 * BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for low in range(0, count, BLOCK_IDS):
            self.blocks.append(self.stream.tell())
            self.stream.write(pack(ids[low : min(count, low + BLOCK_IDS)], self.bits))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.n_waiting)
        at = self.stream.tell()
        for numbers in (self.blocks, self.documents, self.ends, [self.bits, self.total, len(self.blocks), len(self.documents), at]):
            self.stream.write(np.array(numbers, "<i8").tobytes())
        self.stream.close()


class TokenFile:
    """Random access to one file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        file.seek(file.size() - 40)
        self.bits, self.total, blocks, documents, at = np.frombuffer(file.read(40), "<i8").tolist()
        file.seek(at)
        self.blocks = np.frombuffer(file.read(8 * blocks), "<i8")
        self.documents = np.frombuffer(file.read(8 * documents), "<i8")
        self.ends = np.frombuffer(file.read(8 * documents), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``; only their blocks are read."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        count = min(self.total, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        self.file.seek(int(self.blocks[first]))
        ids = unpack(self.file.read(-(-count * self.bits // 8)), count, self.bits)
        return ids[start - first * BLOCK_IDS : end - first * BLOCK_IDS]


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For byte-level tokenizers that drop white space and case and start anew at
    punctuation after a letter, this gives the ids of the whole text at a fraction
    of the time: words of letters go straight to the tokenizer's model.  Other
    tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.by_word = False
        self.known: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}
        probe = "Ab,.  \u00c9\u00e8'll\n7b\t\u5b57! Stra\u00dfe"
        self.by_word = self._join([probe]) == [self._whole(probe)]
        self.known, self.parts = {"": b""}, {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > _KNOWN_WORDS:
            self.known, self.parts = {"": b""}, {"": b""}
        known, parts = self.known, self.parts
        plain, heads = [], []
        for word in words:
            head = word.rstrip(_PUNCTUATION)
            if head.isalpha() and (head.isascii() or not _UNUSUAL.search(head) and unicodedata.is_normalized("NFC", head)):
                plain.append(word)
                heads.append(head)
            else:
                known[word] = self._whole(word)
        # The model reads a character for each UTF-8 byte.
        lowered = "\n".join(heads).lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS).split("\n")
        for word, head, low in zip(plain, heads, lowered, strict=False):
            ids = parts.get(low)
            if ids is None:
                ids = parts[low] = array("I", [t.id for t in self.model.tokenize(low)]).tobytes()
            if len(head) < len(word):
                tail = word[len(head) :]
                if tail not in parts:
                    parts[tail] = self._whole(tail)
                ids += parts[tail]
            known[word] = ids

    def _join(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        missing = set().union(*words) - self.known.keys()
        if missing:
            self._learn(set().union(*words) if len(self.known) + len(missing) > _KNOWN_WORDS else missing)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self._join(texts) if self.by_word else [self._whole(t) for t in texts]


def _sections(docs: DataFrame, id_column: str, parts: int) -> np.ndarray:
    """Ids that part the documents into about equal, ordered sections."""
    shares = ",".join(str(k / parts) for k in range(1, parts)) or "0.5"
    found = docs.agg(F.expr(f"percentile_approx({id_column}, array({shares}), {20 * parts})")).first()[0]
    return np.unique(np.array(found or [], np.int64)) if parts > 1 else np.zeros(0, np.int64)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode the documents into files under ``folder`` and return the table of these files.

    ``tokenizer`` is the text of a ``tokenizers`` definition.  ``end_id`` follows
    every document.  Null texts are empty.  Ids are integers; documents without one come first.
    The table has one row per file, ``section`` numbering them in order.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = _sections(docs, id_column, parts)
    bits = max(1, int(max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id or 0)).bit_length())
    shared = spark.sparkContext.broadcast((tokenizer, cuts))
    ending = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(shared.value[0])
            for low in range(0, batch.num_rows, 500):
                block = batch.slice(low, 500)
                found = encoder.encode([t or "" for t in block.column(text_column).to_pylist()])
                packed = [pack(np.frombuffer(ids + ending, "<u4"), bits) for ids in found]
                ids = pc.fill_null(block.column(id_column).cast(pa.int64()), NO_ID)
                sections = np.searchsorted(shared.value[1], ids.to_numpy(), "left").astype(np.int32)
                counts = np.array([(len(x) + len(ending)) // 4 for x in found], np.int64)
                yield pa.record_batch([pa.array(sections), ids, pa.array(counts), pa.array(packed, pa.binary())], names=["section", "id", "n", "packed"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if writer is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"{batch.column('section')[0].as_py():06d}-{uuid.uuid4().hex}.tokens"
                writer, section = TokenFileWriter(store.open_output_stream(f"{root}/{name}"), bits), batch.column("section")[0].as_py()
            for document, n, packed in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), batch.column("packed"), strict=True):
                writer.add(document, unpack(packed.as_buffer(), n, bits))
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array([section], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([len(writer.documents)]), pa.array([writer.total])], names=["section", "path", "n_documents", "n_tokens"])

    encoded = docs.select(id_column, text_column).mapInArrow(encode, "section int, id long, n long, packed binary")
    in_order = encoded.repartitionById(len(cuts) + 1, "section").sortWithinPartitions("id")
    return materialize(in_order.mapInArrow(write, "section int, path string, n_documents long, n_tokens long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``id``, ``start`` (ids in front of it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("section", "path", F.coalesce(before, F.lit(0)).alias("before"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    file = TokenFile(stream)
                    starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                    for low in range(0, len(starts), 1000):
                        high = min(len(starts), low + 1000)
                        ids = file.ids(int(starts[low]), int(file.ends[high - 1]))
                        ends = np.concatenate([starts[low : low + 1], file.ends[low:high]]) - starts[low]
                        column = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.record_batch([pa.array(file.documents[low:high], mask=file.documents[low:high] == NO_ID), pa.array(starts[low:high] + before), column.cast(pa.binary())], names=schema.names)

    sections = 1 + (files.agg(F.max("section")).first()[0] or 0)
    return placed.repartitionById(sections, "section").mapInArrow(tasks, schema)
