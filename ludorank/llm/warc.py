"""WARC archives as a Spark data source.

Reading plans whole files into partitions, applies pushed filters on the record
type and other header fields right after a record's headers, and passes over the
payloads of records that are not wanted without decoding them.

Writing makes one ``.warc.gz`` file per task with a gzip member per record.  A
task's file has a name of its own and counts only once the commit lists it, so
files of lost attempts are never read.

Any folder that ``pyarrow.fs`` opens will do: local, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_length long, payload binary"
_HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_COMMITTED = "_committed-"
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def _read_headers(stream: io.BufferedIOBase, end: int | None = None) -> dict[str, str]:
    """Header fields up to the blank line or the place ``end``, with names in lower case."""
    fields = {}
    while (line := stream.readline(-1 if end is None else max(0, end - stream.tell())).strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedIOBase, wanted: list, payloads: bool = True) -> Iterator[tuple]:
    """Records whose header fields pass all ``wanted`` checks, in the columns of ``SCHEMA``.

    The payload of an HTTP response is its body; a revisit has no payload here but
    the length that its HTTP headers state.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _read_headers(stream)
        left = int(headers.get("content-length", 0))
        row = {c: headers.get(h, "").strip("<>") or None for c, h in _HEADERS.items()}
        if all(check(row) for check in wanted):
            length = left
            if headers.get("content-type", "").startswith("application/http"):
                before = stream.tell()
                stream.readline(left)
                stated = _read_headers(stream, before + left).get("content-length")
                length = left = left - (stream.tell() - before)
                if row["record_type"] == "revisit" and stated is not None:
                    length = int(stated)
            payload = None
            if payloads and row["record_type"] != "revisit":
                payload, left = stream.read(left), 0
            yield (*row.values(), length, payload)
        if left:
            stream.seek(left, io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in _HEADERS:
                self.filters.append((type(f).__name__, f.attribute[0], f.value))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        lists = [f for f in found if f.base_name.startswith(_COMMITTED)]
        listed = set()
        for f in lists:
            with store.open_input_stream(f.path) as stream:
                listed.update(json.loads(stream.read()))
        files = sorted((f for f in found if f.base_name.endswith((".warc", ".warc.gz")) and (not lists or f.base_name in listed)), key=lambda f: f.path)
        parts, size = [Files([])], 0
        for f in files:
            if parts[-1].paths and size + f.size > _PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(f.path)
            size += f.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        checks = {
            "EqualTo": lambda column, value: lambda row: row[column] == value,
            "In": lambda column, value: lambda row: row[column] in value,
            "StringStartsWith": lambda column, value: lambda row: (row[column] or "").startswith(value),
        }
        wanted = [checks[kind](column, value) for kind, column, value in self.filters]
        store, _ = fs.FileSystem.from_uri(self.path)
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        types = [*[pa.string()] * len(_HEADERS), pa.int64(), pa.binary()]
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 16)
                for row in read_records(stream, wanted, self.payloads):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > _BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def format_record(record_id: str, target_uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if target_uri:
        lines.append("WARC-Target-URI: " + " ".join(target_uri.split()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        name, stream = None, None
        for batch in iterator:
            if stream is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                stream = store.open_output_stream(f"{root}/{name}", compression=None)
            columns = [batch.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "payload", "refers_to")]
            for record_id, uri, date, payload, refers_to in zip(*columns, strict=True):
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                stream.write(packer.compress(format_record(record_id, uri, date, payload or b"", refers_to)) + packer.flush())
        if stream is not None:
            stream.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_COMMITTED}{uuid.uuid4().hex}") as stream:
            stream.write(json.dumps([m.name for m in messages if m and m.name]).encode())


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; with ``option("payloads", "false")`` no payload is decoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def payload_digests(column: str) -> F.Column:
    """The digest that a record states for its payload, computed from the payload."""
    bits = [F.conv(F.sha1(column).substr(k, 5), 16, 10).cast("int") for k in range(1, 41, 5)]
    letters = [F.lit(_BASE32).substr(F.shiftright(part, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for part in bits for shift in (15, 10, 5, 0)]
    return F.concat(F.lit("sha1:"), *letters)


def record_ids(column: str) -> F.Column:
    """A record URI that holds a whole number (a version 8 UUID)."""
    digits = F.lower(F.lpad(F.hex(F.col(column).cast("long")), 16, "0"))
    return F.concat(F.lit("urn:uuid:"), digits.substr(1, 8), F.lit("-"), digits.substr(9, 4), F.lit("-8000-8000-00000000"), digits.substr(13, 4))


def record_numbers(column: str) -> F.Column:
    """The whole number in a URI of ``record_ids``; null for null."""
    uri = F.col(column)
    return F.conv(F.concat(uri.substr(10, 8), uri.substr(19, 4), uri.substr(42, 4)), 16, -10).cast("long")


def write_pages(pages: DataFrame, folder: str, date: str, *, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Archive pages; of equal payloads of at least ``least_bytes`` only that with the smallest id is stored.

    The others become revisit records that refer to it.  Null pages have empty
    payloads.  Page ids are unique whole numbers, never null.
    """
    payload = F.encode(F.coalesce(html_column, F.lit("")), "UTF-8")
    digests = pages.select(F.col(id_column).alias("id"), F.sha1(payload).alias("digest"), F.length(payload).alias("size")).where(F.col("size") >= least_bytes)
    first = digests.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
    repeats = digests.join(first, ["digest", "size"]).where("id > first").select("id", "first")
    records = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload")).join(repeats, "id", "left")
    records.select(record_ids("id").alias("record_id"), "target_uri", F.lit(date).alias("date"), "payload", record_ids("first").alias("refers_to")).write.format("warc").mode("append").save(folder)
