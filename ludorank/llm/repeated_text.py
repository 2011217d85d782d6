"""Removal of byte strings that repeat across documents, by sorted suffixes.

A byte is removed if a string of ``length`` bytes around it also starts in a
document with a smaller id.  Sorting every suffix of a corpus would multiply its
size, so only suffixes at *anchors* are sorted: in each string, the place whose
next eight bytes hash lowest.  Equal strings have their anchor at the same place,
so every repeat shows between suffixes at anchors.

1. Each anchor suffix goes to the bucket of its leading bytes; splitters sampled
   from the corpus divide these ranges evenly.  Buckets find suffix beginnings
   that occur in several documents.
2. For these alone, a hash of the whole stretch of strings around the anchor
   follows.  A stretch that a smaller document has too is settled.
3. What remains are the first copies of stretches that begin alike but differ,
   mostly at the ends of repeated passages.  Their bytes follow; each bucket sorts
   its suffixes by several bytes at a time, and runs of neighbours with long enough
   common prefixes, and equal bytes in front of the anchor, are repeats.

A leading value that is as frequent as several buckets is spread over them by the
bytes that follow, so equal suffixes still meet.  Documents that equal an earlier
one as a whole are settled by their digest and skip steps 2 and 3.

Null and empty texts and texts shorter than ``length`` lose nothing.  Matches
never cross documents.  Ids are unique integers; documents without one keep their
text and are compared with no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludorank.llm.buffers import mix, row_blocks, text_bytes

LENGTH = 50
#: An anchor stands among the first so many bytes of a string.
REACH = 18
#: Text bytes whose suffixes one bucket sorts.
BUCKET_BYTES = 16 << 20
_SAMPLE_ROWS = 2000
_FLUSH = 4_000_000
_PARTS = 16


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one big-endian number; the end is padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    value = padded[:-8].astype(np.uint64)
    for k in range(1, 8):
        value = (value << np.uint64(8)) | padded[k : len(padded) - 8 + k]
    return value


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's row and position, its nearest and farthest string start in front, and its next eight bytes."""
    leading = _eight_bytes(data)
    hashes = mix(leading)
    # Position of the leftmost minimum among REACH places: the place rides in the low bits.
    place = np.arange(len(data), dtype=np.uint64) & np.uint64(0xFFFFFFFF)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | place
    span = 1
    while 2 * span <= REACH:
        lowest[:-span] = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = REACH - span
    if rest and len(lowest) > rest:
        lowest = np.minimum(lowest[:-rest], lowest[rest:])
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    anchor = (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])[: len(anchor)])
    last = np.concatenate([first[1:], [len(anchor)]])[: len(first)] - 1
    at = anchor[first]
    return row[first], at, at - start[last], at - start[first], leading[at]


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each given position on as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[at].view(">u8")[:, 0].astype(np.uint64)


def _beginnings(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """32-bit hashes of the ``size`` bytes that every string around the anchor holds."""
    total = np.zeros(len(at), np.uint64)
    for k in [*range(0, size - 8, 8), size - 8]:
        total = mix(total + _words_at(data, at + k))
    return total >> np.uint64(32)


def _stretches(data: np.ndarray, at: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all bytes of the strings around each anchor, and of where these start."""
    total = (nearest * 32 + farthest).astype(np.uint64)
    start, end = at - farthest, at - nearest + length
    for place in [*(start + k for k in range(0, length - 7, 8)), end - 24, end - 16, end - 8]:
        total = mix(total + _words_at(data, place))
    return total


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; the first row does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return differs


def _by_bucket(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Gather columns, the first of which is the bucket, into one row per bucket with a list of each other column."""
    kept: list[tuple[np.ndarray, ...]] = []

    def packed() -> pa.RecordBatch:
        bucket, *columns = map(np.concatenate, zip(*kept, strict=True))
        kept.clear()
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(_changes(bucket[order]))
        ends = pa.array(np.append(starts, len(bucket)), pa.int32())
        return pa.record_batch([pa.array(bucket[order][starts]), *(pa.ListArray.from_arrays(ends, pa.array(c[order])) for c in columns)], names=["bucket", *names])

    for part in parts:
        kept.append(part)
        if sum(len(k[0]) for k in kept) > _FLUSH:
            yield packed()
    if kept:
        yield packed()


def _listed(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in names]


def _bucket(leading: np.ndarray, hashes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    low, high = np.searchsorted(splitters, leading, "left"), np.searchsorted(splitters, leading, "right")
    return (low + (hashes % (high - low + 1).astype(np.uint64)).astype(np.int64)).astype(np.int32)


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Order of rows of big-endian words: by the first, then only ties by the next, and so on."""
    order = np.argsort(words[:, 0], kind="stable")
    group = np.concatenate([[0], np.cumsum(words[order[1:], 0] != words[order[:-1], 0])])[: len(order)]
    for k in range(1, words.shape[1]):
        tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        if not len(tied):
            break
        inner = np.lexsort([words[order[tied], k], group[tied]])
        order[tied] = order[tied[inner]]
        differs = (group[1:] != group[:-1]) | (words[order[1:], k] != words[order[:-1], k])
        group = np.concatenate([[0], np.cumsum(differs)])
    return order


def _common(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the row before it."""
    equal = rows[1:] == rows[:-1]
    return np.concatenate([[0], np.where(equal.all(axis=1), rows.shape[1], equal.argmin(axis=1))])


def earlier_strings(ids: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, context: np.ndarray, length: int) -> np.ndarray:
    """Bit ``r`` is set if the string that starts ``r`` bytes before the anchor is in a smaller document.

    ``context`` has ``REACH - 1`` bytes before each anchor and ``length`` from it on.
    """
    def ranked(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.zeros((len(part), -(-part.shape[1] // 8) * 8), np.uint8)
        padded[:, : part.shape[1]] = part
        order = sort_suffixes(padded.view(">u8").astype(np.uint64))
        return order, _common(part[order])

    after, after_common = ranked(np.ascontiguousarray(context[:, REACH - 1 :]))
    before, before_common = ranked(np.ascontiguousarray(context[:, REACH - 2 :: -1]))
    found = np.zeros(len(ids), np.int32)
    right, left = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for r in range(REACH):
        right[after] = np.cumsum(after_common < length - r)
        left[before] = np.cumsum(before_common < r)
        use = np.flatnonzero((nearest <= r) & (r <= farthest))
        if not len(use):
            continue
        _, same = np.unique((right[use] << 32) | left[use], return_inverse=True)
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, ids[use])
        found[use] |= np.where(ids[use] > least[same], np.int32(1 << r), np.int32(0))
    return found


def _splitters(docs: DataFrame, length: int, buckets: int) -> np.ndarray:
    """Leading bytes that divide the anchors of a bounded sample of texts into equal ranges."""
    texts = docs.where(F.octet_length("text") >= length).orderBy(F.xxhash64("id")).select(F.substring("text", 1, 2000).alias("text")).limit(_SAMPLE_ROWS).toArrow()
    if buckets < 2 or not len(texts):
        return np.zeros(0, np.uint64)
    leading = np.sort(anchors(*text_bytes(texts["text"]), length)[4])
    return leading[np.arange(1, buckets) * len(leading) // buckets] if len(leading) else leading


def _shared_beginnings(docs: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """``id`` and ``beginning`` of the anchor suffixes whose beginning several documents have."""
    size = length - REACH + 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                row, at, _, _, leading = anchors(data, offsets, length)
                key = _beginnings(data, at, size)
                order = np.lexsort([key, row])
                once = order[_changes(key[order], row[order])]
                yield _bucket(leading[once], key[once], splitters), block.column("id").to_numpy()[row[once]], key[once].astype(np.uint32).view(np.int32)

    def shared(table: pa.Table) -> pa.Table:
        ids, key = _listed(table, "ids", "keys")
        order = np.argsort(key, kind="stable")
        new = np.append(_changes(key[order]), True)
        several = order[~(new[1:] & new[:-1])]
        return pa.table({"id": ids[several], "beginning": key[several]})

    sent = docs.mapInArrow(lambda batches: _by_bucket(parts(batches), ["ids", "keys"]), "bucket int, ids array<long>, keys array<int>")
    return sent.groupBy("bucket").applyInArrow(shared, "id long, beginning int")


def _settled(docs: DataFrame, beginnings: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """``covered`` has the bytes (see ``_cover``) around an anchor that a smaller document repeats as a whole.

    ``open`` has anchors whose bytes have to be compared: position * 1024 + nearest * 32 + farthest.
    """
    size = length - REACH + 1
    wanted = beginnings.groupBy("id").agg(F.collect_set("beginning").alias("beginnings"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                row, at, nearest, farthest, leading = anchors(data, offsets, length)
                key = _beginnings(data, at, size)
                listed = block.column("beginnings")
                asked = listed.flatten().to_numpy().view(np.uint32).astype(np.uint64) << np.uint64(20)
                asked ^= np.repeat(np.arange(block.num_rows), listed.value_lengths().to_numpy()).astype(np.uint64)
                use = np.flatnonzero(np.isin((key << np.uint64(20)) ^ row.astype(np.uint64), asked))
                row, at, nearest, farthest, key = row[use], at[use], nearest[use], farthest[use], key[use]
                yield (
                    _bucket(leading[use], key, splitters), block.column("id").to_numpy()[row], (at - offsets[row]).astype(np.int32),
                    (nearest * 32 + farthest).astype(np.int16), key.astype(np.uint32).view(np.int32), _stretches(data, at, nearest, farthest, length).view(np.int64),
                )

    def settle(table: pa.Table) -> pa.Table:
        columns = _listed(table, *names)
        order = np.lexsort([columns[0], columns[4], columns[3]])
        ids, at, reach, key, stretch = (c[order] for c in columns)
        group, same = _changes(key), _changes(key, stretch)
        later = ids > ids[same][np.cumsum(same) - 1]
        member = np.cumsum(group) - 1
        several = np.bincount(member, same)[member] > 1
        use = later | several
        ids, at, reach, later = ids[use], at[use].astype(np.int64), reach[use].astype(np.int64), later[use]
        return pa.table({"id": ids, "covered": pa.array(_cover(at, reach >> 5, reach & 31), mask=~later), "open": pa.array(at * 1024 + reach, mask=later)})

    names = ["ids", "at", "reach", "keys", "stretches"]
    around = docs.join(wanted, "id").select("id", "text", "beginnings").mapInArrow(
        lambda batches: _by_bucket(parts(batches), names), "bucket int, ids array<long>, at array<int>, reach array<short>, keys array<int>, stretches array<long>"
    )
    return around.groupBy("bucket").applyInArrow(settle, "id long, covered long, open long")


def _cover(at: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """The strings that start ``nearest`` to ``farthest`` bytes before an anchor: first start * 32 + distance to the last."""
    return (at - farthest) * 32 + farthest - nearest


def _compared(docs: DataFrame, settled: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """``id`` and ``covered`` of the open anchors, by sorting the bytes around them."""
    size, width = length - REACH + 1, REACH - 1 + length
    anchored = settled.where("open is not null").groupBy("id").agg(F.collect_list("open").alias("open"))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                places = block.column("open").flatten().to_numpy()
                row = np.repeat(np.arange(block.num_rows), block.column("open").value_lengths().to_numpy())
                at = (places >> 10) + offsets[row]
                padded = np.concatenate([np.zeros(REACH - 1, np.uint8), data, np.zeros(length, np.uint8)])
                context = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
                text = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(context.tobytes())]).cast(pa.binary())
                bucket = _bucket(_words_at(data, at), _beginnings(data, at, size), splitters)
                yield pa.record_batch([pa.array(bucket), block.column("id").take(pa.array(row)), pa.array(places), text], names=["bucket", "id", "open", "context"])

    def compare(table: pa.Table) -> pa.Table:
        data, _ = text_bytes(table["context"].combine_chunks())
        ids, places = table["id"].to_numpy(), table["open"].to_numpy()
        found = earlier_strings(ids, places >> 5 & 31, places & 31, data.reshape(-1, width), length)
        use = np.flatnonzero(found)
        found = found[use]
        # Between the nearest and the farthest repeated string no byte is left, as strings are longer than their distance.
        nearest, farthest = (np.frexp(bits)[1].astype(np.int64) - 1 for bits in (found & -found, found))
        return pa.table({"id": ids[use], "covered": _cover(places[use] >> 10, nearest, farthest)})

    around = docs.join(anchored, "id").select("id", "text", "open").mapInArrow(tasks, "bucket int, id long, open long, context binary")
    return around.groupBy("bucket").applyInArrow(compare, "id long, covered long")


def remove_repeated_text(docs: DataFrame, *, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    unnamed = docs.where("id is null").select(
        F.col("id").alias(id_column), F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )
    docs = docs.where("id is not null")  # as in the inner join, so that both joins read one shuffle of the texts
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    splitters = _splitters(docs, length, -(-total // BUCKET_BYTES))
    digests = docs.where(F.octet_length("text") >= length).select("id", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
    # A third of all documents may be copies of one, so each digest is looked up in several parts.
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    copies = digests.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)).cast("int")).join(first, ["digest", "part"]).where("id > first").select("id")
    beginnings = _shared_beginnings(docs, splitters, length).join(copies, "id", "left_anti")
    settled = _settled(docs, beginnings, splitters, length)
    covered = settled.where("covered is not null").select("id", "covered").unionByName(_compared(docs, settled, splitters, length))
    # A copy of a whole document is marked by -1.
    marks = covered.unionByName(copies.select("id", F.lit(-1).cast("long").alias("covered"))).groupBy("id").agg(F.collect_list("covered").alias("marks"))
    schema = T.StructType([T.StructField(id_column, T.LongType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                listed = block.column("marks")
                row = np.repeat(np.arange(block.num_rows), listed.value_lengths().fill_null(0).to_numpy())
                marked = listed.flatten().to_numpy()
                whole, row, marked = row[marked < 0], row[marked >= 0], marked[marked >= 0]
                start = (marked >> 5) + offsets[row]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, np.concatenate([start, offsets[whole]]), 1)
                np.add.at(change, np.concatenate([start + (marked & 31) + length, offsets[whole + 1]]), -1)
                gone = np.cumsum(change[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                opens[first] = gone[first]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
                ends = offsets - removed
                kept = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())
                yield pa.record_batch([block.column("id"), *(pa.array(np.diff(x)) for x in (offsets, removed, spans)), kept], names=schema.names)

    return docs.join(marks, "id", "left").select("id", "text", "marks").mapInArrow(tasks, schema).unionByName(unnamed)
