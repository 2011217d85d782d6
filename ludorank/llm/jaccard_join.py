"""Size-aware join of documents whose word n-gram sets are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage.  In any common order of all shingles, linked sets share shingles
among their first few, so only these few are compared across the corpus, in
an order that puts the corpus' most frequent shingles last:

* *Small sets* are matched by enumerating the two-element subsets of these few.
* *Large sets* have too many subsets; they are matched by scanning the inverted
  list of each single shingle.  Small sets that can link to a large one are in
  these lists, too.  A set that shares too few of its first shingles with any
  set of a fitting size leaves the lists.
* The size that parts small from large is the one with the least estimated cost.

Sets that meet in a list form candidate groups.  In a large corpus, long texts that share
no more than a few phrases chain up into one group that grows with the corpus.  Groups too large for one
task are therefore divided first, by a second kind of list: each set is dealt into more cells than two linked
sets can differ in, so linked sets have whole cells in common, and other sets hardly ever do.

Each group's texts are read again and all its sets are compared exactly, a block of sets at a time; a
group that is still too large is cut into parts, and every two parts meet in a task.  Equal sets count as one
throughout, and each task returns at most one link per set, so copies are never
expanded into pairs.

Null and empty texts, and texts without words, have an empty set and link with
nothing.  Document ids are unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludorank.llm.buffers import LOWER, WHITE_SPACE, gram_hashes, mix, release_memory, releasing, row_blocks, span_hashes, text_bytes, word_spans
from ludorank.llm.components import connected_components, smallest_linked
from ludorank.llm.id_filter import probably_among
from ludorank.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Shingles are counted in this many cells; only their order depends on the counts, never a result.
_CELL_BITS = 22
_CELLS_PER_TASK = 1 << 15
_CELLS = 1 << 18
#: Shingles of a group's part; two parts meet in a task.
PART_SHINGLES = 1 << 19
#: Pairs of sets whose common shingles are counted at once, and text parsed at once.
_CELLS_AT_ONCE = 1 << 20
_PARSED_BYTES = 1 << 20
_LARGEST_BOUNDARY = 200
#: A large set is looked up by one more shingle for each so many of its own than a link needs.
_MORE = 20
_ROUNDS = 2
_OTHER_HASH = 0xC2B2AE3D27D4EB4F
_BESIDE = (("before", F.lag), ("after", F.lead))


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
    grams, ranges = gram_hashes(span_hashes(data, starts, ends), bounds, size)
    for low, high in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        row = np.sort(grams[low:high])
        yield row[np.concatenate([[True], row[1:] != row[:-1]])] if len(row) else row


def _least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with every set it links to."""
    return -(-percent * n // 100)


@dataclass(frozen=True)
class Order:
    """How the corpus' shingles are ordered, and the largest size of a small set."""

    classes: np.ndarray  # frequency class of each cell
    boundary: int


def _count_cells(docs: DataFrame, size: int, text_column: str) -> DataFrame:
    """Per task the fullest cells (kind 0), set sizes (1), and shingles and distinct shingles (2)."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        sizes = np.zeros(_LARGEST_BOUNDARY + 2, np.int64)
        total = distinct = 0
        for batch in batches:
            for block in row_blocks(batch, text_column):
                sets = list(_shingle_sets(block.column(text_column), size))
                grams = np.sort(np.concatenate(sets))
                np.add.at(cells, grams >> np.uint64(64 - _CELL_BITS), 1)
                np.add.at(sizes, np.minimum([len(s) for s in sets], _LARGEST_BOUNDARY + 1), 1)
                total += len(grams)
                distinct += 1 + np.count_nonzero(grams[1:] != grams[:-1]) if len(grams) else 0
        full = np.flatnonzero(cells > 4 * total / len(cells) + 4)
        if len(full) > _CELLS_PER_TASK:
            full = full[np.argpartition(-cells[full], _CELLS_PER_TASK)[:_CELLS_PER_TASK]]
        used = np.flatnonzero(sizes)
        yield pa.record_batch([
            pa.array(np.repeat([0, 1, 2], [len(full), len(used), 2]).astype(np.int32)),
            pa.array(np.concatenate([full, used, [0, 1]])),
            pa.array(np.concatenate([cells[full], sizes[used], [total, distinct]]).astype(np.int64)),
        ], names=["kind", "cell", "times"])

    return docs.select(text_column).mapInArrow(releasing(tasks), "kind int, cell long, times long")


def choose_order(docs: DataFrame, size: int, percent: int, text_column: str) -> Order:
    """Order shingles by frequency and choose the boundary between small and large sets by cost."""
    counts = materialize(_count_cells(docs, size, text_column).groupBy("kind", "cell").agg(F.sum("times").alias("times")), "shingles")
    rest = {(r["kind"], r["cell"]): r["times"] for r in counts.where("kind > 0").collect()}
    total, distinct = rest.get((2, 0), 0), rest.get((2, 1), 0)
    classes = np.zeros(1 << _CELL_BITS, np.uint8)
    usual = max(8, 4 * total >> _CELL_BITS)
    for r in counts.where("kind = 0").orderBy(F.desc("times"), "cell").limit(_CELLS).collect():
        classes[r["cell"]] = min(63, int(r["times"] // usual).bit_length())
    scanned = 1 + total / max(1, distinct)
    few = lambda n: n - _least_overlap(n, percent)
    sets = np.array([rest.get((1, n), 0) for n in range(_LARGEST_BOUNDARY + 1)])
    subsets = np.array([(few(n) + 2) * (few(n) + 1) / 2 for n in range(len(sets))]) * sets
    lists = np.array([(few(n) + 1) * scanned for n in range(len(sets))]) * sets
    cost = [subsets[: x + 1].sum() + lists[_least_overlap(x + 1, percent) :].sum() for x in range(len(sets))]
    return Order(classes, int(np.argmin(cost)))


def _keys(grams: np.ndarray, order: Order, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is looked up by: single first shingles if it can link to a large set, and
    pairs of first shingles if it is small."""
    n = len(grams)
    least = _least_overlap(n, percent)
    singles = pairs = np.zeros(0, np.uint64)
    if n == 0 or (least == n and _least_overlap(n + 1, percent) > n):  # only an equal set links
        return singles, pairs
    ranked = np.sort((order.classes[grams >> np.uint64(64 - _CELL_BITS)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8)))
    if n <= order.boundary:
        first = ranked[: n - least + 2]
        a, b = np.triu_indices(len(first), 1)
        pairs = mix(first[a] * np.uint64(3) + mix(first[b]))
    if n >= _least_overlap(order.boundary + 1, percent):
        singles = ranked[: n - least + 1 + n // _MORE]
    return singles, pairs


def _fingerprint(grams: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return mix(grams).sum(dtype=np.uint64).tobytes() + mix(grams ^ np.uint64(_OTHER_HASH)).sum(dtype=np.uint64).tobytes()


def _profiles(docs: DataFrame, order: Order, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per document its set's size, fingerprint (null if empty) and lookup keys."""
    shared = docs.sparkSession.sparkContext.broadcast((order.classes, order.boundary))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        how = Order(*shared.value)
        for batch in batches:
            for block in row_blocks(batch, text_column):
                sets = list(_shingle_sets(block.column(text_column), size))
                singles, pairs = zip(*(_keys(s, how, percent) for s in sets), strict=True)
                marks = [_fingerprint(s) if len(s) else None for s in sets]
                sizes = np.array([len(s) for s in sets], np.int64)
                yield pa.record_batch([
                    block.column(id_column).cast(pa.int64()), pa.array(sizes), pa.array(marks, pa.binary()),
                    *(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, k)]), pa.int32()), pa.array(np.concatenate(k).view(np.int64))) for k in (singles, pairs)),
                ], names=["id", "n_shingles", "mark", "singles", "pairs"])

    return docs.select(id_column, text_column).mapInArrow(releasing(tasks), "id long, n_shingles long, mark binary, singles array<long>, pairs array<long>")


def _neighbours(entries: DataFrame, percent: int) -> DataFrame:
    """Entries whose list has another set of a size that can link, with the next smaller such set.

    In order of size, two sets that link have only sets between them whose sizes also fit.
    """
    by_size = Window.partitionBy("key").orderBy("n_shingles", "id")
    sizes = entries.select("key", "id", "n_shingles", *(f("id").over(by_size).alias(f"{n}_id") for n, f in _BESIDE), *(f("n_shingles").over(by_size).alias(f"{n}_size") for n, f in _BESIDE))
    below = F.col("before_size") * 100 >= F.col("n_shingles") * percent
    above = F.col("n_shingles") * 100 >= F.col("after_size") * percent
    return sizes.where(below | above).select("key", "id", "n_shingles", F.when(below, F.col("before_id")).alias("other"))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that join all sets which may be similar.

    A large set stays a candidate only while enough of its first shingles are shared:
    one that links to another shares at least ``1 + size // 20`` of them.
    """
    least = F.ceil(F.col("n_shingles") * percent / 100)
    times = F.count("*").over(Window.partitionBy("id"))
    shared = sets.select("id", "n_shingles", F.explode("singles").alias("key"))
    for _ in range(_ROUNDS):
        shared = _neighbours(shared, percent).withColumn("times", times).where(F.col("times") > F.floor(least / _MORE)).drop("times")
        shared = materialize(shared, "shared")
    small = sets.select("id", "n_shingles", F.explode("pairs").alias("key"))
    meeting = _neighbours(shared, percent).unionByName(_neighbours(small, percent))
    return meeting.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()


def _most_differences(sizes: int, percent: int) -> int:
    """Shingles that only one of two linked sets has, at most, if their sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def _next_class(top: int, percent: int) -> int:
    """Largest size of the class after the one up to ``top``; linked sets are in the same or in neighbouring classes."""
    return max(top + 1, -(-100 * top // percent))


def _whole_cells(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which a set shares at least one with every set it links to, though seldom any with others.

    A set is dealt into cells once for its own size class and once for the next, where larger
    sets look for it.  Each shingle that only one of two sets has spoils one cell at most.
    Cells with fewer than two shingles say little; they are left out if enough others remain.
    """
    n, top, keys = len(grams), 1, []
    while top < n:
        top = _next_class(top, percent)
    for largest in (top, _next_class(top, percent)):
        cells = 1 + _most_differences(2 * largest, percent) * 7 // 5
        cell = (mix(grams) % np.uint64(cells)).astype(np.int64)
        content = np.zeros(cells, np.uint64)
        np.add.at(content, cell, mix(grams ^ np.uint64(_OTHER_HASH)))
        telling = np.bincount(cell, minlength=cells) > 1
        if cells - _most_differences(n + min(largest, 100 * n // percent), percent) <= np.count_nonzero(~telling):
            telling[:] = True
        keys.append(mix(content + mix(np.arange(cells, dtype=np.uint64) + np.uint64(largest << 32)))[telling])
    return np.concatenate(keys)


def _divide_large_groups(docs: DataFrame, members: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """The members, those of groups too large for one task in smaller groups; sets that can link to none are left out."""
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > PART_SHINGLES)
    large = materialize(members.join(totals.select("component"), "component", "left_semi"), "large-groups")
    if large.isEmpty():
        return members

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text", _PARSED_BYTES):
                sets = list(_shingle_sets(block.column("text"), size))
                keys = [_whole_cells(s, percent) for s in sets]
                times = [len(k) for k in keys]
                yield pa.record_batch([
                    pa.array(np.repeat(block.column("id").to_numpy(), times)), pa.array(np.repeat([len(s) for s in sets], times)), pa.array(np.concatenate(keys).view(np.int64)),
                ], names=["id", "n_shingles", "key"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = probably_among(texts, large, "id").join(large.select("id").distinct(), "id", "left_semi")
    meeting = _neighbours(texts.mapInArrow(releasing(tasks), "id long, n_shingles long, key long"), percent).where("other is not null")
    groups = connected_components(meeting.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()).withColumnRenamed("node", "id")
    return members.join(large.select("component").distinct(), "component", "left_anti").unionByName(groups.join(large.select("id", "n_shingles"), "id").select(*members.columns))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links.

    Common shingles are counted for a block of sets at a time, against all later sets, so
    memory does not grow with the square of their number.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    column = np.unique(grams, return_inverse=True)[1]
    times = np.bincount(column)
    often = times > max(2, n // 8)  # at most eight times as many as a set has on average
    place = np.cumsum(often) - 1
    here = often[column]
    matrix = np.zeros((n, int(often.sum())), np.float32)
    matrix[owner[here], place[column[here]]] = 1
    # The other shingles as lists of ascending owners; each entry meets those after it.
    here = ~here & (times[column] > 1)
    by = np.lexsort([owner[here], column[here]])
    member, lists = owner[here][by], column[here][by]
    after = np.searchsorted(lists, lists, "right") - np.arange(len(lists)) - 1
    by_member = np.argsort(member, kind="stable")
    bounds = np.searchsorted(member[by_member], np.arange(n + 1))
    pairs = np.concatenate([[0], np.cumsum(after[by_member])])[bounds]
    label = np.arange(n)
    low = 0
    while low < n - 1:
        width = n - low
        high = min(low + max(1, _CELLS_AT_ONCE // width), int(np.searchsorted(pairs, pairs[low] + _CELLS_AT_ONCE, "right")) - 1)
        high = max(low + 1, min(high, n))
        common = matrix[low:high] @ matrix[low:].T
        entries = by_member[bounds[low] : bounds[high]]
        meets = after[entries]
        if meets.any():
            other = np.arange(meets.sum()) + np.repeat(entries + 1 - np.cumsum(meets) + meets, meets)
            cells = np.repeat((member[entries] - low) * width, meets) + member[other] - low
            common += np.bincount(cells, minlength=common.size).reshape(common.shape)
        a, b = np.nonzero(100 * common >= percent * (sizes[low:high, None] + sizes[None, low:] - common))
        fresh = label[a + low] != label[b + low]
        if fresh.any():
            moved = np.flatnonzero(label != np.arange(n))
            label = smallest_linked(n, np.concatenate([moved, a[fresh] + low]), np.concatenate([label[moved], b[fresh] + low]))
        low = high
    return label


def _verify(docs: DataFrame, members: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Links between the members of each candidate group, at most one per member and task."""
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    # Small groups share tasks; part i of a large one meets every part j.
    bins = F.lit(max(1, int((members.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES) * 2))
    last = F.floor((F.col("total") - 1) / PART_SHINGLES)
    part = F.pmod(F.xxhash64("id"), last + 1)
    unit = F.when(last == 0, F.array(F.concat(F.lit("bin "), F.pmod(F.xxhash64("component"), bins).cast("string")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), last), lambda j: F.concat_ws(" ", F.col("component"), F.least(part, j), F.greatest(part, j)))
    )
    placed = members.join(totals, "component").select("id", "component", unit.alias("units"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = probably_among(texts, members, "id").hint("merge").join(placed, "id")
    texts = texts.select("id", "component", "text", F.explode("units").alias("unit"))

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
        sets = [s for batch in table.select(["text"]).to_batches() for block in row_blocks(batch, "text", _PARSED_BYTES) for s in _shingle_sets(block["text"], size)]
        by = np.lexsort([ids, groups])
        a, b = [], []
        for rows in np.split(by, np.flatnonzero(np.diff(groups[by])) + 1):
            if len(rows) > 1:
                label = _linked([sets[r] for r in rows], percent)
                moved = np.flatnonzero(label != np.arange(len(rows)))
                a.append(ids[rows[moved]])
                b.append(ids[rows[label[moved]]])
        none = [np.zeros(0, np.int64)]
        del sets
        release_memory()
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return texts.groupBy("unit").applyInArrow(compare, "a long, b long")


def link_similar(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at least
    ``similarity`` percent, the document's own id included.
    """
    order = choose_order(docs, shingle_words, similarity, text_column)
    profiles = materialize(_profiles(docs, order, shingle_words, similarity, id_column, text_column), "profiles")
    sets = profiles.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "singles", "pairs")))
    groups = connected_components(_candidates(sets, similarity)).withColumnRenamed("node", "id")
    members = materialize(groups.join(profiles.select("id", "n_shingles"), "id"), "members")
    members = materialize(_divide_large_groups(docs, members, shingle_words, similarity, id_column, text_column), "members")
    linked = connected_components(materialize(_verify(docs, members, shingle_words, similarity, id_column, text_column), "verified"))
    first = sets.select("mark", F.col("id").alias("first"))
    return (
        profiles.select("id", "n_shingles", "mark").join(first, "mark", "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
    )
