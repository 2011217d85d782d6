"""Approximate nearest neighbours by cosine with collision-counting hashing.

Every vector is projected on a fixed number of random lines and each block of
vectors keeps one sorted array per line.  A query opens a window around its own
projection on every line; a vector inside enough windows is verified with its
exact cosine.  Windows widen (virtual rehashing: the arrays stay, only the
windows grow) until the query's worst kept neighbour is nearer than what the
windows would have caught.

All queries meet all vectors, block by block; only the best of each block leave
its task.

Vectors that are null or zero, have another length than the first usable one, or
hold null or non-finite components take no part.  With fewer candidates than
wanted all are returned.  Ties go to the smaller id.  Ids are unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
#: Chance that a vector at the windows' radius meets the collision threshold.
CERTAINTY = 0.98
#: Half-width of a window, in standard deviations of the projected distance at its radius.
HALF_WIDTH = 1.2
WIDEN = 1.25
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def _threshold(lines: int) -> int:
    """Collisions that a vector at the windows' radius reaches with the wanted certainty."""
    chance = 2 * NormalDist().cdf(HALF_WIDTH) - 1
    spread = (lines * chance * (1 - chance)) ** 0.5
    return max(1, int(lines * chance + NormalDist().inv_cdf(1 - CERTAINTY) * spread))


def exact_cosines(columns: np.ndarray, norms: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
    """Cosines in double precision, summed in the same order for every vector."""
    return np.add.reduce(columns * query[:, None], axis=0) / (norms * norm)


class SortedProjections:
    """A block of vectors with one sorted array per random line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, vectors = ids[by_id], vectors[by_id]
        self.columns = np.ascontiguousarray(vectors.T)
        self.norms = np.sqrt(np.add.reduce(self.columns**2, axis=0))
        projected = (self.columns / self.norms).T @ lines
        self.order = np.argsort(projected, axis=0)
        self.sorted = np.take_along_axis(projected, self.order, axis=0)
        self.lines, self.threshold = lines, _threshold(lines.shape[1])

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest ids other than ``own``, nearest first, and their cosines."""
        norm = float(np.sqrt(np.add.reduce(query**2)))
        centre = (query / norm) @ self.lines
        count = np.zeros(len(self.ids), np.int32)
        verified = self.ids == own
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        low = high = np.array([np.searchsorted(line, c) for line, c in zip(self.sorted.T, centre, strict=True)])
        radius = 0.3
        while True:
            reach = HALF_WIDTH * radius
            wider = [(np.searchsorted(line, c - reach), np.searchsorted(line, c + reach, "right")) for line, c in zip(self.sorted.T, centre, strict=True)]
            fresh = [self.order[a:b, j] for j, (new, old_low, old_high) in enumerate(zip(wider, low, high, strict=True)) for a, b in ((new[0], old_low), (old_high, new[1]))]
            count += np.bincount(np.concatenate(fresh), minlength=len(count)).astype(np.int32)
            low, high = np.array(wider).T
            ready = np.flatnonzero((count >= self.threshold) & ~verified)
            if len(ready):
                verified[ready] = True
                found = np.concatenate([found, ready])
                scores = np.concatenate([scores, exact_cosines(self.columns[:, ready], self.norms[ready], query, norm)])
                best = np.lexsort([found, -scores])[:k]
                found, scores = found[best], scores[best]
            # Unit vectors at distance r have the cosine 1 - r * r / 2.
            if (len(found) == k and scores[-1] >= 1 - radius**2 / 2) or verified.all() or radius > 4:
                return self.ids[found], scores
            radius *= WIDEN


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 7) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id and ``score`` for each query's ``k`` nearest.

    Vectors without an id take no part.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))

    vectors, queries = prepared(vectors), prepared(queries)
    first = vectors.agg(F.count("*").alias("n"), F.min_by(F.size("vector"), "id").alias("width")).first()
    fitting = F.size("vector") == (first["width"] or 0)
    vectors, queries = vectors.where(fitting), queries.where(fitting)
    blocks = -(-first["n"] // BLOCK_VECTORS) or 1
    groups = -(-queries.count() // BLOCK_QUERIES) or 1
    lines = np.random.default_rng(seed).standard_normal((first["width"] or 1, LINES))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"), "id", "vector")
    right = queries.select(every(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), "id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["vector"].combine_chunks()
        return table["id"].to_numpy(), column.flatten().to_numpy().reshape(len(table), -1)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(asked):
            index = SortedProjections(*matrix(block), lines)
            for own, query in zip(*matrix(asked), strict=True):
                ids, scores = index.search(own, query, k)
                rows.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "neighbour", "score"), columns, strict=True)))

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, "query_id long, neighbour long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("neighbour").alias(id_column), "score")
