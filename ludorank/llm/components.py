"""Connected components of a link table that grows with the data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ludorank.workspace import materialize


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbered things the smallest number reachable by the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while not (label[label] == label).all():
            label = label[label]


def _shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of a batch by one from each thing to the smallest it reaches there."""
    for links in batches:
        names, numbers = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
        numbers = numbers.reshape(-1, 2)
        label = smallest_linked(len(names), numbers[:, 0], numbers[:, 1])
        moved = label != np.arange(len(names))
        yield pd.DataFrame({"a": names[moved], "b": names[label[moved]]})


def _point_neighbours_down(links: DataFrame) -> DataFrame:
    """Link each thing's larger neighbours to the smallest thing next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Link each thing, and all its smaller neighbours, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link: the smallest node it reaches.

    ``links`` has two integer columns ``a`` and ``b``; null ends and loops are
    ignored.  Rounds of star contractions run until every node points at its
    component's smallest; each round's links are written to the shared folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = materialize(links.mapInPandas(_shorten, "a long, b long"), "links")
    before = None
    while True:
        seen = Observation()
        following = _point_to_smallest(_point_neighbours_down(links))
        following = following.observe(seen, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("mark"))
        links = materialize(following, "links")
        if seen.get == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = seen.get
