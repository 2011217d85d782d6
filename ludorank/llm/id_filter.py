"""A filter of fixed size that keeps the texts of unwanted documents out of a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; with very many ids it lets more rows through but never loses one.
BITS = 1 << 24
_BUCKET = 1 << 15


def probably_among(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and a few others.

    A join with ``ids`` has to follow; it then shuffles little more than it needs.
    """
    place = F.pmod(F.xxhash64(F.col(id_column)), F.lit(BITS)) + 1
    marked = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for r in marked.collect():
        start = (r["bucket"] - 1) * _BUCKET // 8
        bits[start : start + _BUCKET // 8] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy() - 1
            keep = (shared.value[at >> 3] >> (at & 7)) & 1 == 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

    return docs.select("*", place.alias("_place")).mapInArrow(tasks, docs.schema)
