"""Removal of texts that are equal apart from white space.

Copies of one text can make up a large part of a corpus, and grouping by text would send
them all to one task.  They are therefore split by how frequent they are:

* A frequent-items sketch (Misra-Gries counters, merged over all tasks) names digests that
  may have very many copies.
* For these few the copies are counted exactly and the row that stays is found, both by
  partial aggregation.  This small table is broadcast, so that frequent copies are told, or
  removed, where they are read.
* All other digests have a bounded share of the rows each and are shuffled as usual.

Which digests the sketch names only decides the way they take, never a result.

Of equal texts the row with the most characters stays, then the one with the smallest id;
rows without an id come last.  If rows repeat as a whole, one of them stays.  Null counts as
an empty text.  Texts are compared by SHA-256 of the text without white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludorank.llm.buffers import free_name
from ludorank.workspace import materialize

#: Deleted before texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Digests that are broadcast at most, and counters of the sketch.  Any other digest has
#: less than about a ten-thousandth of the rows.
MOST_FREQUENT = 10_000
COUNTERS = 50_000


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(F.translate(F.coalesce(text_column, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


def _place(id_column: str, *more: str) -> Column:
    """Sorts first the row that stays."""
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), *more)


def _frequent(rows: DataFrame, place: Column) -> DataFrame:
    """Digests with very many rows: their number and the one that stays.  At most ``MOST_FREQUENT`` rows."""
    top = rows.select(F.expr(f"approx_top_k(hex(digest), {MOST_FREQUENT}, {COUNTERS})").alias("top"))
    digests = top.select(F.explode("top").alias("top")).where("top.count > 1").select(F.unhex("top.item").alias("digest"))
    return rows.join(F.broadcast(digests), "digest").groupBy("digest").agg(F.count("*").alias("group_size"), F.min(place).alias("stays"))


def mark_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` and ``digest``."""
    rows = docs.select(F.col(id_column).alias("id"), F.length(F.coalesce(text_column, F.lit(""))).alias("n_chars"), _digest(text_column).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, "digests")  # fixes the row numbers
    place = _place("id", "row")
    frequent = materialize(_frequent(rows, place), "frequent")
    of_digest = Window.partitionBy("digest")
    often = rows.join(F.broadcast(frequent), "digest")
    seldom = rows.join(F.broadcast(frequent), "digest", "left_anti").withColumns({"group_size": F.count("*").over(of_digest), "stays": F.min(place).over(of_digest)})
    return often.unionByName(seldom).select(
        F.col("id").alias(id_column), F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "digest",
    )


def remove_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, unchanged."""
    digest, size, stays, place = (free_name(docs.columns, name) for name in ("digest", "n_chars", "stays", "place"))
    ids = docs.select(F.col(id_column).alias("id"), F.length(F.coalesce(text_column, F.lit(""))).alias("n_chars"), _digest(text_column).alias("digest"))
    frequent = materialize(_frequent(ids, _place("id")), "frequent").select(F.col("digest").alias(digest), F.col("stays").alias(stays))
    marked = docs.withColumns({digest: _digest(text_column), size: -F.length(F.coalesce(text_column, F.lit("")))})
    rank = F.struct(F.col(size).alias("shorter"), F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"))
    # Copies of a frequent text go here, before any shuffle.
    left = marked.join(F.broadcast(frequent), digest, "left").where(F.col(stays).isNull() | rank.eqNullSafe(F.col(stays)))
    first = Window.partitionBy(digest).orderBy(size, F.col(id_column).asc_nulls_last())
    return left.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).select(*docs.columns)
