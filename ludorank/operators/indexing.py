"""Dense 0-based ids for users and games, most ratings first.

Spark ML's ``StringIndexer`` gathers every label on the driver, and a
``row_number`` over an unpartitioned window runs in a single task.  Both stop
working long before a billion users.  Here the per-key counts are sorted with
a distributed range-partitioned sort, materialized once, and each row's id is
its position inside its sort partition plus the number of rows in all earlier
partitions.  The only table that is gathered is the list of partition sizes,
whose length is the number of sort partitions, so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import workspace


def dense_ids(
    counts: DataFrame,
    key: str,
    count_col: str,
    id_col: str,
) -> DataFrame:
    """Number the rows of ``counts`` (one row per ``key``) from 0, ordered by
    ``count_col`` descending and then ``key`` ascending in code-point order.

    Columns: ``key``, ``id_col`` (int), ``count_col``.
    """
    ordered = counts.select(key, count_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    tagged = ordered.select(
        key,
        count_col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Materialize once: the sizes and the ids must come from the same layout.
    tagged = workspace.materialize(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + local).cast("int").alias(id_col), count_col
    )


def dense_ids_by_side(counts: DataFrame) -> DataFrame:
    """Dense ids for several vocabularies with one sort.

    ``counts`` has ``side``, ``key`` and ``n``; within each side, ids run from 0
    ordered by ``n`` descending, then ``key`` ascending.  The rows of one side
    are contiguous in the sort, so a row's id is its distance from the first
    row of its side in its sort partition plus the sizes of that side's rows
    in earlier partitions.  Columns: side, key, id (int), n.
    """
    ordered = counts.select("side", "key", "n").orderBy("side", F.col("n").desc(), F.col("key").asc())
    tagged = workspace.materialize(
        ordered.select(
            "side", "key", "n", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
        ),
        "ids",
    )
    sizes = tagged.groupBy("side", "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("side").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("side", "_part", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), ["side", "_part"]).select(
        "side", "key", (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int").alias("id"), "n"
    )


def index_users(ratings: DataFrame, user: str = "user_id") -> DataFrame:
    """Dense ids of the users of ``ratings``: user_id, user_index, n_ratings."""
    counts = ratings.groupBy(user).agg(F.count(F.lit(1)).alias("n_ratings"))
    return dense_ids(counts, user, "n_ratings", "user_index")


def index_items(ratings: DataFrame, item: str = "game") -> DataFrame:
    """Dense ids of the games of ``ratings``: game, game_index, n_ratings."""
    counts = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n_ratings"))
    return dense_ids(counts, item, "n_ratings", "game_index")


def vocabularies(interactions: DataFrame) -> DataFrame:
    """The user and game id maps held in prepared interactions.
    Columns: side ('user' or 'game'), key, idx."""
    users = interactions.select(F.lit("user").alias("side"), F.col("user_id").alias("key"), F.col("user_index").alias("idx"))
    games = interactions.select(F.lit("game").alias("side"), F.col("game").alias("key"), F.col("game_index").alias("idx"))
    return users.distinct().unionByName(games.distinct())


def resolve_ids(
    requests: DataFrame,
    users: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Map each request's names to dense ids; both are null unless both names
    are known.  Names match exactly and a null name never matches.

    ``users`` is (user_id, user_index) and ``games`` is (game, game_index).
    Columns: request_id, user_index, game_index.
    """
    joined = requests.select("request_id", "user_id", "game").join(
        users.select("user_id", "user_index"), "user_id", "left"
    ).join(games.select("game", "game_index"), "game", "left")
    both = F.col("user_index").isNotNull() & F.col("game_index").isNotNull()
    return joined.select(
        "request_id",
        F.when(both, F.col("user_index")).alias("user_index"),
        F.when(both, F.col("game_index")).alias("game_index"),
    )
