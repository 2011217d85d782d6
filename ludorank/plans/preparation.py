"""The preparation job: behaviour log -> rated, indexed and split interactions.

Plan shape (four shuffles, each on already reduced data after the first):

1. valid play records -> one row per (user, game, record), partial aggregate;
2. -> one row per (user, game) pair, partial aggregate;
3. shuffle by user: user maximum, item count, activity filter, rating and the
   seeded split all run as windows over this one partitioning;
4. the split ratings are written once; user and game ids are computed from
   that table with a distributed sort and joined back.  Whether the id tables
   are broadcast is left to adaptive execution, which measures their size at
   run time and falls back to a sort-merge join (with skew splitting) when
   they are large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators.indexing import dense_ids_by_side
from ..operators.ratings import MIN_ITEMS_PER_USER, RATING_SCALE, active_ratings, pair_totals
from ..operators.records import rejected_play_records
from ..operators.splitting import SPLIT_SEED, VALIDATION_FRACTION, holdout_split
from ..operators.stats import dataset_stats
from ..sources import storage
from ..sources.tables import read_activity

# DuckDB statement for the prepared interactions over a view named
# game_activity; the split order is the same MD5 key as in the Spark job.
PREPARED_INTERACTIONS_SQL = """
WITH valid AS (
  SELECT DISTINCT activity_id, user_id, game, hours FROM game_activity
  WHERE behavior = 'play' AND hours > 0 AND isfinite(hours)
    AND user_id IS NOT NULL AND game IS NOT NULL),
pairs AS (SELECT user_id, game, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total FROM valid GROUP BY user_id, game),
rated AS (
  SELECT user_id, game, (total / max(total) OVER (PARTITION BY user_id)) * 10.0 AS rating,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM pairs),
active AS (SELECT * FROM rated WHERE n >= 5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY md5(concat('42|', user_id, '|', game)), game) AS rn
  FROM active),
users AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
  FROM active GROUP BY user_id),
games AS (
  SELECT game, CAST(row_number() OVER (ORDER BY count(*) DESC, game) - 1 AS INTEGER) AS game_index
  FROM active GROUP BY game)
SELECT users.user_index, games.game_index, ranked.user_id, ranked.game,
       CASE WHEN rn <= n - ceil(CAST(0.2 AS DOUBLE) * n) THEN 'train' ELSE 'val' END AS dataset,
       ranked.rating
FROM ranked JOIN users USING (user_id) JOIN games USING (game)
"""


@dataclass(frozen=True)
class PreparationSettings:
    """Parameters of the preparation job."""

    fraction: float = VALIDATION_FRACTION
    seed: int = SPLIT_SEED
    min_items: int = MIN_ITEMS_PER_USER
    scale: float = RATING_SCALE


def split_ratings(activity: DataFrame, settings: PreparationSettings = PreparationSettings()) -> DataFrame:
    """Active users' ratings with their split label: user_id, game, rating, dataset."""
    pairs = pair_totals(activity)
    rated = active_ratings(pairs, settings.min_items, settings.scale)
    return holdout_split(rated, settings.fraction, settings.seed)


def prepare_interactions(activity: DataFrame, settings: PreparationSettings = PreparationSettings()) -> DataFrame:
    """The six interaction columns in their fixed order, ``rating`` last.

    The split ratings feed three consumers (two id tables and the final
    join), so they are written once to the shared folder instead of being
    recomputed from the log three times.
    """
    split = workspace.materialize(split_ratings(activity, settings), "split-ratings")
    return indexed_interactions(split)


def indexed_interactions(split: DataFrame) -> DataFrame:
    """Give split ratings (user_id, game, rating, dataset) their dense ids and
    return the six interaction columns.  ``split`` is read three times, so it
    should be a stored table."""
    user_counts = split.groupBy(F.col("user_id").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    game_counts = split.groupBy(F.col("game").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    ids = dense_ids_by_side(
        user_counts.select(F.lit("user").alias("side"), "key", "n").unionByName(
            game_counts.select(F.lit("game").alias("side"), "key", "n")
        )
    )
    users = ids.where(F.col("side") == "user").select(F.col("key").alias("user_id"), F.col("id").alias("user_index"))
    games = ids.where(F.col("side") == "game").select(F.col("key").alias("game"), F.col("id").alias("game_index"))
    joined = split.join(users, "user_id").join(games, "game")
    return joined.select(
        F.col("user_index").cast("int"),
        F.col("game_index").cast("int"),
        "user_id",
        "game",
        "dataset",
        "rating",
    )


@dataclass(frozen=True)
class PreparedPaths:
    """Where the preparation job wrote its outputs."""

    root: str

    @property
    def interactions(self) -> str:
        return f"{self.root}/interactions"

    @property
    def stats(self) -> str:
        return f"{self.root}/stats"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def run_preparation(
    spark: SparkSession,
    activity: DataFrame,
    output_root: str,
    settings: PreparationSettings = PreparationSettings(),
) -> PreparedPaths:
    """Prepare the log and store the interactions, statistics and rejected rows.

    A rerun replaces the earlier outputs.  The statistics are computed from the
    stored interactions, so they always describe exactly what was written.
    """
    paths = PreparedPaths(output_root)
    rejected_play_records(activity).write.mode("overwrite").parquet(paths.quarantine)
    storage.write_interactions(prepare_interactions(activity, settings), paths.interactions)
    interactions = storage.read_interactions(spark, paths.interactions)
    storage.write_stats(dataset_stats(interactions), paths.stats)
    return paths


def run_prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on ``data_dir``'s behaviour log and return the
    stored interactions."""
    paths = run_preparation(spark, read_activity(spark, data_dir), workspace.data_set_path(spark, "prepare", data_dir))
    return storage.read_interactions(spark, paths.interactions)


def interactions_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared interactions of ``data_dir``'s log, computed without storing."""
    return prepare_interactions(read_activity(spark, data_dir))

