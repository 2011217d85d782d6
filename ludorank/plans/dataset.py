"""Jobs over the prepared ratings: split, ids, statistics and their storage.

Each ``run_*`` function takes a session and the folder holding the tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in DuckDB
over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators.indexing import dense_ids_by_side, index_items, index_users, resolve_ids, vocabularies
from ..operators.ratings import item_counts, pair_totals
from ..operators.splitting import split_partition, split_ranks
from ..operators.stats import dataset_stats, rating_histogram, validation_only_games
from ..sources import storage
from ..sources.tables import read_activity, read_requests
from .preparation import PREPARED_INTERACTIONS_SQL, prepare_interactions, split_ratings
from .reports import VALID_PLAY_RECORDS_SQL

_PREPARED = f"WITH prepared AS ({PREPARED_INTERACTIONS_SQL})"

HOLDOUT_SPLIT_SQL = f"{_PREPARED} SELECT user_id, game, dataset FROM prepared"

USER_IDS_SQL = f"""{_PREPARED}
SELECT user_id, any_value(user_index) AS user_index, count(*) AS n_ratings FROM prepared GROUP BY user_id
"""

GAME_IDS_SQL = f"""{_PREPARED}
SELECT game, any_value(game_index) AS game_index, count(*) AS n_ratings FROM prepared GROUP BY game
"""

DATASET_STATS_SQL = f"""{_PREPARED}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT game) AS n_items, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE dataset = 'train') AS n_train_ratings,
       count(*) FILTER (WHERE dataset = 'val') AS n_val_ratings
FROM prepared
"""

RATING_HISTOGRAM_SQL = f"""{_PREPARED},
counts AS (SELECT CAST(ceil(rating) AS INTEGER) AS bucket, count(*) AS n FROM prepared GROUP BY 1)
SELECT CAST(b.bucket AS INTEGER) AS bucket, coalesce(c.n, 0) AS n_ratings,
       coalesce(c.n, 0) / (SELECT count(*) FROM prepared) AS share
FROM range(1, 11) AS b(bucket) LEFT JOIN counts AS c ON c.bucket = b.bucket
"""

VALIDATION_ONLY_GAMES_SQL = f"""{_PREPARED}
SELECT game, any_value(game_index) AS game_index, count(*) AS n_val_ratings
FROM prepared GROUP BY game HAVING count(*) FILTER (WHERE dataset = 'train') = 0
"""

INTERACTIONS_SQL = f"{_PREPARED} SELECT * FROM prepared"

RESOLVED_IDS_SQL = f"""{_PREPARED},
u AS (SELECT DISTINCT user_id, user_index FROM prepared),
g AS (SELECT DISTINCT game, game_index FROM prepared)
SELECT r.request_id,
       CASE WHEN u.user_index IS NOT NULL AND g.game_index IS NOT NULL THEN u.user_index END AS user_index,
       CASE WHEN u.user_index IS NOT NULL AND g.game_index IS NOT NULL THEN g.game_index END AS game_index
FROM score_requests r LEFT JOIN u ON r.user_id = u.user_id LEFT JOIN g ON r.game = g.game
"""


def run_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ratings(read_activity(spark, data_dir)).select("user_id", "game", "dataset")


def run_index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_users(split_ratings(read_activity(spark, data_dir)))


def run_index_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_items(split_ratings(read_activity(spark, data_dir)))


def run_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics need no ids: distinct keys count the same as distinct ids."""
    return dataset_stats(split_ratings(read_activity(spark, data_dir)), user="user_id", item="game")


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(split_ratings(read_activity(spark, data_dir)))


def run_validation_only_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_only_games(prepare_interactions(read_activity(spark, data_dir)))


def run_interactions_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared interactions partitioned by split and load them back."""
    path = workspace.data_set_path(spark, "interactions-store", data_dir)
    storage.write_interactions(prepare_interactions(read_activity(spark, data_dir)), path)
    return storage.read_interactions(spark, path)


def run_stats_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dataset statistics beside the interactions that they describe, and load them back."""
    path = workspace.data_set_path(spark, "stats-store", data_dir)
    storage.write_interactions(prepare_interactions(read_activity(spark, data_dir)), f"{path}/interactions")
    storage.write_stats(dataset_stats(storage.read_interactions(spark, f"{path}/interactions")), f"{path}/stats")
    return storage.read_stats(spark, f"{path}/stats")


def run_resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of each request's names, from vocabularies built with one sort."""
    split = workspace.materialize(split_ratings(read_activity(spark, data_dir)), "split-ratings")
    counts = split.groupBy(F.col("user_id").alias("key")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("user").alias("side"), "key", "n"
    ).unionByName(
        split.groupBy(F.col("game").alias("key")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("game").alias("side"), "key", "n"
        )
    )
    ids = dense_ids_by_side(counts)
    users = ids.where(F.col("side") == "user").select(F.col("key").alias("user_id"), F.col("id").alias("user_index"))
    games = ids.where(F.col("side") == "game").select(F.col("key").alias("game"), F.col("id").alias("game_index"))
    return resolve_ids(read_requests(spark, data_dir), users, games)



ACTIVE_RATINGS_SQL = f"""{_PREPARED} SELECT user_id, game, rating FROM prepared"""

USER_ITEM_COUNTS_SQL = f"""
WITH valid AS ({VALID_PLAY_RECORDS_SQL}),
pairs AS (SELECT user_id, game, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total_hours FROM valid GROUP BY user_id, game)
SELECT user_id, game, total_hours, count(game) OVER (PARTITION BY user_id) AS n_games FROM pairs
"""

SPLIT_RANKS_SQL = f"""{_PREPARED}
SELECT user_id, game,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY md5(concat('42|', user_id, '|', game)), game) AS INTEGER)
           AS split_rank,
       count(*) OVER (PARTITION BY user_id) AS n_ratings
FROM prepared
"""

SPLIT_PARTS_SQL = f"{_PREPARED} SELECT user_index, game_index, rating, dataset FROM prepared"

VOCABULARIES_SQL = f"""{_PREPARED}
SELECT DISTINCT 'user' AS side, user_id AS key, user_index AS idx FROM prepared
UNION ALL
SELECT DISTINCT 'game', game, game_index FROM prepared
"""


def run_active_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of the users that pass the activity filter: user_id, game, rating."""
    return split_ratings(read_activity(spark, data_dir)).select("user_id", "game", "rating")


def run_user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair total with its user's count of rated games (before the filter):
    user_id, game, total_hours, n_games."""
    return item_counts(pair_totals(read_activity(spark, data_dir)))


def run_split_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active rating's position in its user's seeded split order:
    user_id, game, split_rank, n_ratings (ranks above n - ceil(0.2 n) are 'val')."""
    ratings = split_ratings(read_activity(spark, data_dir))
    return split_ranks(ratings)


def run_split_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated train and validation parts of the prepared interactions,
    (user_index, game_index, rating) each, labelled by the part they came from."""
    train, val = split_partition(prepare_interactions(read_activity(spark, data_dir)))
    return train.withColumn("dataset", F.lit("train")).unionByName(val.withColumn("dataset", F.lit("val")))


def run_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user and game id maps recovered from prepared interactions: side, key, idx."""
    return vocabularies(prepare_interactions(read_activity(spark, data_dir)))
