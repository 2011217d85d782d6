"""Declared schemas of the pipeline's tables and readers that apply them.

Every table is read with an explicit schema, so a file with a drifted type
fails at read time instead of deep inside a job, and Spark never samples the
data to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

USER_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]
)

GAME_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("game", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_INFO_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("mean_rating", T.DoubleType()),
        T.StructField("n_factors", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_index", T.IntegerType()),
        T.StructField("game_index", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("n_users", T.LongType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("mean_rating", T.DoubleType()),
        T.StructField("n_train_ratings", T.LongType()),
        T.StructField("n_val_ratings", T.LongType()),
    ]
)

SCHEMAS = {
    "game_activity": ACTIVITY_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "user_params": USER_PARAMS_SCHEMA,
    "game_params": GAME_PARAMS_SCHEMA,
    "model_info": MODEL_INFO_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw behaviour log."""
    return read_table(spark, data_dir, "game_activity")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user, game) pairs to score."""
    return read_table(spark, data_dir, "score_requests")
