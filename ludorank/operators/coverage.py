"""How much of the daily traffic a stored model can score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from .records import deduplicate_activity


def _with_known(rows: DataFrame, params: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``known_<key>`` that is null where the model lacks the key."""
    keys = params.where(F.col(key).isNotNull()).select(key).distinct()
    return rows.join(keys.withColumn(f"known_{key}", F.lit(1)), key, "left")


def _known_share(rows: DataFrame, params: DataFrame, key: str, name: str) -> DataFrame:
    """Per day, the part of the distinct non-null keys that the model has."""
    once = rows.where(F.col(key).isNotNull()).select("day", key).distinct()
    return _with_known(once, params, key).groupBy("day").agg((F.count(f"known_{key}") / F.count(F.lit(1))).alias(name))


def model_coverage(activity: DataFrame, requests: DataFrame, users: DataFrame, games: DataFrame) -> DataFrame:
    """Per UTC day with scoring requests, the share of them that the model can score.

    Also the known share of the users and titles that were requested, and of those in
    the log records that arrived on that day; the share of nothing is null.
    Columns: day, n_requests, request_share, requested_user_share,
    requested_game_share, active_user_share, active_game_share.
    """
    asked = requests.where(F.col("requested_at").isNotNull()).select(utc_date("requested_at").alias("day"), "user_id", "game")
    both = _with_known(_with_known(asked, users, "user_id"), games, "game")
    daily = both.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        (F.count_if(F.col("known_user_id").isNotNull() & F.col("known_game").isNotNull()) / F.count(F.lit(1))).alias("request_share"),
    )
    records = deduplicate_activity(activity.select("activity_id", "user_id", "game", "received_at"))
    active = records.select(utc_date("received_at").alias("day"), "user_id", "game")
    for rows, kind in ((asked, "requested"), (active, "active")):
        daily = daily.join(_known_share(rows, users, "user_id", f"{kind}_user_share"), "day", "left")
        daily = daily.join(_known_share(rows, games, "game", f"{kind}_game_share"), "day", "left")
    return daily
