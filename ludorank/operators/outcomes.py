"""What users did before and after they were scored.

Plays and requests of one (user, game) pair are put in one order of time.  Running
over it once forwards and once backwards gives each request the play before and after it,
so plays are never paired with requests.  Both runs share one shuffle, and a partition
holds what one person did with one game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_valid_play
from .records import deduplicate_activity
from .scoring import UNKNOWN_SCORE, with_prediction


def plays_with_time(activity: DataFrame) -> DataFrame:
    """Valid plays that have an event time, each record with the values received first.

    Columns: user_id, game, hours, logged_at.
    """
    records = deduplicate_activity(activity.select("activity_id", "user_id", "game", "behavior", "hours", "logged_at", "received_at"))
    return records.where(is_valid_play() & F.col("logged_at").isNotNull()).select("user_id", "game", "hours", "logged_at")


def score_outcomes(requests: DataFrame, activity: DataFrame, users: DataFrame, games: DataFrame, mean: float) -> DataFrame:
    """Each request's score with the user's last play of the game before it and the first one from then on.

    Columns: request_id, score, known, last_played_at, next_played_at; a time is null
    without such a play, or if the request lacks a name.
    """
    scored = with_prediction(requests.select("request_id", "user_id", "game", "requested_at"), users, games, mean, "_score")
    asked = scored.select(
        "user_id", "game", F.col("requested_at").alias("at"), F.lit(False).alias("is_play"),
        "request_id", F.coalesce("_score", F.lit(UNKNOWN_SCORE)).alias("score"), F.col("_known").alias("known"),
    )
    plays = plays_with_time(activity).select("user_id", "game", F.col("logged_at").alias("at"), F.lit(True).alias("is_play"))
    # Requests without a name match no play; their own ids spread them over all tasks.
    nameless = F.when(F.col("user_id").isNull() | F.col("game").isNull(), F.col("request_id"))
    pair = Window.partitionBy("user_id", "game", nameless)
    played_at = F.when(F.col("is_play"), F.col("at"))
    # At the same moment the request comes first, so that a play then counts as after it.
    timeline = asked.unionByName(plays, allowMissingColumns=True)
    placed = timeline.select(
        "request_id", "score", "known", "is_play",
        F.last(played_at, ignorenulls=True).over(pair.orderBy("at", "is_play").rowsBetween(Window.unboundedPreceding, 0)).alias("last_played_at"),
        F.last(played_at, ignorenulls=True).over(pair.orderBy(F.desc("at"), F.desc("is_play")).rowsBetween(Window.unboundedPreceding, 0)).alias("next_played_at"),
    )
    return placed.where(~F.col("is_play")).drop("is_play")
