"""From valid play records to implicit per-user ratings.

The plan is skew-aware.  The log is first reduced to one row per
(user, game, record) and then to one row per (user, game) pair; both steps
are aggregations with map-side partial aggregation, so a hot title, a hot
user or a record copied many times is collapsed before any shuffle.  Only the
pair table, whose per-user size is bounded by the catalog, is shuffled by
user for the per-user windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import exact_hours_sum, is_valid_play

# Ratings are scaled into (0, RATING_SCALE].
RATING_SCALE = 10.0
# Users need at least this many rated games to be kept.
MIN_ITEMS_PER_USER = 5


def pair_totals(activity: DataFrame) -> DataFrame:
    """Hours and record count per (user_id, game) over valid play records,
    each record counted once; hours are summed exactly, so a total does not
    depend on the partitioning.  Columns: user_id, game, total_hours, n_records."""
    valid = activity.where(is_valid_play()).select("user_id", "game", "activity_id", "hours")
    once = valid.groupBy("user_id", "game", "activity_id").agg(F.max("hours").alias("hours"))
    return once.groupBy("user_id", "game").agg(
        exact_hours_sum("hours").alias("total_hours"), F.count(F.lit(1)).alias("n_records")
    )


def scaled_rating(scale: float = RATING_SCALE) -> Column:
    """``(total_hours / user_max_hours) * scale``, in that order."""
    return (F.col("total_hours") / F.col("user_max_hours")) * F.lit(float(scale))


def implicit_ratings(pairs: DataFrame, scale: float = RATING_SCALE) -> DataFrame:
    """Scale each pair total by its user's largest pair total into (0, scale].

    ``rating = (total_hours / user_max_hours) * scale``, in that order, so every
    user has at least one rating of exactly ``scale``.
    Columns: user_id, game, total_hours, user_max_hours, rating.
    """
    by_user = Window.partitionBy("user_id")
    return pairs.select(
        "user_id",
        "game",
        "total_hours",
        F.max("total_hours").over(by_user).alias("user_max_hours"),
    ).withColumn("rating", scaled_rating(scale))


def item_counts(pairs: DataFrame) -> DataFrame:
    """Attach to each pair its user's number of rated games (a window over the
    user partitioning).  Columns: user_id, game, total_hours, n_games."""
    return pairs.select(
        "user_id", "game", "total_hours", F.count("game").over(Window.partitionBy("user_id")).alias("n_games")
    )


def user_activity_summary(pairs: DataFrame, min_items: int = MIN_ITEMS_PER_USER) -> DataFrame:
    """Per-user figures that decide the activity filter.

    Columns: user_id, n_games, max_hours, total_hours, is_active.
    """
    return pairs.groupBy("user_id").agg(
        F.count("game").alias("n_games"),
        F.max("total_hours").alias("max_hours"),
        exact_hours_sum("total_hours").alias("total_hours"),
    ).withColumn("is_active", F.col("n_games") >= F.lit(min_items))


def active_ratings(
    pairs: DataFrame, min_items: int = MIN_ITEMS_PER_USER, scale: float = RATING_SCALE
) -> DataFrame:
    """Ratings of users with at least ``min_items`` rated games.

    Both per-user figures come from windows over the same user partitioning,
    so the activity filter costs no extra shuffle.
    Columns: user_id, game, rating.
    """
    by_user = Window.partitionBy("user_id")
    return (
        pairs.select(
            "user_id",
            "game",
            "total_hours",
            F.max("total_hours").over(by_user).alias("_user_max"),
            F.count("game").over(by_user).alias("_n_items"),
        )
        .where(F.col("_n_items") >= F.lit(min_items))
        .select("user_id", "game", ((F.col("total_hours") / F.col("_user_max")) * F.lit(float(scale))).alias("rating"))
    )
