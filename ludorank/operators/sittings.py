"""Continuous sessions from overlapping and adjacent plays.

The log notes when a play ended and how long it took.  Plays of one user are merged into a
session as long as the breaks between them are short, whatever the games.

Merging runs twice: first within each UTC day on which plays start, then over the merged parts
of a user.  A day holds 48 parts of a user at most, because a longer break than half an hour
lies between two of them, so even a user with a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import exact_hours_sum
from .outcomes import plays_with_time

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
#: Plays with a longer break between them are in different sessions.
LONGEST_BREAK = MICROS_PER_HOUR // 2


def _numbered(intervals: DataFrame, *keys: str) -> DataFrame:
    """The intervals with ``part``, which counts up at every long break within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - reached > LONGEST_BREAK, F.lit(True)).cast("int")
    return intervals.withColumn("opens", opens).withColumn("part", F.sum("opens").over(in_order))


def play_sessions(activity: DataFrame) -> DataFrame:
    """One row per session.

    Columns: user_id, started_at, ended_at, n_plays, n_games, played_hours.  Where plays
    overlap, ``played_hours`` exceeds the length of the session.  Plays that would start before
    1970 are left out.
    """
    stop, length = F.unix_micros("logged_at"), F.round(F.col("hours") * MICROS_PER_HOUR)
    plays = plays_with_time(activity).where(length <= stop).select("user_id", "game", "hours", (stop - length.cast("long")).alias("start"), stop.alias("stop"))
    of_day = _numbered(plays.withColumn("day", F.floor(F.col("start") / MICROS_PER_DAY)), "user_id", "day")
    span = F.min("start").alias("start"), F.max("stop").alias("stop")
    parts = of_day.groupBy("user_id", "day", "part").agg(*span, F.count(F.lit(1)).alias("plays"), F.collect_set("game").alias("games"), F.sum("hours").alias("hours"))
    sessions = _numbered(parts.drop("part"), "user_id").groupBy("user_id", "part").agg(
        *span, F.sum("plays").alias("n_plays"), F.array_distinct(F.flatten(F.collect_set("games"))).alias("games"), exact_hours_sum("hours").alias("played_hours"),
    )
    return sessions.select(
        "user_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("stop").alias("ended_at"),
        "n_plays", F.size("games").cast("long").alias("n_games"), "played_hours",
    )
