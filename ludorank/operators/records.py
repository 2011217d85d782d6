"""Record-level operators on the raw behaviour log.

A record is identified by ``activity_id``.  The sender may deliver a record
more than once: whole-row copies, or redeliveries that differ only in a later
``received_at``.  Every operator here counts a record once and takes its
values from its earliest delivery.  Where a report only concerns valid play
records, the validity filter runs first (so it reaches the Parquet scan) and
the earliest valid delivery supplies the values; when all deliveries agree,
as the sender promises, both readings are the same.

Deduplication is an aggregation keyed by the record id, so Spark runs it as a
partial (map-side) aggregate followed by a shuffle: copies that sit in the same
input partition collapse before they cross the network, which also defuses a
record id that is repeated very many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_finite, is_play_candidate, is_valid_play


def deduplicate_activity(activity: DataFrame) -> DataFrame:
    """One row per ``activity_id`` with the record's values and its earliest
    ``received_at``.  Nothing else is filtered.

    The minimum of a struct led by ``received_at`` picks the earliest copy and,
    among equal times, a fixed one, so the result does not depend on the order
    in which copies arrive.
    """
    others = [c for c in activity.columns if c not in ("activity_id", "received_at")]
    first = (
        activity.groupBy("activity_id")
        .agg(F.min(F.struct("received_at", *others)).alias("_r"))
    )
    return first.select("activity_id", *[F.col(f"_r.{c}").alias(c) for c in others], F.col("_r.received_at").alias("received_at"))


def valid_play_records(activity: DataFrame) -> DataFrame:
    """Play records with a positive finite amount and both keys, once per record.

    Columns: activity_id, user_id, game, hours, logged_at.  The validity
    predicate is applied before the shuffle and reaches the Parquet scan.
    """
    valid = activity.where(is_valid_play()).select("activity_id", "user_id", "game", "hours", "logged_at", "received_at")
    once = valid.groupBy("activity_id").agg(
        F.min(F.struct("received_at", "user_id", "game", "hours", "logged_at")).alias("_r")
    )
    return once.select("activity_id", "_r.user_id", "_r.game", "_r.hours", "_r.logged_at")


def rejected_play_records(activity: DataFrame) -> DataFrame:
    """Play records that pass the engagement filter but cannot be rated.

    A candidate has behaviour ``play`` and hours above zero, NaN and +infinity
    included.  The reason is ``non_finite_hours``, else ``null_user``, else
    ``null_game``; a record with any valid delivery gives no row, otherwise
    its earliest delivery is listed.
    Columns: activity_id, user_id, game, hours, reason.
    """
    reason = (
        F.when(~is_finite("hours"), F.lit("non_finite_hours"))
        .when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("game").isNull(), F.lit("null_game"))
    )
    candidates = activity.where(is_play_candidate()).select(
        "activity_id", "received_at", "user_id", "game", "hours", reason.alias("reason")
    )
    once = candidates.groupBy("activity_id").agg(
        F.count("reason").alias("_bad"),
        F.count(F.lit(1)).alias("_all"),
        F.min(F.struct("received_at", "user_id", "game", "hours", "reason")).alias("_r"),
    )
    return once.where(F.col("_bad") == F.col("_all")).select(
        "activity_id", "_r.user_id", "_r.game", "_r.hours", "_r.reason"
    )
