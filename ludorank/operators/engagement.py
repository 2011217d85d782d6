"""Engagement and ingestion reports over the raw behaviour log.

Each report counts a record (an ``activity_id``) once.  Where only distinct
users matter, copies cannot change the answer and the report skips the
record-level step.  Every aggregation is staged so that partial aggregates
run before each shuffle; a title holding a large share of the log therefore
never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import PURCHASE, exact_hours_sum, is_valid_play, utc_date
from .records import deduplicate_activity

# Relative standard deviation asked of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01
# Accuracy parameter of Spark's quantile sketch; rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def game_engagement_summary(activity: DataFrame) -> DataFrame:
    """Per title: owners, players, valid sessions and hours played.

    One row per non-null title seen in any record.  Staged as record ->
    (title, user) -> title, each stage a partial-then-final aggregate, so no
    distinct aggregate (and no row expansion) is needed.
    Columns: game, n_owners, n_players, n_sessions, total_hours.
    """
    valid = is_valid_play()
    per_record = (
        activity.where(F.col("game").isNotNull())
        .select(
            "game",
            "user_id",
            "activity_id",
            (F.col("behavior") == F.lit(PURCHASE)).alias("is_purchase"),
            F.coalesce(valid, F.lit(False)).alias("is_valid"),
            "hours",
        )
        .groupBy("game", "user_id", "activity_id")
        .agg(
            F.max("is_purchase").alias("is_purchase"),
            F.max("is_valid").alias("is_valid"),
            F.max(F.when(F.col("is_valid"), F.col("hours"))).alias("valid_hours"),
        )
    )
    per_user = per_record.groupBy("game", "user_id").agg(
        F.max("is_purchase").alias("owns"),
        F.max("is_valid").alias("plays"),
        F.count_if("is_valid").alias("sessions"),
        F.sum("valid_hours").alias("hours"),
    )
    return per_user.groupBy("game").agg(
        F.count_if(F.col("owns") & F.col("user_id").isNotNull()).alias("n_owners"),
        F.count_if(F.col("plays")).alias("n_players"),
        F.sum("sessions").cast("long").alias("n_sessions"),
        F.coalesce(exact_hours_sum("hours"), F.lit(0.0)).alias("total_hours"),
    )


def user_history_summary(activity: DataFrame) -> DataFrame:
    """Per user: first and last activity, active UTC days and valid play sessions.

    Records of any behaviour count as activity; those without ``logged_at`` only add
    sessions.  Days are grouped first, so no distinct aggregate is needed.
    Columns: user_id, first_activity, last_activity, active_days, n_sessions.
    """
    records = deduplicate_activity(activity.select("activity_id", "user_id", "game", "behavior", "hours", "logged_at", "received_at"))
    per_day = (
        records.where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("logged_at").alias("day"))
        .agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"), F.count_if(is_valid_play()).alias("sessions"))
    )
    return per_day.groupBy("user_id").agg(
        F.min("first").alias("first_activity"),
        F.max("last").alias("last_activity"),
        F.count("day").alias("active_days"),
        F.sum("sessions").alias("n_sessions"),
    )


def late_activity_share(activity: DataFrame) -> DataFrame:
    """Ingestion lateness per UTC arrival day.

    A record counts once, on the day of its earliest ``received_at``.  Late
    means logged more than one hour before arrival; ahead means logged after
    arrival.  Columns: day, n_records, n_late, n_ahead, n_no_time, late_share.
    """
    records = activity.groupBy("activity_id").agg(F.min(F.struct("received_at", "logged_at")).alias("_r")).select(
        "_r.received_at", "_r.logged_at"
    )
    logged = F.col("logged_at")
    received = F.col("received_at")
    late = logged < received - F.expr("INTERVAL 1 HOUR")
    return (
        records.groupBy(utc_date(received).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(late).alias("n_late"),
            F.count_if(logged > received).alias("n_ahead"),
            F.count_if(logged.isNull()).alias("n_no_time"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_records"))
    )


def approx_distinct_players(activity: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct players per title with a mergeable HyperLogLog++ sketch.

    Copies of a record carry the same user, so no deduplication is needed.
    Columns: game, players_estimate.
    """
    return (
        activity.where(is_valid_play())
        .groupBy("game")
        .agg(F.approx_count_distinct("user_id", rsd).alias("players_estimate"))
    )


def approx_hours_quantiles(activity: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact session count and sketched median and 90th percentile of hours per title.

    Each record is counted once (record-level partial aggregate first); the
    quantiles come from Spark's mergeable quantile sketch and are always one
    of the title's own values.  Columns: game, n_sessions, p50_hours, p90_hours.
    """
    once = (
        activity.where(is_valid_play())
        .groupBy("game", "activity_id")
        .agg(F.max("hours").alias("hours"))
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return once.groupBy("game").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q")).select(
        "game", "n_sessions", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")
    )
