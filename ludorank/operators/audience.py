"""How many users are active, and how many of them stay.

Active users of a day, week and month come from one small summary per day (a HyperLogLog
sketch of its user ids).  Summaries can be merged, so a new part of the log only adds to those of
the days that it touches, late records included, and the log is never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import utc_date
from ..sources import changelog
from .records import deduplicate_activity

SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("users", T.BinaryType())])
#: Binary logarithm of a summary's counters: a standard error of 0.8%, in 16 KB a day.
PRECISION = 14
#: Length of the longest window in days.
MONTH = 28
#: Batches between snapshots of the summaries, which bound what a read costs.
SNAPSHOT_EVERY = 30


def add_activity(spark: SparkSession, activity: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add a part of the log to the daily summaries.

    A batch that runs again replaces its own earlier attempt; rows that were added before
    change nothing.
    """
    seen = activity.where(F.col("user_id").isNotNull() & F.col("logged_at").isNotNull())
    # The sketch skips empty strings but not their hash.
    days = seen.groupBy(utc_date("logged_at").alias("day")).agg(F.hll_sketch_agg(F.xxhash64("user_id"), PRECISION).alias("users"))
    versions = changelog.read_versions(spark, table_dir, SUMMARY_SCHEMA, before=batch_id)
    if versions is not None:
        stored = changelog.current(versions, ["day"]).withColumnRenamed("users", "stored")
        days = days.join(stored, "day", "left").select("day", F.coalesce(F.hll_union("users", "stored"), "users").alias("users"))
    changelog.write_batch(days, table_dir, batch_id)
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        changelog.snapshot(spark, table_dir, SUMMARY_SCHEMA, ["day"], batch_id)


def _users_within(days: int) -> Column:
    """Estimated users of the summaries that are less than ``days`` old."""
    merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
    # A sketch that was merged is estimated from its counters alone, so the order of batches has no effect.
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(f"active_{days}d")


def rolling_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated users active on each day, and in the 7 and 28 days that end with it.

    Columns: day, active_1d, active_7d, active_28d.  Days run from the first to the last with
    an active user, without gaps.
    """
    summaries = changelog.read_current(spark, table_dir, SUMMARY_SCHEMA, ["day"])
    counted_on = summaries.select("users", "day", F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("age")).withColumn("day", F.date_add("day", F.col("age")))
    counts = counted_on.groupBy("day").agg(_users_within(1), _users_within(7), _users_within(MONTH))
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counts, "day", "left").na.fill(0)


def weekly_retention(activity: DataFrame) -> DataFrame:
    """How many of each week's new users are active in the weeks after.

    Weeks run from Monday to Sunday in UTC; a user is new in the first one with any record of
    theirs.  Columns: cohort_week, weeks_after, cohort_size, n_active, retention; one row per
    cohort and week up to the last week of the log.
    """
    records = deduplicate_activity(activity.select("activity_id", "user_id", "logged_at", "received_at"))
    active = records.where(F.col("user_id").isNotNull() & F.col("logged_at").isNotNull())
    weeks = active.select("user_id", F.trunc(utc_date("logged_at"), "week").alias("week")).distinct()
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    # From here on there is one row per pair of weeks at most.
    counts = since.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    weeks_after = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = counts.groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(F.struct(weeks_after, "n"))).alias("active"))
    newest = Window.partitionBy(F.lit(0))  # one row per week of the log
    cohorts = cohorts.withColumn("last", F.max(F.date_add("cohort_week", 7 * F.array_max(F.map_keys("active")))).over(newest))
    rows = cohorts.select("cohort_week", "active", F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_after"))
    size, n_active = F.col("active")[F.lit(0)], F.coalesce(F.try_element_at("active", F.col("weeks_after")), F.lit(0).cast("long"))
    return rows.select("cohort_week", "weeks_after", size.alias("cohort_size"), n_active.alias("n_active"), (n_active / size).alias("retention"))
