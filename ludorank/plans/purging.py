"""Deleting users who have long been inactive, and what is stored about them.

A user is inactive without a log record received and a request made since the cut-off, whatever
the record says; users that only the model knows are inactive, too.  Ids are compared exactly.
Nothing is changed in place: the job writes a new version of each table, which leaves out exactly
the rows of inactive users.  Rows without a user stay.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..sources.tables import read_activity, read_requests, read_table

INACTIVE_SINCE = datetime(2026, 4, 1, tzinfo=UTC)

INACTIVE_USERS_SQL = """
WITH seen AS (
  SELECT user_id, 1 AS activity, 0 AS request, false AS model, received_at AS seen_at FROM game_activity
  UNION ALL SELECT user_id, 0, 1, false, requested_at FROM score_requests
  UNION ALL SELECT user_id, 0, 0, true, NULL FROM user_params)
SELECT user_id, CAST(sum(activity) AS BIGINT) AS n_activity_rows, CAST(sum(request) AS BIGINT) AS n_requests, bool_or(model) AS in_model
FROM seen WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE seen_at >= TIMESTAMP '2026-04-01 00:00:00') = 0
"""


def inactive_users(activity: DataFrame, requests: DataFrame, users: DataFrame, since: datetime) -> DataFrame:
    """One row per user without a sign of life since ``since``.

    Columns: user_id, n_activity_rows, n_requests, in_model.  Every stored row counts, repeated ones too.
    """
    def seen(table: DataFrame, source: str, time: str | None) -> DataFrame:
        recent = F.coalesce(F.col(time) >= F.lit(since), F.lit(False)) if time else F.lit(False)
        return table.where(F.col("user_id").isNotNull()).select("user_id", F.lit(source).alias("source"), recent.alias("recent"))

    everywhere = seen(activity, "activity", "received_at").unionByName(seen(requests, "requests", "requested_at")).unionByName(seen(users, "model", None))
    found = everywhere.groupBy("user_id").agg(
        F.count_if(F.col("source") == "activity").alias("n_activity_rows"), F.count_if(F.col("source") == "requests").alias("n_requests"),
        F.max(F.col("source") == "model").alias("in_model"), F.max("recent").alias("recent"),
    )
    return found.where(~F.col("recent")).drop("recent")


def purge(activity: DataFrame, requests: DataFrame, users: DataFrame, root: str, since: datetime = INACTIVE_SINCE) -> DataFrame:
    """Write the three tables without inactive users, and the report of what is left out, to ``root``.

    The new versions are ``activity``, ``requests`` and ``users``; the report, which is also
    returned, is ``deleted``.  It is written first and decides what goes, so the figures
    always fit the tables.
    """
    inactive_users(activity, requests, users, since).write.mode("overwrite").parquet(f"{root}/deleted")
    deleted = activity.sparkSession.read.parquet(f"{root}/deleted")
    for name, table in (("activity", activity), ("requests", requests), ("users", users)):
        table.join(deleted.select("user_id"), "user_id", "left_anti").select(*table.columns).write.mode("overwrite").parquet(f"{root}/{name}")
    return deleted


def run_purge_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the log, the requests and the model's users of those inactive for three months."""
    users = read_table(spark, data_dir, "user_params")
    return purge(read_activity(spark, data_dir), read_requests(spark, data_dir), users, workspace.job_path(spark, "purge-inactive-users"))
