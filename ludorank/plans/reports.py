"""Jobs that report on the raw behaviour log of a folder of tables.

Each ``run_*`` function takes a session and the folder holding
``game_activity.parquet`` and returns a DataFrame.  The ``*_SQL`` constants
state the same results as DuckDB statements over a view named
``game_activity``; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import workspace
from ..operators import audience, engagement, records, sittings, titles
from ..operators.ratings import implicit_ratings, pair_totals, user_activity_summary
from ..sources.tables import read_activity

# Valid play records (exact label 'play', finite positive hours, both keys),
# one row per record: its earliest valid delivery.
VALID_PLAY_RECORDS_SQL = """
SELECT activity_id, user_id, game, hours, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at, user_id, game, hours, logged_at) AS copy_no
  FROM game_activity
  WHERE behavior = 'play' AND hours > 0 AND isfinite(hours) AND user_id IS NOT NULL AND game IS NOT NULL)
WHERE copy_no = 1
"""

_VALID_SQL = VALID_PLAY_RECORDS_SQL

DEDUPLICATED_ACTIVITY_SQL = """
SELECT activity_id, user_id, game, behavior, hours, platform, logged_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at) AS copy_no
  FROM game_activity)
WHERE copy_no = 1
"""

REJECTED_PLAY_RECORDS_SQL = """
WITH candidates AS (
  SELECT activity_id, received_at, user_id, game, hours,
    CASE WHEN NOT isfinite(hours) THEN 'non_finite_hours'
         WHEN user_id IS NULL THEN 'null_user'
         WHEN game IS NULL THEN 'null_game' END AS reason
  FROM game_activity
  WHERE behavior = 'play' AND (isnan(hours) OR hours > 0)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at, user_id, game, hours) AS copy_no,
         count(*) FILTER (WHERE reason IS NULL) OVER (PARTITION BY activity_id) AS n_valid
  FROM candidates)
SELECT activity_id, user_id, game, hours, reason FROM ranked WHERE copy_no = 1 AND n_valid = 0
"""

PAIR_TOTALS_SQL = f"""
WITH valid AS ({_VALID_SQL})
SELECT user_id, game, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total_hours, count(*) AS n_records
FROM valid GROUP BY user_id, game
"""

IMPLICIT_RATINGS_SQL = f"""
WITH valid AS ({_VALID_SQL}),
pairs AS (SELECT user_id, game, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total_hours FROM valid GROUP BY user_id, game)
SELECT user_id, game, total_hours,
       max(total_hours) OVER (PARTITION BY user_id) AS user_max_hours,
       (total_hours / max(total_hours) OVER (PARTITION BY user_id)) * 10.0 AS rating
FROM pairs
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH valid AS ({_VALID_SQL}),
pairs AS (SELECT user_id, game, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total FROM valid GROUP BY user_id, game)
SELECT user_id, count(*) AS n_games, max(total) AS max_hours, CAST(sum(CAST(round(total * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total_hours,
       count(*) >= 5 AS is_active
FROM pairs GROUP BY user_id
"""

GAME_ENGAGEMENT_SUMMARY_SQL = """
WITH rec AS (
  SELECT DISTINCT activity_id, user_id, game, behavior, hours,
         coalesce(behavior = 'play' AND hours > 0 AND isfinite(hours) AND user_id IS NOT NULL, false) AS valid
  FROM game_activity WHERE game IS NOT NULL)
SELECT game,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'purchase') AS n_owners,
       count(DISTINCT user_id) FILTER (WHERE valid) AS n_players,
       count(*) FILTER (WHERE valid) AS n_sessions,
       CAST(coalesce(sum(CASE WHEN valid THEN CAST(round(hours * 1000000) AS BIGINT) END), 0) AS DOUBLE)
           / CAST(1000000 AS DOUBLE) AS total_hours
FROM rec GROUP BY game
"""

LATE_ACTIVITY_SHARE_SQL = """
WITH rec AS (
  SELECT activity_id, received_at, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at, logged_at) AS copy_no
    FROM game_activity)
  WHERE copy_no = 1)
SELECT CAST(received_at AS DATE) AS day,
       count(*) AS n_records,
       count(*) FILTER (WHERE logged_at < received_at - INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE logged_at > received_at) AS n_ahead,
       count(*) FILTER (WHERE logged_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE logged_at < received_at - INTERVAL 1 HOUR) / count(*) AS late_share
FROM rec GROUP BY 1
"""

USER_HISTORY_SUMMARY_SQL = f"""
WITH rec AS ({DEDUPLICATED_ACTIVITY_SQL})
SELECT user_id, min(logged_at) AS first_activity, max(logged_at) AS last_activity,
       count(DISTINCT CAST(logged_at AS DATE)) AS active_days,
       count(*) FILTER (WHERE behavior = 'play' AND hours > 0 AND isfinite(hours) AND game IS NOT NULL) AS n_sessions
FROM rec WHERE user_id IS NOT NULL GROUP BY user_id
"""

DAILY_PLAYTIME_SQL = f"""
WITH valid AS ({_VALID_SQL})
SELECT game, CAST(logged_at AS DATE) AS day, count(*) AS n_sessions, CAST(sum(CAST(round(hours * 1000000) AS BIGINT)) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS total_hours
FROM valid WHERE logged_at IS NOT NULL GROUP BY game, CAST(logged_at AS DATE)
"""

PLAY_SESSIONS_SQL = f"""
WITH plays AS (
  SELECT user_id, game, hours, epoch_us(logged_at) AS stop,
         epoch_us(logged_at) - TRY_CAST(round(hours * 3600000000) AS BIGINT) AS start
  FROM ({DEDUPLICATED_ACTIVITY_SQL})
  WHERE behavior = 'play' AND hours > 0 AND isfinite(hours) AND user_id IS NOT NULL AND game IS NOT NULL AND logged_at IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN start - max(stop) OVER (PARTITION BY user_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 1800000000
                 THEN 0 ELSE 1 END AS opens
  FROM plays WHERE start >= 0),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start) AS session FROM marked)
SELECT user_id, make_timestamp(min(start)) AS started_at, make_timestamp(max(stop)) AS ended_at,
       count(*) AS n_plays, count(DISTINCT game) AS n_games, sum(hours) AS played_hours
FROM numbered GROUP BY user_id, session
"""

WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', logged_at) AS DATE) AS week
  FROM ({DEDUPLICATED_ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND logged_at IS NOT NULL),
since AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort FROM weeks),
counts AS (SELECT cohort, week, count(*) AS n FROM since GROUP BY cohort, week),
calendar AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weeks)
SELECT c.cohort AS cohort_week, CAST((k.week - c.cohort) // 7 AS INTEGER) AS weeks_after, c.n AS cohort_size,
       coalesce(a.n, 0) AS n_active, coalesce(a.n, 0) / c.n AS retention
FROM counts c JOIN calendar k ON k.week >= c.cohort LEFT JOIN counts a ON a.cohort = c.cohort AND a.week = k.week
WHERE c.week = c.cohort
"""


def run_valid_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_play_records(read_activity(spark, data_dir))


def run_deduplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.deduplicate_activity(read_activity(spark, data_dir))


def run_quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected play records to the quarantine table and return it."""
    path = workspace.job_path(spark, "quarantine")
    records.rejected_play_records(read_activity(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_totals(read_activity(spark, data_dir))


def run_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return implicit_ratings(pair_totals(read_activity(spark, data_dir)))


def run_user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_summary(pair_totals(read_activity(spark, data_dir)))


def run_game_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.game_engagement_summary(read_activity(spark, data_dir))


def run_user_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.user_history_summary(read_activity(spark, data_dir))


def run_late_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.late_activity_share(read_activity(spark, data_dir))


def run_approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.approx_distinct_players(read_activity(spark, data_dir))


def run_approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.approx_hours_quantiles(read_activity(spark, data_dir))


def run_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.clean_titles(read_activity(spark, data_dir))


def run_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous sessions of every user, to measure real time at the screen."""
    return sittings.play_sessions(read_activity(spark, data_dir))


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new users who are still active in later weeks."""
    return audience.weekly_retention(read_activity(spark, data_dir))


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, from daily summaries of the whole log."""
    summaries = workspace.job_path(spark, "daily-users")
    audience.add_activity(spark, read_activity(spark, data_dir), summaries, 0)
    return audience.rolling_active_users(spark, summaries)
