"""Keeping a pair-totals table current with daily batches of new log records.

The totals live in a change-log table (one partition per batch, see
:mod:`ludorank.sources.changelog`) and every merged record id is remembered
in an id table partitioned the same way.  A batch

1. keeps its valid play records, once per record id;
2. drops ids merged by any earlier batch (an anti join with the id table),
   so redeliveries and a whole batch sent twice add nothing;
3. sums the new records per (user_id, game) with partial aggregation;
4. adds those sums to the current totals of the same pairs and writes the
   new versions of only those pairs.

Earlier ids and totals that the batch cannot concern are filtered out where they are
read, so that a day's merge shuffles about as much as the day brought, not the whole history.

A batch reads only earlier batches and overwrites only its own partitions,
so running the same batch id again after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from ..functions.expressions import is_valid_play, steady_hours
from ..sources import changelog

# Stored sums keep all their digits; only reads round them.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("n_records", T.LongType()),
    ]
)

IDS_SCHEMA = T.StructType([T.StructField("activity_id", T.LongType())])


# Batches between snapshots of the totals table (bounds the cost of reads).
SNAPSHOT_EVERY = 30
# Hashed keys are told apart by so many places, which bounds what is sent to every task.
_PLACES = 1 << 22


def probably_among(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys are in ``wanted``, and a few others."""
    place = F.pmod(F.xxhash64(*keys), F.lit(_PLACES)).alias("_place")
    places = wanted.select(place).distinct()
    return rows.select("*", place).join(F.broadcast(places), "_place", "left_semi").drop("_place")


def merge_batch(
    spark: SparkSession,
    records: DataFrame,
    table_dir: str,
    ids_dir: str,
    batch_id: int,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Upsert one batch of raw log records into the totals table."""
    valid = records.where(is_valid_play()).select("activity_id", "user_id", "game", "hours")
    once = valid.groupBy("activity_id").agg(F.min(F.struct("user_id", "game", "hours")).alias("_r")).select(
        "activity_id", "_r.user_id", "_r.game", "_r.hours"
    )
    once = workspace.materialize(once, "arrived")
    seen = changelog.read_versions(spark, ids_dir, IDS_SCHEMA, before=batch_id)
    if seen is not None:
        once = once.join(probably_among(seen.select("activity_id"), once, "activity_id"), "activity_id", "left_anti")
    changelog.write_batch(once.select("activity_id"), ids_dir, batch_id)
    fresh = changelog.read_versions(spark, ids_dir, IDS_SCHEMA).where(F.col(changelog.BATCH_COLUMN) == batch_id)
    delta = (
        once.join(fresh.select("activity_id"), "activity_id", "left_semi")
        .groupBy("user_id", "game")
        .agg(F.sum("hours").alias("_hours"), F.count(F.lit(1)).alias("_n"))
    )
    delta = workspace.materialize(delta, "delta")
    versions = changelog.read_versions(spark, table_dir, TOTALS_SCHEMA, before=batch_id)
    if versions is None:
        updated = delta.select("user_id", "game", F.col("_hours").alias("hours"), F.col("_n").alias("n_records"))
    else:
        earlier = probably_among(versions, delta, "user_id", "game").join(delta.select("user_id", "game"), ["user_id", "game"], "left_semi")
        prior = changelog.current(earlier, ["user_id", "game"])
        updated = delta.join(prior, ["user_id", "game"], "left").select(
            "user_id",
            "game",
            (F.coalesce(F.col("hours"), F.lit(0.0)) + F.col("_hours")).alias("hours"),
            (F.coalesce(F.col("n_records"), F.lit(0)) + F.col("_n")).alias("n_records"),
        )
    changelog.write_batch(updated, table_dir, batch_id)
    if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
        changelog.snapshot(spark, table_dir, TOTALS_SCHEMA, ["user_id", "game"], batch_id)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals, latest version of every pair: user_id, game,
    total_hours, n_records."""
    latest = changelog.read_current(spark, table_dir, TOTALS_SCHEMA, ["user_id", "game"])
    return latest.select("user_id", "game", steady_hours("hours").alias("total_hours"), "n_records")
