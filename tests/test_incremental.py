"""Streaming jobs and the daily upsert on hand-built logs, with restarts."""

import datetime

import pytest
from pyspark.sql import functions as F

from ludorank.operators.engagement import game_engagement_summary
from ludorank.operators import merge
from ludorank.operators.merge import merge_batch, read_totals
from ludorank.operators.ratings import pair_totals
from ludorank.sources.tables import ACTIVITY_SCHEMA

DAY = datetime.timedelta(days=1)
T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)


def made_up_log(spark):
    """Records of three users; record 2 is redelivered two days later and
    record 5 arrives a month after it was logged; record 9 is not valid."""
    rows = [
        (1, "a", "x", "play", 2.0, "web", T0, T0),
        (2, "a", "y", "play", 4.0, "web", T0, T0 + datetime.timedelta(minutes=1)),
        (3, "b", "x", "play", 1.0, "web", T0 + DAY, T0 + DAY),
        (4, "b", "x", "purchase", 1.0, "web", T0 + DAY, T0 + DAY),
        (2, "a", "y", "play", 4.0, "web", T0, T0 + 2 * DAY),
        (5, "c", "z", "play", 3.0, "web", T0 - 30 * DAY, T0 + 3 * DAY),
        (6, "a", "x", "play", 8.0, "web", T0 + 3 * DAY, T0 + 3 * DAY),
        (7, "c", "z", "play", 1.5, "web", None, T0 + 4 * DAY),
        (9, "c", "z", "Play", 1.5, "web", T0 + 4 * DAY, T0 + 4 * DAY),
    ]
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def land(df, landing, lo, hi, part):
    df.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi))).coalesce(1).write.parquet(f"{landing}/part={part}")


def test_daily_merge_counts_each_record_once(spark, scratch_dir):
    log = made_up_log(spark)
    table, ids = f"{scratch_dir}/totals", f"{scratch_dir}/ids"
    day = F.to_date("received_at")
    merge_batch(spark, log.where(day < F.lit(T0.date() + DAY)), table, ids, 0)
    merge_batch(spark, log.where(day == F.lit(T0.date() + DAY)), table, ids, 1)
    merge_batch(spark, log.where(day == F.lit(T0.date() + 2 * DAY)), table, ids, 2)
    merge_batch(spark, log.where(day == F.lit(T0.date() + 2 * DAY)), table, ids, 2)  # a retried batch
    merge_batch(spark, log.where(day >= F.lit(T0.date() + 3 * DAY)), table, ids, 3)
    merge_batch(spark, log.where(day >= F.lit(T0.date() + 3 * DAY)), table, ids, 4)  # the same day sent twice
    got = sorted(tuple(r) for r in read_totals(spark, table).collect())
    assert got == sorted(tuple(r) for r in pair_totals(log).collect())


def test_a_merge_keeps_only_the_history_that_its_batch_concerns(spark):
    history = spark.range(200_000).withColumn("game", F.concat(F.lit("g"), F.col("id") % 7))
    batch = history.where("id % 1000 = 3")
    kept = {tuple(r) for r in merge.probably_among(history, batch, "id", "game").collect()}
    assert kept >= {tuple(r) for r in batch.collect()}
    assert len(kept) < 300


def test_merge_with_snapshots_equals_pair_totals(spark, scratch_dir):
    log = made_up_log(spark)
    table, ids = f"{scratch_dir}/totals", f"{scratch_dir}/ids"
    day = F.to_date("received_at")
    days = sorted({r[0] for r in log.select(day).collect()})
    for n, d in enumerate(days):
        merge_batch(spark, log.where(day == F.lit(d)), table, ids, n, snapshot_every=2)
    got = sorted(tuple(r) for r in read_totals(spark, table).collect())
    assert got == sorted(tuple(r) for r in pair_totals(log).collect())


def test_hours_of_any_size_merge_and_sum_up(spark, scratch_dir):
    sizes = [1e-7, 3e-7, 1e14, 2e14]
    rows = [(i, "a", "tiny" if h < 1 else "huge", "play", h, "web", T0, T0) for i, h in enumerate(sizes)]
    log = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    for batch in (0, 1):
        merge_batch(spark, log.where(F.col("activity_id") % 2 == batch), f"{scratch_dir}/totals", f"{scratch_dir}/ids", batch)
    merged = {r["game"]: r["total_hours"] for r in read_totals(spark, f"{scratch_dir}/totals").collect()}
    summed = {r["game"]: r["total_hours"] for r in game_engagement_summary(log).collect()}
    assert merged == summed == {"tiny": pytest.approx(4e-7, rel=1e-11), "huge": pytest.approx(3e14, rel=1e-11)}
