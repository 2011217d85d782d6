"""Preparation on hand-built logs: ratings, activity filter, ids and split."""

import datetime
import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from ludorank.operators.ratings import implicit_ratings, pair_totals
from ludorank.operators.splitting import holdout_split, split_partition
from ludorank.plans.preparation import prepare_interactions, split_ratings
from ludorank.sources.tables import ACTIVITY_SCHEMA, read_activity

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)


def log(spark, rows):
    """Build a behaviour log from (user, game, behavior, hours) tuples; each
    row is its own record unless an id is given as a fifth element."""
    full = []
    for n, r in enumerate(rows):
        user, game, behavior, hours = r[:4]
        rid = r[4] if len(r) > 4 else n
        full.append((rid, user, game, behavior, hours, "desktop", T0, T0 + datetime.timedelta(seconds=n)))
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)


# A made-up log for the test, with one row for each edge case.
EDGE_LOG = [
    # user a: g1 twice (two records), ratings 10, 5, 2.5, 1.25, 0.625
    ("a", "g1", "play", 10.0), ("a", "g1", "play", 10.0), ("a", "g2", "play", 10.0),
    ("a", "g3", "play", 5.0), ("a", "g4", "play", 2.5), ("a", "g5", "play", 1.25),
    # rows the engagement filter drops
    ("a", "g1", "play", -5.0), ("a", "g6", "purchase", 1.0), ("a", "g7", "play", 0.0),
    ("a", "g8", "play", None), ("a", "g9", "Play", 3.0), ("a", "g9", "play ", 3.0),
    ("a", "g9", "play", float("nan")), ("a", "g9", "play", float("inf")), (None, "g9", "play", 1.0),
    ("a", None, "play", 1.0),
    # user b: five rows but four games, so inactive
    ("b", "g1", "play", 1.0), ("b", "g2", "play", 1.0), ("b", "g3", "play", 1.0), ("b", "g4", "play", 1.0),
    ("b", "g1", "play", 1.0),
    # user c: six games of equal time
    ("c", "g2", "play", 3.0), ("c", "g3", "play", 3.0), ("c", "g4", "play", 3.0),
    ("c", "g5", "play", 3.0), ("c", "g6", "play", 3.0), ("c", "g7", "play", 3.0),
]


@pytest.mark.parametrize(
    "n, n_train, n_val", [(1, 0, 1), (2, 1, 1), (3, 2, 1), (5, 4, 1), (6, 4, 2), (10, 8, 2), (11, 8, 3), (15, 12, 3), (25, 20, 5)]
)
def test_split_sizes(spark, n, n_train, n_val):
    ratings = spark.createDataFrame([("u", f"g{i}", 1.0) for i in range(n)], "user_id string, game string, rating double")
    labels = [r["dataset"] for r in holdout_split(ratings).collect()]
    assert labels.count("train") == n_train and labels.count("val") == n_val
    assert n_val == math.ceil(0.2 * n)


def test_split_does_not_depend_on_layout_and_follows_the_seed(spark, small_dir):
    activity = read_activity(spark, small_dir)
    a = {(r[0], r[1]): r[2] for r in split_ratings(activity).select("user_id", "game", "dataset").collect()}
    shuffled = activity.repartition(7, "hours").sortWithinPartitions(F.rand(3))
    b = {(r[0], r[1]): r[2] for r in split_ratings(shuffled).select("user_id", "game", "dataset").collect()}
    assert a == b
    from ludorank.plans.preparation import PreparationSettings

    c = {
        (r[0], r[1]): r[2]
        for r in split_ratings(activity, PreparationSettings(seed=7)).select("user_id", "game", "dataset").collect()
    }
    assert a.keys() == c.keys() and a != c


def test_ids_agree_with_string_indexer(spark, small_dir):
    split = split_ratings(read_activity(spark, small_dir))
    ours = prepare_interactions(read_activity(spark, small_dir))
    for column, index in (("user_id", "user_index"), ("game", "game_index")):
        fitted = StringIndexer(inputCol=column, outputCol="_ix").fit(split).transform(split)
        expected = {r[0]: int(r[1]) for r in fitted.select(column, "_ix").distinct().collect()}
        got = {r[0]: r[1] for r in ours.select(column, index).distinct().collect()}
        assert got == expected


@pytest.mark.parametrize("hours", [1e-7, 1.0, 1e14])
def test_hours_of_any_size_are_rated(spark, hours):
    rows = [(1, "u", "a", hours), (2, "u", "a", hours), (3, "u", "b", 2 * hours), (4, "u", "c", hours)]
    log = spark.createDataFrame(rows, "activity_id long, user_id string, game string, hours double").withColumn("behavior", F.lit("play"))
    rated = {r["game"]: (r["total_hours"], r["rating"]) for r in implicit_ratings(pair_totals(log)).collect()}
    assert rated == {"a": (2 * hours, 10.0), "b": (2 * hours, 10.0), "c": (hours, 5.0)}


def test_bad_split_label_fails(spark):
    df = spark.createDataFrame([(0, 0, "u", "g", "test", 1.0)], "user_index int, game_index int, user_id string, game string, dataset string, rating double")
    train, _ = split_partition(df)
    with pytest.raises(Exception, match="invalid split label"):
        train.collect()
