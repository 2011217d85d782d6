"""A new model replaces the saved one only if it is better, and as a whole."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ludorank.plans import promotion


def contents(model):
    return [sorted(tuple(r) for r in table.collect()) for table in model]


def constant_model(spark, interactions, value):
    """Predicts ``value`` for everything; lacks the user with the smallest id."""
    side = lambda key: interactions.select(key).distinct().withColumns({"bias": F.lit(0.0), "factors": F.array(F.lit(0.0))})
    lacking = interactions.agg(F.min("user_id")).first()[0]
    info = spark.range(1).select(F.lit("constant").alias("model_id"), F.lit(value).alias("mean_rating"), F.lit(1).alias("n_factors"), F.current_timestamp().alias("trained_at"))
    return (side("user_id").where(F.col("user_id") != lacking), side("game"), info), lacking


def test_a_saved_model_without_common_users_or_finite_errors_loses_or_stays(spark):
    ratings = spark.createDataFrame([("a", "x", 3.0)], "user_id string, game string, rating double")
    info = spark.createDataFrame([(1.0, 1)], "mean_rating double, n_factors int")
    side = lambda key, name, bias: spark.createDataFrame([(name, bias, [0.0])], f"{key} string, bias double, factors array<double>")
    good = side("user_id", "a", 0.0), side("game", "x", 0.0), info
    assert promotion.compare_models(ratings, (side("user_id", "b", 0.0), *good[1:]), good) == (0, None, None)
    assert promotion.compare_models(ratings, (side("user_id", "a", float("inf")), *good[1:]), good) == (1, None, 2.0)
