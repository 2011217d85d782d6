"""Checks of a stored model's tables before they are used for scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_finite


def _param_problems(params: DataFrame, side: str, key: str, n_factors: int | None) -> DataFrame:
    factors = F.col("factors")
    expected = F.lit(n_factors) if n_factors is not None else F.lit(None).cast("int")
    bad_element = F.exists(factors, lambda x: ~F.coalesce(is_finite(x), F.lit(False)))
    checks: list[tuple[str, Column]] = [
        ("null_key", F.col(key).isNull()),
        ("null_bias", F.col("bias").isNull()),
        ("non_finite_bias", F.col("bias").isNotNull() & ~is_finite("bias")),
        ("wrong_length", factors.isNull() | ~F.coalesce(F.size(factors) == expected, F.lit(False))),
        ("non_finite_factor", F.coalesce(bad_element, F.lit(False))),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    per_row = params.select(F.col(key).alias("key"), F.explode(problems).alias("problem"))
    duplicates = (
        params.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("key", F.lit("duplicate_key").alias("problem"))
    )
    return per_row.unionByName(duplicates).select(F.lit(side).alias("side"), "key", "problem")


def validate_model_tables(users: DataFrame, games: DataFrame, info: DataFrame) -> DataFrame:
    """One row per problem found: side ('user', 'game' or 'info'), key, problem.

    Parameter rows are checked for repeated or missing keys, missing or
    non-finite biases, factor arrays of the wrong length and non-finite
    elements; the info table must hold exactly one row with a finite mean.
    A clean model gives no rows.  The expected length is read from the info
    table as a scalar.
    """
    lengths = [r[0] for r in info.select("n_factors").distinct().limit(2).collect()]
    n_factors = lengths[0] if len(lengths) == 1 else None
    info_rows = info.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") != 1).select(
        F.lit("info").alias("side"), F.lit(None).cast("string").alias("key"), F.lit("info_rows").alias("problem")
    )
    bad_mean = info.where(~F.coalesce(is_finite("mean_rating"), F.lit(False))).select(
        F.lit("info").alias("side"), F.lit(None).cast("string").alias("key"), F.lit("bad_mean").alias("problem")
    )
    parts = [
        _param_problems(users, "user", "user_id", n_factors),
        _param_problems(games, "game", "game", n_factors),
        info_rows,
        bad_mean,
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
