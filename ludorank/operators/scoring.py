"""Scoring with a biased matrix-factorization model.

``prediction = mean + user bias + game bias + dot(user factors, game factors)``,
never clipped.  Parameters are looked up with left equi-joins on the exact
key text.  The parameter tables grow with users and with the catalog, so no
broadcast is forced: adaptive execution broadcasts a side only after
measuring it, and otherwise runs a sort-merge join whose skewed partitions
(a popular title, a user asked about many times) it splits.

The model's global mean and factor count come from its one-row info table;
they are read as two scalars, which is all that reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import dot

# Score reported for a request whose user or game has no parameters.
UNKNOWN_SCORE = -1.0


@dataclass(frozen=True)
class ModelInfo:
    mean_rating: float
    n_factors: int


def model_info_scalars(info: DataFrame) -> ModelInfo:
    """The global mean and factor count of a model; the table must hold one row."""
    rows = info.select("mean_rating", "n_factors").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model info must hold exactly one row, found {len(rows)}")
    mean, k = rows[0]
    if mean is None or k is None:
        raise ValueError("model info lacks the mean rating or the factor count")
    return ModelInfo(float(mean), int(k))


def user_side(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.col("bias").alias("_u_bias"), F.col("factors").alias("_u_factors"))


def game_side(games: DataFrame) -> DataFrame:
    return games.select("game", F.col("bias").alias("_g_bias"), F.col("factors").alias("_g_factors"))


def with_prediction(pairs: DataFrame, users: DataFrame, games: DataFrame, mean: float, name: str = "predicted") -> DataFrame:
    """Add the model's prediction for each (user_id, game) row; null when a
    side has no parameters.  Also adds a boolean ``_known``."""
    joined = pairs.join(user_side(users), "user_id", "left").join(game_side(games), "game", "left")
    known = F.col("_u_bias").isNotNull() & F.col("_g_bias").isNotNull()
    prediction = F.lit(mean) + F.col("_u_bias") + F.col("_g_bias") + dot("_u_factors", "_g_factors")
    return joined.withColumn(name, F.when(known, prediction)).withColumn("_known", known)


def score_requests(requests: DataFrame, users: DataFrame, games: DataFrame, mean: float) -> DataFrame:
    """Score every request; -1 with ``known`` false when a name is unknown.

    Columns: request_id, user_id, game, score, known.
    """
    scored = with_prediction(requests.select("request_id", "user_id", "game"), users, games, mean, "_score")
    return scored.select(
        "request_id",
        "user_id",
        "game",
        F.coalesce(F.col("_score"), F.lit(UNKNOWN_SCORE)).alias("score"),
        F.col("_known").alias("known"),
    )


def residuals(
    ratings: DataFrame, users: DataFrame, games: DataFrame, mean: float, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Prediction and error of every rating; both null without parameters.

    Columns: user_id, game, rating, predicted, error, then the columns of
    ``ratings`` named in ``keep``.
    """
    scored = with_prediction(ratings, users, games, mean)
    return scored.select(
        "user_id", "game", "rating", "predicted", (F.col("rating") - F.col("predicted")).alias("error"), *keep
    )


def accuracy(errors: DataFrame, *group: str) -> DataFrame:
    """n_ratings, n_scored, mse and rmse of an ``error`` column (null error =
    not scored), per ``group`` columns or overall."""
    aggs = [
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("error").alias("n_scored"),
        F.avg(F.col("error") * F.col("error")).alias("mse"),
    ]
    grouped = errors.groupBy(*group).agg(*aggs) if group else errors.agg(*aggs)
    return grouped.withColumn("rmse", F.sqrt("mse"))
