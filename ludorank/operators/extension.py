"""Parameters for users and games that a saved model lacks.

The saved side of the model stays fixed.  A new user's bias and factors are then the
solution of a small least-squares problem over the user's ratings of known games, and
likewise for a new game.  Its normal equations are plain sums over ratings, so Spark adds
them up before and after the shuffle and a title with very many ratings costs one row a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .factors import GAME, USER
from .scoring import game_side, user_side

#: Weight of the squared parameters, once for each rating.
PENALTY = 0.02


def _solve(batches: Iterator[pa.RecordBatch], size: int, penalty: float) -> Iterator[pa.RecordBatch]:
    """Bias and factors from the sums of each row: the upper triangle of the matrix, then the right side."""
    upper = np.triu_indices(size)
    for batch in batches:
        n = batch.column("n_ratings").to_numpy()
        sums = batch.column("sums").flatten().to_numpy().reshape(len(n), -1)
        matrix = np.zeros((len(n), size, size))
        matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
        matrix += penalty * n[:, None, None] * np.eye(size)
        found = np.linalg.solve(matrix, sums[:, len(upper[0]) :, None])[:, :, 0]
        factors = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * (size - 1), pa.int32()), pa.array(found[:, 1:].ravel()))
        yield pa.record_batch([batch.column("side"), batch.column("key"), batch.column("n_ratings"), pa.array(found[:, 0]), factors], names=["side", "key", "n_ratings", "bias", "factors"])


def fit_new_entities(ratings: DataFrame, users: DataFrame, games: DataFrame, mean: float, n_factors: int, penalty: float = PENALTY) -> DataFrame:
    """One row per rated user or game without saved parameters that has a rating with known other side.

    Minimises the squared errors plus, for each rating, ``penalty`` times the squared bias
    and factors.  Columns: side, key, n_ratings, bias, factors.
    """
    joined = ratings.select("user_id", "game", "rating").join(user_side(users), "user_id", "left").join(game_side(games), "game", "left")
    new_user = F.col("_u_bias").isNull()
    usable = joined.where(new_user != F.col("_g_bias").isNull()).select(
        F.when(new_user, USER).otherwise(GAME).alias("side"),
        F.when(new_user, F.col("user_id")).otherwise(F.col("game")).alias("key"),
        F.concat(F.array(F.lit(1.0)), F.coalesce("_g_factors", "_u_factors")).alias("x"),
        (F.col("rating") - F.lit(mean) - F.coalesce("_g_bias", "_u_bias")).alias("y"),
    )
    x = [F.col("x")[k] for k in range(n_factors + 1)]
    products = [x[i] * x[j] for i in range(len(x)) for j in range(i, len(x))] + [a * F.col("y") for a in x]
    totals = usable.groupBy("side", "key").agg(F.count(F.lit(1)).alias("n_ratings"), *(F.sum(p).alias(f"_{k}") for k, p in enumerate(products)))
    sums = totals.select("side", "key", "n_ratings", F.array(*(f"_{k}" for k in range(len(products)))).alias("sums"))
    return sums.mapInArrow(lambda batches: _solve(batches, n_factors + 1, penalty), "side string, key string, n_ratings long, bias double, factors array<double>")
