"""Parameters of new users and games against a least-squares solution for each of them."""

import numpy as np
import pytest

from ludorank.operators.extension import PENALTY, fit_new_entities


def literal_fit(known, rated, mean, size):
    """Least squares with a row for each rating and one for each penalised parameter."""
    x = np.array([[1.0, *known[other][1]] for other, _ in rated])
    y = np.array([rating - mean - known[other][0] for other, rating in rated])
    penalty = np.sqrt(PENALTY * len(rated)) * np.eye(size + 1)
    return np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([y, np.zeros(size + 1)]), rcond=None)[0]


def test_nothing_new_gives_no_rows(spark):
    users = spark.createDataFrame([("u", 0.0, [1.0])], "user_id string, bias double, factors array<double>")
    games = spark.createDataFrame([("g", 0.0, [1.0])], "game string, bias double, factors array<double>")
    ratings = spark.createDataFrame([("u", "g", 3.0), ("new", "new", 4.0)], "user_id string, game string, rating double")
    assert fit_new_entities(ratings, users, games, 5.0, 1).count() == 0
