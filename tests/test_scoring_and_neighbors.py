"""Scoring rules, top-k searches against brute force, and sketch accuracy."""

import math

import numpy as np
import pytest

from ludorank.operators.engagement import approx_distinct_players, approx_hours_quantiles
from ludorank.operators.indexing import resolve_ids
from ludorank.operators.records import valid_play_records
from ludorank.operators.scoring import score_requests
from ludorank.sources.tables import read_activity

USERS = "user_id string, bias double, factors array<double>"
GAMES = "game string, bias double, factors array<double>"


def test_scores_and_unknown_names(spark):
    # a made-up two-user, two-game model and requests with near-miss names
    users = spark.createDataFrame([("u1", 0.5, [1.0, 2.0]), ("u2", -6.0, [0.0, 0.0])], USERS)
    games = spark.createDataFrame([("g1", -0.25, [0.5, -1.0]), ("g2", 0.0, [0.0, 0.0])], GAMES)
    requests = spark.createDataFrame(
        [(1, "u1", "g1"), (2, "u1", "G1"), (3, " u1", "g1"), (4, None, "g1"), (5, "u1", None), (6, "u2", "g2"), (7, "u1", "g1")],
        "request_id long, user_id string, game string",
    )
    got = {r["request_id"]: (r["score"], r["known"]) for r in score_requests(requests, users, games, 5.0).collect()}
    assert got[1] == (pytest.approx(3.75), True) and got[7] == got[1]
    for rid in (2, 3, 4, 5):
        assert got[rid] == (-1.0, False)
    assert got[6] == (-1.0, True)  # a real score of exactly -1 stays known


def test_resolve_ids_needs_both_names(spark):
    # made-up requests and vocabularies
    requests = spark.createDataFrame([(1, "a", "x"), (2, "a", "zz"), (3, None, "x"), (4, "b", "y")], "request_id long, user_id string, game string")
    users = spark.createDataFrame([("a", 0), ("b", 1)], "user_id string, user_index int")
    games = spark.createDataFrame([("x", 0), ("y", 1)], "game string, game_index int")
    got = {r[0]: (r[1], r[2]) for r in resolve_ids(requests, users, games).collect()}
    assert got == {1: (0, 0), 2: (None, None), 3: (None, None), 4: (1, 1)}


def made_up_model(spark, n_users=40, n_games=90, k=3, seed=1):
    """A random model with deliberate score ties (repeated game vectors)."""
    rng = np.random.default_rng(seed)
    users = [(f"u{i:02d}", float(rng.normal()), [float(x) for x in rng.normal(size=k)]) for i in range(n_users)]
    games = []
    for j in range(n_games):
        if j % 10 == 9:
            bias, vec = games[j - 1][1], games[j - 1][2]  # an exact tie with the previous game
        else:
            bias, vec = float(rng.normal()), [float(x) for x in rng.normal(size=k)]
        games.append((f"g{j:03d}", bias, vec))
    games.append(("gzero", 0.0, [0.0] * k))
    rated = [(u[0], games[(i * 7 + d) % n_games][0]) for i, u in enumerate(users) for d in range(3)]
    return users, games, rated


def brute_recommend(users, games, rated, mean, k):
    rated = set(rated)
    out = {}
    for u, bu, p in users:
        scored = [(mean + bu + bg + sum(a * b for a, b in zip(p, q)), g) for g, bg, q in games if (u, g) not in rated]
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[u] = scored[:k]
    return out


def test_sketches_stay_within_tolerance(spark, medium_dir):
    activity = read_activity(spark, medium_dir)
    records = valid_play_records(activity).toPandas()
    exact_players = records.groupby("game")["user_id"].nunique()
    est = {r[0]: r[1] for r in approx_distinct_players(activity).collect()}
    assert set(est) == set(exact_players.index)
    for game, n in exact_players.items():
        assert abs(est[game] - n) <= max(0.05 * n, 1)
    quantiles = {r[0]: r for r in approx_hours_quantiles(activity).collect()}
    for game, hours in records.groupby("game")["hours"]:
        values = np.sort(hours.to_numpy())
        n = len(values)
        row = quantiles[game]
        assert row["n_sessions"] == n
        for q, got in ((0.5, row["p50_hours"]), (0.9, row["p90_hours"])):
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) > 0
            target = math.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)
