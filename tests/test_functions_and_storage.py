"""Text cleaning, hashed draws, storage round trips and model checks."""

import math
import re

import numpy as np
import pytest

from ludorank.functions.expressions import clean_text
from ludorank.operators.model_checks import validate_model_tables
from ludorank.operators.titles import unmatched_request_titles
from ludorank.plans.preparation import split_ratings
from ludorank.sources.tables import read_activity, read_table


def python_clean(text):
    return None if text is None else re.sub(r"[^a-z0-9]", " ", text.lower())


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Counter-Strike: GO", "counter strike  go"),
        ("a\U0001F600b", "a b"),
        ("İx", "i x"),
        ("Café", "caf "),
        ("", ""),
        (None, None),
        ("Velpim: Sunken-Hollow 2", "velpim  sunken hollow 2"),
    ],
)
def test_clean_text_examples(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clean_text("t")).collect()[0][0]
    assert got == expected


def test_clean_text_matches_python_on_every_title(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        rows = read_activity(spark, data_dir).select("game", clean_text("game").alias("c")).distinct().collect()
        assert rows
        for r in rows:
            assert r["c"] == python_clean(r["game"])


def test_unmatched_titles_brute_force(spark, small_dir):
    requests = read_table(spark, small_dir, "score_requests")
    games = read_table(spark, small_dir, "game_params")
    titles = [r[0] for r in games.select("game").collect()]
    got = {r["request_id"]: r["candidates"] for r in unmatched_request_titles(requests, games).collect()}
    expected = {}
    for r in requests.collect():
        g = r["game"]
        if g is None or g in titles:
            continue
        cands = sorted({t for t in titles if python_clean(t) == python_clean(g)})
        if cands:
            expected[r["request_id"]] = cands
    assert got == expected


def test_model_checks_find_every_problem(spark):
    # a made-up model with one problem of each kind
    users = spark.createDataFrame(
        [
            ("ok", 0.1, [1.0, 2.0]),
            ("dup", 0.1, [1.0, 2.0]),
            ("dup", 0.2, [1.0, 2.0]),
            (None, 0.1, [1.0, 2.0]),
            ("nobias", None, [1.0, 2.0]),
            ("nanbias", float("nan"), [1.0, 2.0]),
            ("short", 0.1, [1.0]),
            ("nofactors", 0.1, None),
            ("inf", 0.1, [1.0, float("inf")]),
            ("nullelem", 0.1, [None, 1.0]),
        ],
        "user_id string, bias double, factors array<double>",
    )
    games = spark.createDataFrame([("g", 0.0, [0.5, 0.5])], "game string, bias double, factors array<double>")
    info = spark.createDataFrame(
        [("m", float("nan"), 2, None), ("m2", 1.0, 2, None)], "model_id string, mean_rating double, n_factors int, trained_at timestamp"
    )
    got = {tuple(r) for r in validate_model_tables(users, games, info).collect()}
    assert got == {
        ("user", "dup", "duplicate_key"),
        ("user", None, "null_key"),
        ("user", "nobias", "null_bias"),
        ("user", "nanbias", "non_finite_bias"),
        ("user", "short", "wrong_length"),
        ("user", "nofactors", "wrong_length"),
        ("user", "inf", "non_finite_factor"),
        ("user", "nullelem", "non_finite_factor"),
        ("info", None, "info_rows"),
        ("info", None, "bad_mean"),
    }


def test_clean_model_has_no_problems(spark, small_dir):
    users, games, info = (read_table(spark, small_dir, n) for n in ("user_params", "game_params", "model_info"))
    assert validate_model_tables(users, games, info).count() == 0
    assert not math.isnan(info.collect()[0]["mean_rating"])
