"""Active users from merged summaries, sessions, retention and communities of games."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ludorank.operators.audience import add_activity, rolling_active_users, weekly_retention
from ludorank.operators.communities import title_communities
from ludorank.operators.sittings import play_sessions
from ludorank.sources.tables import ACTIVITY_SCHEMA, read_activity

DAY = datetime.timedelta(days=1)
T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)


def exact_active_users(activity):
    users = defaultdict(set)
    for user, at in activity.where("user_id is not null and logged_at is not null").select("user_id", "logged_at").distinct().collect():
        users[at.date()].add(user)
    first, last = min(users), max(users)
    within = lambda day, n: len(set().union(*(users.get(day - k * DAY, ()) for k in range(n))))
    return {day: [within(day, n) for n in (1, 7, 28)] for day in (first + k * DAY for k in range((last - first).days + 1))}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_active_users_are_close_and_do_not_depend_on_batches(spark, request, scratch_dir, tables):
    activity = read_activity(spark, request.getfixturevalue(tables))
    add_activity(spark, activity, f"{scratch_dir}/once", 0)
    found = sorted(tuple(r) for r in rolling_active_users(spark, f"{scratch_dir}/once").collect())
    expected = exact_active_users(activity)
    assert [r[0] for r in found] == sorted(expected)
    for day, *counts in found:
        assert all(abs(n - exact) <= max(1, 0.05 * exact) for n, exact in zip(counts, expected[day])), (day, counts, expected[day])
    # Parts in order of arrival; the second one comes twice.
    part = F.pmod(F.month("received_at"), F.lit(3))
    for batch, k in enumerate([2, 0, 0, 1]):
        add_activity(spark, activity.where(part == k), f"{scratch_dir}/parts", batch)
    assert sorted(tuple(r) for r in rolling_active_users(spark, f"{scratch_dir}/parts").collect()) == found


def test_days_without_users_are_listed(spark, scratch_dir):
    rows = [(k, user, None, "login", None, None, at, T0) for k, (user, at) in enumerate([("a", T0), ("", T0), ("a", T0 + 40 * DAY), (None, T0 + 50 * DAY), ("b", None)])]
    log = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    add_activity(spark, log, scratch_dir, 0)
    found = {r["day"]: tuple(r)[1:] for r in rolling_active_users(spark, scratch_dir).collect()}
    assert len(found) == 41
    at = lambda days: found[(T0 + days * DAY).date()]
    assert [at(0), at(6), at(7), at(27), at(28), at(40)] == [(2, 2, 2), (0, 2, 2), (0, 0, 2), (0, 0, 2), (0, 0, 0), (1, 1, 1)]


def test_sessions_join_over_midnight_and_part_after_half_an_hour(spark):
    hour = datetime.timedelta(hours=1)
    night = datetime.datetime(2026, 3, 3)
    plays = [
        ("a", "x", 2.0, night - hour / 2),  # ends at 23:30
        ("a", "y", 0.5, night + hour / 2),  # starts at 0:00, half an hour later
        ("a", "x", 30.0, night + 10 * hour),  # spans both
        ("a", "z", 1.0, night + 11.5 * hour + datetime.timedelta(microseconds=1)),  # a microsecond too late
        ("b", "x", 1e9, night),  # would start before 1970
        ("b", "x", 1e300, night),
    ]
    log = spark.createDataFrame([(k, u, g, "play", h, None, at, night) for k, (u, g, h, at) in enumerate(plays)], ACTIVITY_SCHEMA)
    found = sorted(tuple(r) for r in play_sessions(log).collect())
    late = datetime.timedelta(microseconds=1)
    assert found == [
        ("a", night - 20 * hour, night + 10 * hour, 3, 2, 32.5),
        ("a", night + 10.5 * hour + late, night + 11.5 * hour + late, 1, 1, 1.0),
    ]
    assert play_sessions(log.limit(0)).count() == 0


def test_users_may_come_back(spark):
    logged = [("a", 0), ("b", 3), ("a", 14), ("c", 6), ("d", 7), ("d", 13)]
    log = spark.createDataFrame([(k, u, None, "login", None, None, T0 + d * DAY, T0) for k, (u, d) in enumerate(logged)], ACTIVITY_SCHEMA)
    found = sorted(tuple(r)[1:] for r in weekly_retention(log).where(F.col("cohort_week") == T0.date()).collect())
    assert found == [(0, 3, 3, 1.0), (1, 3, 0, 0.0), (2, 3, 1, 1 / 3)]
    assert weekly_retention(log).count() == 5
    assert weekly_retention(log.limit(0)).count() == 0


def propagated(pairs, rounds):
    """The same rounds over plain dictionaries."""
    weight = Counter()
    for a, b in pairs:
        weight[a, b] += 1
        weight[b, a] += 1
    label = {a: a for a, _ in weight}
    for _ in range(rounds):
        votes = {a: Counter({own: 1}) for a, own in label.items()}
        for (a, b), w in weight.items():
            votes[a][label[b]] += w
        moved = {a: min(v, key=lambda c: (-v[c], c != label[a], c.encode())) for a, v in votes.items()}
        if moved == label:
            break
        label = moved
    size = Counter(label.values())
    return sorted((a, c, size[c]) for a, c in label.items())


def test_separate_circles_stay_apart(spark):
    circle = lambda names: [(a, b) for a in names for b in names if a != b]
    pairs = [*circle("abcd"), *circle("wxyz"), ("d", "w")]
    found = title_communities(spark.createDataFrame(pairs, "game string, other_game string")).collect()
    assert {(r["game"] in "abcd", r["community"] in "abcd", r["n_titles"]) for r in found} == {(True, True, 4), (False, False, 4)}
    assert title_communities(spark.createDataFrame([], "game string, other_game string")).count() == 0
