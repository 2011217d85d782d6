"""Common orders of games against counting every sequence of every player."""

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest

from ludorank.operators.sequences import play_sequences
from ludorank.sources.tables import ACTIVITY_SCHEMA

T0 = datetime.datetime(2026, 3, 2)


@pytest.mark.parametrize("least_players, least_percent", [(5, 1), (2, 20)])
def test_sequences_equal_brute_force(spark, least_players, least_percent):
    rng = random.Random(7)
    first = {}
    rows = []
    for user in map(str, range(40)):
        for k in range(rng.randrange(1, 14)):
            # Games tend to be taken up in the order of their names; some at the same time.
            game = rng.choice("abcdefg")
            at = T0 + datetime.timedelta(days=ord(game) - 97 + rng.randrange(3))
            rows.append((len(rows), user, game, "play", 0.5, None, at, T0))
            first[user, game] = min(at, first.get((user, game), at))
    rows += [(len(rows), "0", "a", "purchase", 1.0, None, T0, T0), (len(rows) + 1, "new", "b", "play", 1.0, None, None, T0), rows[0]]
    count = Counter()
    for user in map(str, range(40)):
        own = sorted((at, game) for (u, game), at in first.items() if u == user)
        for n in range(1, len(own) + 1):
            count.update(tuple(g for _, g in part) for part in combinations(own, n) if all(x[0] < y[0] for x, y in zip(part, part[1:])))
    expected = {s: (n, n / 40, n / count[s[:-1]]) for s, n in count.items() if len(s) > 1 and n >= least_players and 100 * n >= least_percent * 40}
    found = play_sequences(spark.createDataFrame(rows, ACTIVITY_SCHEMA), least_players, least_percent).collect()
    assert max(map(len, expected)) > 2 and len(found) == len(expected)
    assert {tuple(r["titles"]): tuple(r)[1:] for r in found} == expected


def test_no_plays_no_sequences(spark):
    assert play_sequences(spark.createDataFrame([], ACTIVITY_SCHEMA)).count() == 0
