"""Users who are gone leave every table; nobody else does."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from ludorank.plans import purging
from ludorank.sources.tables import read_activity, read_requests, read_table

NAMES = ("activity", "requests", "users")


def rows(table):
    return Counter(map(str, table.collect()))


def versions(spark, root):
    return [spark.read.parquet(f"{root}/{name}") for name in NAMES]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_exactly_the_reported_rows_go(spark, request, scratch_dir, tables):
    data_dir = request.getfixturevalue(tables)
    before = [read_activity(spark, data_dir), read_requests(spark, data_dir), read_table(spark, data_dir, "user_params")]
    deleted = {r["user_id"]: r for r in purging.purge(*before, f"{scratch_dir}/first").collect()}
    after = versions(spark, f"{scratch_dir}/first")
    assert deleted
    for old, new in zip(before, after, strict=True):
        assert new.columns == old.columns
        assert rows(new) == Counter(str(r) for r in old.collect() if r["user_id"] not in deleted)
    gone = [old.count() - new.count() for old, new in zip(before, after, strict=True)]
    assert gone == [sum(r[c] for r in deleted.values()) for c in ("n_activity_rows", "n_requests", "in_model")]

    assert purging.purge(*after, f"{scratch_dir}/second").count() == 0
    assert [rows(t) for t in versions(spark, f"{scratch_dir}/second")] == [rows(t) for t in after]


def test_who_counts_as_inactive(spark):
    old, new = datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC)
    activity = spark.createDataFrame([("1", old), ("1", old), ("2", old), ("2", new), ("3", old), (None, old), (" 2", old)], "user_id string, received_at timestamp")
    requests = spark.createDataFrame([("3", new), ("4", old), (None, old)], "user_id string, requested_at timestamp")
    users = spark.createDataFrame([("1",), ("2",), ("5",)], "user_id string")
    found = purging.inactive_users(activity, requests, users, new).collect()
    assert sorted(map(tuple, found)) == [(" 2", 1, 0, False), ("1", 2, 0, True), ("4", 0, 1, False), ("5", 0, 0, True)]
    assert purging.inactive_users(activity.limit(0), requests.limit(0), users.limit(0), new).count() == 0
