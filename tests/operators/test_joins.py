import random
from datetime import datetime, timedelta

import pytest

from cabstand.operators.asof import join_as_of
from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_null_safe,
    join_lookup,
)
from cabstand.operators.series import fill_gaps
from tests.comparing import assert_same_rows, get_physical_plan


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    facts_df = spark.range(500).selectExpr("id", "id % 20 AS key")
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text")
    broadcast_df = join_lookup(facts_df, lookup_df, ["key"])
    configure(BROADCAST_LIMIT_SETTING, 5000)
    shuffled_df = join_lookup(facts_df, lookup_df, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_null_safe_join_matches_null_keys(spark):
    left = create_small_dataframe(spark, [(None, "a"), (1, "b")], "key int, own string")
    right = create_small_dataframe(
        spark, [(None, "c"), (2, "d")], "key int, other string"
    )
    assert [
        tuple(row) for row in join_null_safe(left, right, ["key"], "inner").collect()
    ] == [(None, "a", "c")]


def test_gaps_are_filled_for_groups_with_a_row_in_range(spark):
    sparse_rows = [("a", 2, 7), ("a", 4, 8), ("a", 9, 1), ("b", 0, 1)]
    df = create_small_dataframe(spark, sparse_rows, "key string, n int, v int")
    filled = fill_gaps(df, ["key"], "n", range(1, 6)).orderBy("n").collect()
    assert [(row.n, row.v) for row in filled] == [
        (1, None),
        (2, 7),
        (3, None),
        (4, 8),
        (5, None),
    ]


@pytest.mark.parametrize("max_age", [None, timedelta(hours=12), timedelta(days=30)])
@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_as_of_join_matches_brute_force_search(
    spark, configure, max_age, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(1)
    grid = [datetime(1969, 11, 1) + timedelta(hours=6 * step) for step in range(700)]
    entries = list(
        enumerate(rng.choices(grid[50:80] + grid[300:310] + grid[500:503], k=40))
    )
    facts = list(enumerate([None, datetime(2031, 1, 1), *grid]))

    def find_entry_as_of(fact_ts):
        candidates = [(ts, entry) for entry, ts in entries if fact_ts and ts <= fact_ts]
        unexpired = [
            (ts, entry)
            for ts, entry in candidates
            if max_age is None or fact_ts - ts <= max_age
        ]
        return max(unexpired)[1] if unexpired else None

    joined_df = join_as_of(
        create_small_dataframe(spark, facts, "fact int, at timestamp_ntz"),
        create_small_dataframe(spark, entries, "entry int, since timestamp_ntz"),
        fact_time="at",
        entry_time="since",
        tie_break="entry",
        max_age=max_age,
    )
    actual = sorted(map(tuple, joined_df.select("fact", "entry").collect()))
    assert actual == [(fact, find_entry_as_of(fact_ts)) for fact, fact_ts in facts]
