"""Test running totals and the exact quantiles built on them against single-task references."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabstand.operators.quantiles import (
    counts_near_quantiles,
    cumulative_counts,
    interpolated,
    nearest_rank,
)
from cabstand.operators.running import bucketed_totals, running_totals
from tests.comparing import to_pandas, assert_same_rows

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, configure):
    """Return skewed data (50% one hot key, 25% null keys) to be shuffled into eight partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 20 WHEN id % 4 = 1 THEN NULL ELSE id % 37 END AS key",
        "id * 7919 % 6007 AS place",
        "id * id % 1013 - 300 AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_totals_match_window_sums(skewed, keys, direction):
    amount = F.col("amount")
    window = Window.partitionBy(*keys)
    actual = running_totals(
        skewed, keys, [direction("place")], {"so_far": amount}, {"in_all": amount}
    )
    expected = skewed.withColumns(
        {
            "so_far": F.sum(amount).over(window.orderBy(direction("place"))),
            "in_all": F.sum(amount).over(window),
        }
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("partitions", [8, 200])
def test_bucketed_totals_distribute_hot_key_and_match_window_sums(
    skewed, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    df, amount = skewed.dropna(), F.col("amount")
    actual = bucketed_totals(
        df, ["key"], F.floor(F.col("place") / 50), ["place"], {"so_far": amount}
    )
    actual = actual.withColumn("task", F.spark_partition_id()).toArrow()
    expected = df.withColumn(
        "so_far", F.sum(amount).over(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts().max() < NUM_ROWS / 4


def test_running_totals_distribute_hot_key_across_tasks(skewed):
    totals_df = running_totals(skewed, ["key"], ["place"], {"so_far": F.col("amount")})
    rows_per_task = to_pandas(totals_df.withColumn("task", F.spark_partition_id()))[
        "task"
    ].value_counts()
    assert rows_per_task.max() < NUM_ROWS / 4


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_match_numpy(skewed, few_values):
    df = skewed.fillna(-1)
    counts_df = cumulative_counts(df, ["key"], F.col("amount"), few_values=few_values)
    probabilities = (0.0, 0.1, 0.5, 0.95, 1.0)
    actual = (
        counts_df.groupBy("key")
        .agg(nearest_rank(Fraction(3, 4)), *map(interpolated, probabilities))
        .collect()
    )
    groups = to_pandas(df).groupby("key")["amount"]
    assert len(actual) == len(groups)
    for key, third_quartile, *quantiles in actual:
        values = groups.get_group(key)
        assert third_quartile == np.quantile(values, 0.75, method="inverted_cdf")
        assert quantiles == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.parametrize(
    "value",
    [
        "place / 7 - 400",
        "1 + place * 1e-12",
        "double(elt(int(place % 8) + 1, 'NaN', 'Infinity', '-Infinity', '-0.0', '0', '-1e300', '2.5', NULL))",
    ],
    ids=["spread out", "all in one cell", "extremes"],
)
def test_quantiles_from_pruned_counts_match_full_counts(skewed, value):
    # Add groups of one, two and three rows alongside the large groups.
    df = skewed.withColumn(
        "key", F.expr("if(place < 6, 100 + int(sqrt(place * 2) + 0.3), key)")
    )
    probabilities = (0.0, 0.1, 0.5, 0.75, 0.95, 1.0)
    quantiles = [interpolated(p).alias(f"at_{p:.0%}") for p in probabilities]
    quantiles += [
        nearest_rank(Fraction(3, 4)).alias("nearest"),
        F.max("group_rows").alias("n"),
    ]
    actual = (
        counts_near_quantiles(df, ["key"], F.expr(value), probabilities)
        .groupBy("key")
        .agg(*quantiles)
    )
    assert_same_rows(
        actual,
        cumulative_counts(df, ["key"], F.expr(value)).groupBy("key").agg(*quantiles),
    )


def test_only_values_near_quantile_are_sorted(skewed):
    rows_near_median = counts_near_quantiles(
        skewed, [], F.col("place"), [0.5]
    ).collect()
    assert 2 <= len(rows_near_median) <= 8
    assert rows_near_median[0].group_mean == pytest.approx(
        to_pandas(skewed)["place"].mean()
    )
