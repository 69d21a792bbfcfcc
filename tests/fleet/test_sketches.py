"""Compare estimates from mergeable sketches against exact results."""

from cabstand.fleet import queries, traffic
from tests.comparing import (
    to_pandas,
    assert_quantile_within_rank_error,
    run_sql_definition_as_pandas,
)


def test_route_counts_are_within_five_percent(spark, data_dir):
    exact = (
        run_sql_definition_as_pandas("exact_distinct_routes", data_dir)
        .set_index("pickup_date")
        .sort_index()
    )
    approx = (
        to_pandas(queries.distinct_routes_approx(spark, data_dir))
        .set_index("pickup_date")
        .sort_index()
    )
    assert approx.trip_count.to_dict() == exact.trip_count.to_dict()
    assert ((approx - exact).abs() <= (exact * 0.05).clip(lower=2)).all(axis=None)


def test_monthly_speed_quantiles_are_within_rank_error(spark, data_dir):
    null_zone_sentinel = 0.5
    trips = run_sql_definition_as_pandas("trip_features", data_dir).fillna(
        {"pulocationid": null_zone_sentinel}
    )
    trips = trips[trips.trip_duration_minutes.between(0, 180, inclusive="neither")]
    months = trips.pickup_date.map(lambda day: day.replace(day=1))
    groups = dict(iter(trips.speed_mph.groupby([months, trips.pulocationid])))
    for row in queries.speed_quantiles_approx(spark, data_dir).collect():
        speeds = groups.pop(
            (
                row.month_start,
                null_zone_sentinel if row.pulocationid is None else row.pulocationid,
            )
        )
        assert row.trip_count == len(speeds)
        for percentile in (10, 50, 90):
            assert_quantile_within_rank_error(
                row[f"p{percentile}_mph"], speeds, percentile / 100, 0.02
            )
    assert not groups


def test_sketch_stays_small_and_accurate_for_high_volume_zone(spark):
    trips = spark.range(1_000_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 3)) AS pickup_date",
        "161 AS pulocationid",
        "10D AS trip_duration_minutes",
        "id / 10000 AS speed_mph",
    )
    sketches = traffic.daily_speed_sketches(trips)
    assert max(len(row.speeds) for row in sketches.collect()) < 25_000
    (monthly_row,) = traffic.estimate_monthly_speed_quantiles(sketches).collect()
    assert monthly_row.trip_count == 1_000_000
    assert all(
        abs(monthly_row[f"p{percentile}_mph"] - percentile) < 1
        for percentile in (10, 50, 90)
    )
