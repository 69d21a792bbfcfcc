from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.defaults import FORECAST_HISTORY
from cabstand.demand import forecast, queries
from cabstand.functions.clock import Period
from cabstand.operators.frames import create_small_dataframe
from cabstand.trips.cleaning import read_zone_demand
from tests.comparing import to_pandas, assert_same_rows, run_sql_definition


def rmse(df, column):
    return np.sqrt(((df[column] - df.actual_trips) ** 2).mean())


def make_monday_morning_demand(spark, trips_by_zone):
    """Build demand with the same trip counts at 08:00 on every Monday of the forecast history."""
    mondays = [FORECAST_HISTORY.first + timedelta(weeks=week) for week in range(10)]
    rows = [
        (day, 8, zone, trip_count)
        for day in mondays
        for zone, trip_count in trips_by_zone.items()
    ]
    return create_small_dataframe(
        spark, rows, "date date, hour int, pickup_zone int, trip_count bigint"
    )


def test_forecasts_full_week_for_every_zone_in_history(spark, data_dir):
    forecast_df = queries.demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast_trips"),
        run_sql_definition("weekly_baseline", data_dir),
    )
    predictions = to_pandas(forecast_df).forecast_trips
    assert (np.isfinite(predictions) & (predictions >= 0)).all()


def test_forecast_beats_baseline_in_every_backtest_week(spark, sample_dir):
    backtest = to_pandas(queries.forecast_backtest(spark, sample_dir))
    errors = backtest.pivot(index="week_start", columns="method", values="rmse")
    assert len(errors) == 4
    assert (errors.forecast < errors.baseline).all()
    last_week = to_pandas(queries.demand_forecast(spark, sample_dir))
    assert errors.forecast[date(2024, 3, 11)] == pytest.approx(
        rmse(last_week, "forecast_trips")
    )


def test_future_trips_do_not_leak_into_forecast(spark, awkward_dir):
    hourly = read_zone_demand(spark, awkward_dir)
    history_only = hourly.where(F.col("date") <= F.lit(FORECAST_HISTORY.last))
    actual, expected = (
        forecast.forecast_week(df, FORECAST_HISTORY) for df in (hourly, history_only)
    )
    assert_same_rows(actual.drop("actual_trips"), expected.drop("actual_trips"))


def test_rejects_history_with_partial_weeks(spark):
    with pytest.raises(ValueError, match="whole number of weeks"):
        forecast.forecast_week(
            make_monday_morning_demand(spark, {}),
            Period(date(2024, 1, 1), date(2024, 1, 8)),
        )


def test_surge_multiplier_increases_with_supply_shortage_up_to_cap(spark):
    demand = make_monday_morning_demand(spark, {1: 41, 2: 41, 3: 41})
    supply = make_monday_morning_demand(spark, {1: 60, 2: 9})
    rows = (
        forecast.compute_surge_multipliers(demand, supply, FORECAST_HISTORY)
        .orderBy("pickup_zone")
        .collect()
    )
    rows_with_demand = [row for row in rows if row.forecast_trips]
    assert [row.price_multiplier for row in rows_with_demand] == [1, 2, 2.5]
    assert [row.unserved_trips for row in rows_with_demand] == pytest.approx(
        [0, 41 / 4 - 10, 41 / 6.25 - 1]
    )
    assert [row.price_multiplier for row in rows if row not in rows_with_demand] == [
        1
    ] * 3 * 167


def test_surge_pricing_covers_every_forecast_hour(spark, data_dir):
    prices = queries.surge_pricing(spark, data_dir).toArrow()
    key_columns = ["pickup_zone", "hour_start"]
    assert_same_rows(
        prices.select(key_columns),
        run_sql_definition("weekly_baseline", data_dir).select(key_columns),
    )
    assert prices["price_multiplier"].to_pandas().between(1, 2.5).all()
