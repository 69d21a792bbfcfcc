"""Default dates and names for the built-in queries."""

from datetime import date, datetime, timedelta

from cabstand.functions.clock import Period

YEAR_FILE_PATTERN = "yellow_tripdata_2024-*.parquet"

# Eleven full weeks, Monday to Sunday. Forecasts train on the first ten and predict the last.
REPORTING_PERIOD = Period(date(2024, 1, 1), date(2024, 3, 17))
FORECAST_HISTORY = Period(date(2024, 1, 1), date(2024, 3, 10))

# Last publication date of the zone features, and the reference time for freshness checks.
FEATURES_PUBLISHED_ON = date(2024, 3, 10)
FRESHNESS_CHECKED_AT = datetime(2024, 3, 20)

# Drift is measured against January. Models are retrained on February and evaluated on later data.
BASELINE_PERIOD = Period(date(2024, 1, 1), date(2024, 1, 31))
RETRAINING_PERIOD = Period(date(2024, 2, 1), date(2024, 2, 29))
HOLDOUT_START = date(2024, 3, 1)

# The Mondays on which the fare model's weekly cycle runs.
MODEL_WEEKS = tuple(
    REPORTING_PERIOD.first + timedelta(weeks=n)
    for n in range(REPORTING_PERIOD.days // 7)
)

# Condition overrides evaluated in a dry run, keyed by rule name.
RULE_CHANGES = {
    "valid_trip_distance": "trip_distance > 0.1 AND trip_distance < 100",
    "valid_passenger_count": "passenger_count BETWEEN 1 AND 8",
}
