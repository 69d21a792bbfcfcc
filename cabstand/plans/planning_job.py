"""Planning job: build the coming week's dispatch tables from the other jobs' output.

    CLEAN_TRIPS -> SURGE_PRICES
    VALID_TRIPS -> TRAVEL_TIMES, payment and speed marts
                -> ZONE_PATHS -> REBALANCING_PLAN

Runs after the fare and demand jobs, in the same warehouse. The two marts are refreshed only for
date partitions with new trips; the other tables are fully overwritten.
"""

from __future__ import annotations

from functools import partial

from cabstand.demand.forecast import price_from_trips
from cabstand.fleet import routes, supply
from cabstand.fleet.supply import REBALANCING_PLAN
from cabstand.functions.clock import Period
from cabstand.plans.demand_job import CLEAN_TRIPS
from cabstand.plans.fare_job import VALID_TRIPS, refresh_marts
from cabstand.plans.marts import PAYMENTS, SPEEDS
from cabstand.runlog.recorder import RunRecorder
from cabstand.runtime.session import run_concurrently
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

SURGE_PRICES = Table(
    "surge_prices",
    "Next week's forecast pickups, free cabs and price per zone and hour",
)
TRAVEL_TIMES = Table(
    "travel_times", "Good, typical and bad travel times per route and time of day"
)
ZONE_PATHS = Table("zone_paths", "The fastest way between every two connected zones")
TABLES = (
    SURGE_PRICES,
    TRAVEL_TIMES,
    PAYMENTS.table,
    SPEEDS.table,
    ZONE_PATHS,
    REBALANCING_PLAN,
)


def run(warehouse: Warehouse, history: Period) -> None:
    """Update all six tables. Prices cover the week after ``history``, which must span whole weeks."""
    with RunRecorder(warehouse, "planning", full_refresh=False) as recorder:

        def update_surge_prices() -> None:
            recorder.derive(
                SURGE_PRICES, partial(price_from_trips, history=history), CLEAN_TRIPS
            )

        def update_travel_times_and_marts() -> None:
            recorder.derive(TRAVEL_TIMES, routes.travel_times, VALID_TRIPS)
            with recorder.flow(PAYMENTS.table, SPEEDS.table, inputs=[VALID_TRIPS]):
                refresh_marts(warehouse, [PAYMENTS, SPEEDS])

        def update_rebalancing_plan() -> None:
            recorder.derive(ZONE_PATHS, routes.fastest_paths, VALID_TRIPS)
            recorder.derive(
                REBALANCING_PLAN, supply.plan_from_trips, VALID_TRIPS, ZONE_PATHS
            )

        run_concurrently(
            warehouse.spark,
            [
                update_surge_prices,
                update_travel_times_and_marts,
                update_rebalancing_plan,
            ],
        )
