"""Data quality rule reports: failures, rejected trips, warnings and failure rate spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent, sum_if
from cabstand.functions.text import quoted
from cabstand.operators.rules import (
    DROP,
    Rule,
    failed_rule_names,
    build_rule_report,
    filter_by_action,
)
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.cleaning import DEMAND_RULES, clean
from cabstand.trips.validation import (
    TRIP_RULES,
    prepare_trips_for_validation,
    is_valid,
    with_derived_columns,
)

QUARANTINE = Table(
    "quarantined_trips", "Records that the fare job drops, whole, with the reasons"
)
QUALITY_ALERTS = Table(
    "quality_alerts",
    "Days on which a rule failed far more often than in the week before",
    key=("arrival_date", "rule_name"),
)

_RULES_BY_NAME = {rule.name: rule for rule in TRIP_RULES}
# The other rules either always pass or are redundant with one of these and would duplicate alerts.
ALERTING_RULES = tuple(
    _RULES_BY_NAME[name]
    for name in (
        "valid_trip_distance",
        "valid_fare",
        "valid_passenger_count",
        "valid_timestamps",
        "reasonable_tip",
        "reasonable_total",
    )
)


def rejected(raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Return exactly the records that fail validation, each with all its rejection ``reasons``."""
    failed_rules = failed_rule_names(filter_by_action(rules, DROP))
    reasons = F.when(
        F.col("vendorid").isNull(), F.array(F.lit("missing_vendor"))
    ).otherwise(failed_rules)
    return (
        with_derived_columns(raw)
        .filter(~is_valid(rules))
        .select(*map(quoted, raw.columns), reasons.alias("reasons"))
        .withColumns(
            {"reasons": F.array_join("reasons", ","), "reason_count": F.size("reasons")}
        )
    )


def compare_raw_and_clean_failures(
    raw: DataFrame, rules: Sequence[Rule] = DEMAND_RULES
) -> DataFrame:
    """Count checked and failed records per rule, before and after cleaning."""

    def count_rule_results(df: DataFrame, stage: str) -> DataFrame:
        return build_rule_report(df, rules).select(
            "rule_name",
            (F.col("passed_records") + F.col("failed_records")).alias(
                f"{stage}_records"
            ),
            F.col("failed_records").alias(f"{stage}_failed"),
        )

    return count_rule_results(raw, "raw").join(
        count_rule_results(clean(raw), "clean"), "rule_name"
    )


def flagged_revenue_by_date(trips: DataFrame) -> DataFrame:
    """Count valid trips with a tip or total amount warning per date, and split revenue by warning status."""
    tip_warning = _RULES_BY_NAME["reasonable_tip"].failed
    total_warning = _RULES_BY_NAME["reasonable_total"].failed
    has_warning = tip_warning | total_warning
    return trips.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.count_if(tip_warning).alias("tip_warnings"),
        F.count_if(total_warning).alias("total_warnings"),
        F.count_if(has_warning).alias("warned_trips"),
        sum_if(has_warning, F.col("total_amount")).alias("warned_revenue"),
        sum_if(~has_warning, F.col("total_amount")).alias("sound_revenue"),
    )


def daily_failure_rates(
    raw: DataFrame,
    rules: Sequence[Rule] = ALERTING_RULES,
    baseline_days: int = 7,
    spike_factor: int = 2,
    min_failures: int = 10,
) -> DataFrame:
    """Compute each rule's failure rate per arrival date and its pooled baseline over the preceding days.

    ``alert`` is set when the rate exceeds ``spike_factor`` times the baseline and at least ``min_failures``
    records failed. Arrival dates are used because a corrupt delivery also has unreliable pickup times.
    """
    failed = F.col("failed_records")
    checked = F.col("passed_records") + failed
    baseline_window = (
        Window.partitionBy("rule_name")
        .orderBy(F.unix_date("arrival_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_failed = F.sum(failed).over(baseline_window)
    baseline_checked = F.sum(checked).over(baseline_window)
    # Cross-multiply as decimals so the comparison is exact and cannot overflow.
    decimal_type = "decimal(19, 0)"
    is_spike = (
        failed.cast(decimal_type) * baseline_checked
        > checked.cast(decimal_type) * baseline_failed * spike_factor
    )
    arrivals = prepare_trips_for_validation(raw).withColumn(
        "arrival_date", F.to_date("arrived_at")
    )
    return build_rule_report(arrivals, rules, by=["arrival_date"]).select(
        "arrival_date",
        "rule_name",
        checked.alias("checked_records"),
        failed,
        "fail_pct",
        percent(baseline_failed, baseline_checked).alias("baseline_pct"),
        F.coalesce((failed >= min_failures) & is_spike, F.lit(False)).alias("alert"),
    )


def raise_alerts(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Upsert the alert rows from :func:`daily_failure_rates`. Reruns are idempotent."""
    return warehouse.upsert(QUALITY_ALERTS, rates.filter("alert").drop("alert"))
