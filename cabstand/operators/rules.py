"""Enforce named data-quality rules and report their pass and fail counts.

A row passes a rule only if the condition is true, so null fails. Each rule is evaluated on all input
rows, independently of the other rules.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent
from cabstand.operators.frames import explode_variants, create_small_dataframe

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A SQL condition on a row. Failing rows are removed (``drop``) or only counted (``warn``)."""

    name: str
    condition: str
    action: str

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(f"rule {self.name}: unknown action {self.action!r}")

    @property
    def failed(self) -> Column:
        return ~F.coalesce(F.expr(self.condition), F.lit(False))


def filter_by_action(rules: Sequence[Rule], action: str) -> list[Rule]:
    return [rule for rule in rules if rule.action == action]


def all_passed(rules: Sequence[Rule]) -> Column:
    """Combine the rule conditions with AND. The result is nullable and supports predicate pushdown."""
    return reduce(
        operator.and_, (F.expr(rule.condition) for rule in rules), F.lit(True)
    )


def any_failed(rules: Sequence[Rule]) -> Column:
    """Return whether the row fails at least one of the rules. Never null."""
    return ~F.coalesce(all_passed(rules), F.lit(False))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that the row fails, in rule order."""
    return F.array_compact(F.array(*(F.when(rule.failed, rule.name) for rule in rules)))


def apply_drop_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove the rows that fail a drop rule."""
    return rows.filter(all_passed(filter_by_action(rules, DROP)))


def _counters(rules: Sequence[Rule]) -> dict[str, Column]:
    if len({rule.name for rule in rules}) != len(rules):
        raise ValueError("rule names must be unique")
    counters = {
        "checked": F.count("*"),
        "dropped": F.count_if(any_failed(filter_by_action(rules, DROP))),
        **{f"failed_{i}": F.count_if(rule.failed) for i, rule in enumerate(rules)},
    }
    return {name: counter.alias(name) for name, counter in counters.items()}


def _counts_to_report(
    counts_df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    cols_by_rule = {
        rule.name: [
            F.lit(rule.action).alias("action"),
            F.col(f"failed_{i}").alias("failed"),
        ]
        for i, rule in enumerate(rules)
    }
    return counts_df.select(
        *by, "checked", "dropped", explode_variants("rule_name", cols_by_rule)
    ).select(
        *by,
        "rule_name",
        "action",
        (F.col("checked") - F.col("failed")).alias("passed_records"),
        F.col("failed").alias("failed_records"),
        percent("failed", "checked").alias("fail_pct"),
        F.col("dropped").alias("dropped_records"),
    )


def build_rule_report(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule, and rows removed by the drop rules, in a single scan."""
    return _counts_to_report(
        rows.groupBy(*by).agg(*_counters(rules).values()), rules, by
    )


class ObservedBatch:
    """Enforces rules on a batch and collects failure counts as observed metrics, avoiding a second scan.

    Run one action on ``rows``, such as a write, before calling :meth:`report`.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._counters = _counters(rules)
        self._observation = Observation()
        self.rows = apply_drop_rules(
            rows.observe(self._observation, *self._counters.values()), rules
        )

    def report(self) -> DataFrame:
        """Return the same report as :func:`build_rule_report`, built from the observed metrics."""
        metrics = self._observation.get
        counts_df = create_small_dataframe(
            self.rows.sparkSession,
            [[metrics.get(name, 0) for name in self._counters]],
            ", ".join(f"{name} bigint" for name in self._counters),
        )
        return _counts_to_report(counts_df, self._rules, ())
