"""Ratios and error metrics. Undefined results are null rather than raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL templates over a predicted value p and an actual value a. The means share one count, which keeps
# an aggregate over many predictions narrow enough for whole-stage codegen.
ERROR_METRICS = {
    "row_count": "count(*)",
    "rmse": "sqrt(try_divide(sum(({p} - {a}) * ({p} - {a})), count(*)))",
    "mae": "try_divide(sum(abs({p} - {a})), count(*))",
    "bias": "try_divide(sum({p} - {a}), count(*))",
    "r2": """
        IF(min({a}) < max({a}),
           1 - try_divide(sum(({p} - {a}) * ({p} - {a})), count(*) * var_pop({a})), NULL)
    """,
    "correlation": """
        IF(min({a}) < max({a}) AND min({p}) < max({p}),
           try_divide(covar_pop({p}, {a}), stddev_pop({p}) * stddev_pop({a})), NULL)
    """,
}


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(numerator, denominator) * 100


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Return the :func:`total` over rows that match the condition."""
    return total(F.when(condition, value))


def varies(value: Column) -> Column:
    """Check for multiple distinct values in a group. Uses min/max, as computed variance is rarely exactly 0."""
    return F.min(value) < F.max(value)


def error_metrics(predicted: str, actual: str, *names: str) -> list[Column]:
    """Build the named :data:`ERROR_METRICS` for a SQL expression and a column. Both must be non-null."""
    return [
        F.expr(ERROR_METRICS[name].format(p=f"({predicted})", a=actual)).alias(name)
        for name in names
    ]
