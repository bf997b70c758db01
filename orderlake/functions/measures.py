"""Aggregates and ratios with consistent null handling across all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    grouping,
    lit,
    stddev_pop,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(20,2)"


def as_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return as_money(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or 0 if the denominator is 0 or either input is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (``corr`` would fail in ANSI mode)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def delay_metrics() -> list[Column]:
    """Return the ``delivered_orders``, ``late_orders`` and ``delay_rate`` aggregates for delivered orders."""
    return [
        F.count("*").alias("delivered_orders"),
        F.sum("is_delayed").alias("late_orders"),
        avg("is_delayed").alias("delay_rate"),
    ]


def period_level() -> Column:
    """Return the grouping level of a rollup over ``ano`` and ``mes``: 'month', 'year' or 'total'."""
    return (
        when(grouping("ano") == 1, "total")
        .when(grouping("mes") == 1, "year")
        .otherwise("month")
    )
