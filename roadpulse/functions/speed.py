"""Exact speed averages and the overspeed test.

Speeds are ``decimal(7,2)``. Averages are computed from the exact sum in
hundredths (a 64-bit integer) and the count, and divided once in double
precision, so a mean is the double closest to the true quotient. Comparisons
with a limit use integer arithmetic on hundredths, so exactly 80.00 is never
"above 80" and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The speed limit of the overspeed rule, in km/h; a mean must be strictly above it.
OVERSPEED_LIMIT_KMH = 80


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c="speed_kmh") -> Column:
    """A ``decimal(7,2)`` speed as an exact count of hundredths (long)."""
    return (_col(c) * 100).cast("long")


def sum_cents(c="speed_kmh") -> Column:
    """Aggregate: exact sum of non-null speeds in hundredths."""
    return F.sum(cents(c))


def exact_mean(total_cents: Column, n: Column) -> Column:
    """The exact mean ``total_cents / (100 n)`` rounded once to double; null if n = 0."""
    return F.when(n > 0, total_cents.cast("double") / (n * 100).cast("double"))


def exact_order(total_cents: Column, n: Column) -> Column:
    """The mean as a decimal with 19 fraction digits, to compare means that round to one double."""
    return total_cents.cast("decimal(18,0)") / n.cast("decimal(18,0)")


def limit_in_cents(limit) -> int | None:
    """A limit in whole hundredths, or None when it has finer precision."""
    d = Decimal(str(limit)) * 100
    return int(d) if d == d.to_integral_value() else None


def mean_compare(total_cents: Column, n: Column, op: str, limit) -> Column:
    """``mean op limit`` for the exact mean ``total_cents / (100 n)``.

    Null when n = 0. Uses integer arithmetic when the limit is a whole number
    of hundredths, otherwise the correctly rounded double mean.
    """
    lc = limit_in_cents(limit)
    if lc is not None:
        left, right = total_cents, n * F.lit(lc)
    else:
        left, right = exact_mean(total_cents, n), F.lit(float(limit))
    result = {
        ">": left > right, ">=": left >= right,
        "<": left < right, "<=": left <= right,
        "=": left == right, "==": left == right,
    }[op]
    return F.when(n > 0, result)


def above_limit(total_cents: Column, n: Column,
                limit=OVERSPEED_LIMIT_KMH) -> Column:
    """True when the exact mean is strictly above ``limit``; null when n = 0."""
    return mean_compare(total_cents, n, ">", limit)


def speed_aggregates(c="speed_kmh") -> list[Column]:
    """Partial-aggregation friendly speed statistics: hundredths sum and count."""
    return [sum_cents(c).alias("_sum_cents"), F.count(_col(c)).alias("n_readings")]


def mean_columns(limit=None) -> list[Column]:
    """Columns derived from ``speed_aggregates``: the mean, and the overspeed flag."""
    cols = [exact_mean(F.col("_sum_cents"), F.col("n_readings")).alias("avg_speed_kmh")]
    if limit is not None:
        cols.append(F.coalesce(above_limit(F.col("_sum_cents"), F.col("n_readings"), limit),
                               F.lit(False)).alias("is_overspeed"))
    return cols
