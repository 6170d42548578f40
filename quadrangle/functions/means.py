"""Means represented as a sum and a count, so they can be pre-aggregated and merged later."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

# Differences beyond this precision are floating-point noise caused by summation order.
_ROUNDING_DIGITS = 12


def build_sum_count_aggs(*columns: str) -> list[Column]:
    """Build ``<column>_sum`` and ``<column>_count`` aggregates of each column's non-null values."""
    return [
        expr(f"{agg}({c}) AS {c}_{agg}") for c in columns for agg in ("sum", "count")
    ]


def mean_from_totals(column: str) -> Column:
    """Compute the mean from a column's sum and count; null if there are no values."""
    return try_divide(f"{column}_sum", f"{column}_count")


def weighted_mean(column: str, weight: Column) -> Column:
    """Aggregate partial sums and counts into a mean, weighting each row by ``weight``."""
    row_weight = weight.cast("double")
    total, count = (
        F.sum(row_weight * col(f"{column}_{agg}")) for agg in ("sum", "count")
    )
    return try_divide(total, count)


def null_if_unreported(column: str) -> Column:
    """Return the value if positive, else null. The fact tables store unreported values as 0."""
    return when(col(column) > 0, col(column))


def round_float_noise(mean: Column | str) -> Column:
    """Round a mean of roughly unit magnitude so that it does not depend on summation order."""
    return F.round(mean, _ROUNDING_DIGITS)


def has_variance(value: Column | str) -> Column:
    """Aggregate to true if the values, assumed positive, differ beyond floating-point noise."""
    return F.max(value) - F.min(value) > F.max(value) * 10.0**-_ROUNDING_DIGITS
