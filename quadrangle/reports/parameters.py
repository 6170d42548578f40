"""Default dashboard parameters and shared report filters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

SELECTABLE_YEARS = (2019, 2020, 2021, 2022)
DEFAULT_YEAR = SELECTABLE_YEARS[0]
LATEST_YEAR = SELECTABLE_YEARS[-1]
DEFAULT_TOP_K = 5

# Institutions shown on the overview and salary pages, as standard eight-digit opeids.
FEATURED_OPEIDS = tuple(f"{opeid:08d}" for opeid in range(9_000_100, 9_001_001, 100))


def in_opeids(opeids: Iterable[str | int]) -> Column:
    """Build an ``opeid`` filter. Ids are compared as integers, so zero padding is ignored."""
    return col("opeid").isin(sorted({int(opeid) for opeid in opeids}))


def in_years(years: Iterable[int]) -> Column:
    """Build a ``year`` filter, which enables partition pruning on the store's fact tables."""
    return col("year").isin(list(years))
