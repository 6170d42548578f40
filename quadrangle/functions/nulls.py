"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def has(*columns: str) -> Column:
    """Return true if all columns are non-null; for typed cells, neither missing nor unparseable."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
