"""Resolve a job's source tables and target store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quadrangle.schema import STORE_TABLES
from quadrangle.sources.scratch import scratch_location
from quadrangle.sources.store import Store

Tables = Mapping[str, DataFrame]

# A store location, a folder of ``<table>.parquet`` files, or DataFrames keyed by table name.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables of ``source`` from a single consistent snapshot."""
    return source if isinstance(source, Mapping) else Store.open(spark, source)


def open_target_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store at ``target``, or a new scratch store for a dry run if none is given."""
    return Store.open(spark, target or scratch_location(spark, "store"))


def create_working_copy(
    spark: SparkSession, tables: Tables, target: str | None
) -> Store:
    """Return a store at ``target``, initialized with ``tables``, for a job to modify.

    The source is modified in place only if it is also the target. Any other target must be
    empty, so that one job never overwrites the output of another.
    """
    location = target or scratch_location(spark, "store")
    if isinstance(tables, Store):
        return tables.copy_to(location)
    store_tables = {name: tables[name] for name in STORE_TABLES if name in tables}
    return (
        Store.open(spark, location)
        .require_unused()
        .write(replace=store_tables)
        .publish()
    )
