"""Create and initialize the store's six tables."""

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.unions import union_by_name
from quadrangle.quality.store_rules import validate_store_constraints
from quadrangle.schema import STORE_TABLES
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, Tables, open_tables, open_target_store

_EMPTY_TABLES = {name: Table.declared(name) for name in STORE_TABLES}


def create_store(
    spark: SparkSession, location: str, initial_data: Tables | None = None
) -> Store:
    """Create the six tables in a new store, optionally loading and validating ``initial_data``."""
    draft = Store.open(spark, location).create(_EMPTY_TABLES)
    if initial_data is not None:
        draft = draft.write(append={name: initial_data[name] for name in STORE_TABLES})
        validate_store_constraints(draft)
    return draft.publish()


def with_empty_tables(store: Store) -> Store:
    """Return a draft with the six tables dropped, if they exist, and recreated empty."""
    return store.drop(STORE_TABLES).create(_EMPTY_TABLES)


def create_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create the six typed tables at ``target``, populate them from ``source`` and describe them.

    Fact tables are partitioned by year. Returns one row per column with its position, data type
    and non-null count, read back from the new tables.
    """
    tables = open_tables(spark, source)
    draft = with_empty_tables(open_target_store(spark, target))
    store = draft.write(append={name: tables[name] for name in STORE_TABLES}).publish()
    return union_by_name(_describe_table(name, store[name]) for name in STORE_TABLES)


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_stats_sql = ", ".join(
        f"""named_struct('column_name', '{column}', 'position', {position}, 'data_type', '{data_type}',
            'row_count', count(*), 'filled_count', count({column}))"""
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    stats = df.selectExpr(f"array({column_stats_sql}) AS columns")
    return stats.selectExpr(f"'{name}' AS table_name", "inline(columns)")
