"""Compaction of the small files left in a store by repeated loads or streaming writes."""

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.unions import union_by_name
from quadrangle.schema import FACT_TABLES, id_column
from quadrangle.sources.tables import Source, open_tables, create_working_copy

# Sorting by opeid lets reports that filter on a few institutions skip most row groups. The id
# comes last so that the rows of one large chain can still be split across many files.
_SORT_ORDERS = {
    "institution": ("opeid", "unitid"),
    **{table: ("year", "opeid", id_column(table)) for table in FACT_TABLES},
}


def compact_store(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite the six core tables as a few sorted files, and compact any other multi-folder table.

    The data is unchanged. Returns, for each rewritten table, its previous folder count (``pieces``)
    and its ``row_count`` as read back after the write.
    """
    store = create_working_copy(spark, open_tables(spark, source), target)
    folder_counts = {name: len(table.folders) for name, table in store.tables.items()}
    table_names = [
        name for name in store if name in _SORT_ORDERS or folder_counts[name] > 1
    ]
    store = store.write(
        replace={name: _apply_write_layout(name, store[name]) for name in table_names}
    ).publish()
    return union_by_name(
        store[name].selectExpr(
            f"'{name}' AS table_name",
            f"{folder_counts[name]} AS pieces",
            "count(*) AS row_count",
        )
        for name in table_names
    )


def _apply_write_layout(table_name: str, df: DataFrame) -> DataFrame:
    return (
        df.orderBy(*_SORT_ORDERS[table_name])
        if table_name in _SORT_ORDERS
        else df.hint("rebalance")
    )
