"""Data profiling: missing values, zero-fill bias and key skew."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, count, expr, struct

from quadrangle.extracts.records import read_records, cast_records
from quadrangle.functions.cells import cell_kind, is_sentinel
from quadrangle.functions.nulls import has
from quadrangle.functions.sql_text import to_sql_array, to_sql_list
from quadrangle.operators.sizing import repartition_if_small
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import (
    FACT_MEASURES,
    SCORECARD,
    SUPPRESSED_MARKER,
    INTEGER_MEASURES,
)
from quadrangle.sources.tables import Source, open_tables

_CELL_CLASSES = ("suppressed", "sentinel", "other_missing", "invalid", "usable")


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cells in each class per file year and scorecard column.

    The classes are ``suppressed`` (for privacy), ``sentinel`` (-999), ``other_missing``,
    ``invalid`` (type, length or domain violation) and ``usable``. The counts sum to ``records``.
    """
    records = repartition_if_small(
        open_tables(spark, source)["scorecard_rows"], "row_id"
    )
    # Most records share one of a few patterns, so aggregate by pattern before exploding.
    pattern_counts = (
        cast_records(
            records.withColumn("markers", _classify_missing_markers()), SCORECARD
        )
        .selectExpr(
            "year",
            "markers",
            f"{to_sql_array(f'{column} IS NULL' for column in SCORECARD.columns)} AS is_null",
            "map_keys(map_filter(problems, (name, found) -> found.rule <> 'required')) AS broken",
        )
        .groupBy("year", "markers", "is_null", "broken")
        .count()
    )
    cell_class_sql = """CASE
        WHEN markers[at] IS NOT NULL THEN markers[at]
        WHEN array_contains(broken, column_name) THEN 'invalid'
        WHEN is_null[at] THEN 'other_missing'
        ELSE 'usable'
    END"""
    explode_sql = (
        f"posexplode(array({to_sql_list(SCORECARD.columns)})) AS (at, column_name)"
    )
    return (
        pattern_counts.selectExpr("*", explode_sql)
        .withColumn("cell_class", expr(cell_class_sql))
        .groupBy("year", "column_name")
        .agg(
            F.sum("count").alias("records"),
            *(
                expr(f"sum(if(cell_class = '{c}', count, 0)) AS {c}")
                for c in _CELL_CLASSES
            ),
        )
    )


def _classify_missing_markers() -> Column:
    """Return an array classifying each raw scorecard cell: ``suppressed``, ``sentinel`` or null."""
    marker_exprs = [f"""transform({to_sql_array(columns)}, cell -> CASE
            WHEN cell = '{SUPPRESSED_MARKER}' THEN 'suppressed'
            WHEN {is_sentinel("cell", kind)} THEN 'sentinel'
        END)""" for kind, columns in groupby(SCORECARD.columns, cell_kind)]
    return concat(*map(expr, marker_exprs))


def zero_fill_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each integer measure's yearly mean with and without zeros.

    Loads fill missing values with 0 and the reports include those zeros, so the difference
    between the two means is the reports' downward bias.
    """
    tables = open_tables(spark, source)
    return union_by_name(
        _count_zeros(tables[table], integer_measures)
        for table, measures in FACT_MEASURES.items()
        if (
            integer_measures := [
                measure for measure in measures if measure in INTEGER_MEASURES
            ]
        )
    )


def _count_zeros(fact_df: DataFrame, measures: list[str]) -> DataFrame:
    totals_sql = ", ".join(
        f"named_struct('measure', '{m}', 'filled', count({m}), 'zeros', count_if({m} = 0), "
        f"'total', double(sum({m})))"
        for m in measures
    )
    return (
        fact_df.groupBy("year")
        .agg(count("*").alias("row_count"), expr(f"array({totals_sql}) AS totals"))
        .selectExpr("year", "row_count", "inline(totals)")
        .selectExpr(
            "measure",
            "year",
            "row_count",
            "row_count - filled AS null_count",
            "zeros AS zero_count",
            "try_divide(total, filled) AS mean_with_zeros",
            "try_divide(total, filled - zeros) AS mean_without_zeros",
        )
    )


def approx_heavy_opeids(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find the opeids with at least ``share`` of the incoming records, which would skew reports.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. A
    second pass counts only the candidates, so the long tail of opeids is never shuffled.
    """
    records = read_records(open_tables(spark, source), SCORECARD, ["opeid"]).filter(
        has("opeid")
    )
    candidates = records.freqItems(["opeid"], support=share / 2).first()[0]
    is_candidate = (
        f"opeid IN ({', '.join(f'{opeid}L' for opeid in candidates) or 'NULL'})"
    )
    counts = (
        records.groupBy(expr(f"if({is_candidate}, opeid, NULL) AS opeid"))
        .agg(count("*").alias("approx_records"))
        .agg(
            collect_list(struct("*")).alias("tops"),
            F.sum("approx_records").alias("total"),
        )
    )
    return counts.selectExpr("inline(tops)", "total AS total_records").filter(
        has("opeid") & (col("approx_records") / col("total_records") >= share)
    )
