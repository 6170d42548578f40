"""Tuition map reports: individual points, grid aggregates and stratified samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import top_k_per_group
from quadrangle.reports.parameters import DEFAULT_YEAR, in_years
from quadrangle.reports.tuition import (
    tuition_sum_exprs,
    tuition_mean_exprs,
    tuition_totals,
)
from quadrangle.sources.tables import Source, Tables, open_tables


def _get_geocoded_institutions(tables: Tables) -> DataFrame:
    return tables["institution"].filter("latitude IS NOT NULL AND longitud IS NOT NULL")


def _get_map_points(tables: Tables, years: Sequence[int]) -> DataFrame:
    """Join the given years' tuition rows to institutions that have both coordinates."""
    locations = _get_geocoded_institutions(tables).selectExpr(
        "opeid",
        "instnm",
        "control",
        "region",
        "double(latitude) AS latitude",
        "double(longitud) AS longitude",
    )
    tuition = tables["tuition"].filter(in_years(years))
    return lookup(tuition, locations, "opeid", "inner", row_key="tuition_id")


def map_by_year(tables: Tables, years: Sequence[int], fee_column: str) -> DataFrame:
    """Return map points for multiple years, with ``fee_column`` as the marker size."""
    columns = (
        "instnm",
        "control",
        "region",
        "latitude",
        "longitude",
        fee_column,
        "costt4_a",
        "year",
    )
    return _get_map_points(tables, years).select(*columns)


def geo_in_state_tuition(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return one map point per tuition row in ``year``, with its in-state tuition."""
    return map_by_year(open_tables(spark, source), [year], "tuitionfee_in")


def geo_out_of_state_tuition(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return one map point per tuition row in ``year``, with its out-of-state tuition."""
    return map_by_year(open_tables(spark, source), [year], "tuitionfee_out")


def tuition_map_grid(
    spark: SparkSession, source: Source, cells_per_degree: int = 2
) -> DataFrame:
    """Bin each year's map points into grid cells so the map scales to any number of points.

    The cell index is ``floor(coordinate * cells_per_degree)``.
    """
    tables = open_tables(spark, source)
    grid_cells = _get_geocoded_institutions(tables).select(
        "opeid",
        floor(col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        floor(col("longitud") * cells_per_degree).cast("int").alias("lon_cell"),
    )
    group_keys = ("year", "lat_cell", "lon_cell")
    return (
        tuition_totals(tables["tuition"], F.max("tuitionfee_in").alias("highest"))
        .filter(isnotnull("year"))
        .join(grid_cells, "opeid")
        .groupBy(*group_keys)
        .agg(
            *tuition_sum_exprs(),
            count("*").alias("institutions"),
            F.max("highest").alias("max_in_state_tuition"),
        )
        .withColumnRenamed("tuition_rows", "points")
        .select(
            *group_keys,
            "points",
            "institutions",
            *tuition_mean_exprs(),
            "max_in_state_tuition",
        )
    )


def map_point_sample(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible stratified sample of up to ``size`` map points per region.

    Selects the points with the lowest seeded hash of their id. ``weight`` is the number of points
    in the region that each sampled point represents.
    """
    tables = open_tables(spark, source)
    sort_keys = [xxhash64(lit(seed), "tuition_id"), "tuition_id"]
    sampled = top_k_per_group(
        _get_map_points(tables, [year]), ["region"], sort_keys, size
    )
    opeid_counts = tables["tuition"].filter(in_years([year])).groupBy("opeid").count()
    region_weights = (
        opeid_counts.join(_get_geocoded_institutions(tables), "opeid")
        .groupBy(col("region").alias("counted_region"))
        .agg((F.sum("count") / least(F.sum("count"), lit(size))).alias("weight"))
    )
    return sampled.join(region_weights, expr("region <=> counted_region")).select(
        "tuition_id", "region", "latitude", "longitude", "tuitionfee_in", "weight"
    )
