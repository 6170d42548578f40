"""Peer selection by geographic distance, profile similarity and k-means clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from quadrangle.analytics.figures import get_institution_measures
from quadrangle.functions import geo
from quadrangle.functions.means import has_variance, round_float_noise
from quadrangle.operators.joins import lookup
from quadrangle.operators.clustering import k_means
from quadrangle.operators.neighbors import find_nearest_neighbors
from quadrangle.reports.parameters import DEFAULT_YEAR, LATEST_YEAR, in_years
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, Tables, open_tables

PROFILE_COLUMNS = ("tuitionfee_in", "avgfacsal", "md_earn_wne_4yr", "dbrr5_fed_ug_rt")


def nearest_institutions(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    k: int = 5,
    max_km: float = 50.0,
) -> DataFrame:
    """Find each institution's ``k`` nearest neighbors within ``max_km``.

    Only institutions with valid coordinates and reported tuition are included. ``price_ratio`` is
    the neighbor's in-state tuition for the year divided by the institution's own.
    """
    locations = materialize(
        get_institution_measures(open_tables(spark, source), "tuitionfee_in")
        .filter(in_years([year]) & geo.is_valid_coordinate("latitude", "longitud"))
        .withColumns(geo.to_ecef("latitude", "longitud"))
        .selectExpr("unitid AS id", "tuitionfee_in AS price", "x", "y", "z")
    )
    pairs = materialize(
        find_nearest_neighbors(
            locations, ["x", "y", "z"], k, geo.arc_to_chord_km(max_km)
        )
    )
    prices = locations.select("id", "price")
    neighbor_prices = prices.toDF("neighbor_id", "neighbor_price")
    return (
        lookup(pairs, neighbor_prices, "neighbor_id", row_key="id")
        .join(prices, "id")
        .select(
            col("id").alias("unitid"),
            "place",
            col("neighbor_id").alias("neighbor_unitid"),
            geo.chord_to_arc_km(col("distance")).alias("distance_km"),
            (col("neighbor_price") / col("price")).alias("price_ratio"),
        )
    )


def build_standardized_profiles(tables: Tables, year: int) -> DataFrame:
    """Compute z-scores for tuition, faculty salary, earnings and repayment rate.

    Only institutions with all four measures for the year are included. A measure with zero
    variance gets a z-score of 0.
    """
    yearly_measures = get_institution_measures(tables, *PROFILE_COLUMNS).filter(
        in_years([year])
    )
    profiles = materialize(yearly_measures.select("unitid", *PROFILE_COLUMNS))
    stat_exprs = [
        struct(has_variance(m), avg(m), stddev_pop(m)) for m in PROFILE_COLUMNS
    ]
    stats = profiles.agg(*stat_exprs).first()
    z_scores = {
        measure: (
            round_float_noise((col(measure) - mean) / stddev)
            if nonzero_variance
            else lit(0.0)
        )
        for measure, (nonzero_variance, mean, stddev) in zip(PROFILE_COLUMNS, stats)
    }
    return profiles.withColumns(z_scores)


def similar_institutions(
    spark: SparkSession, source: Source, year: int = LATEST_YEAR, k: int = 10
) -> DataFrame:
    """Find each institution's ``k`` nearest neighbors by standardized profile."""
    profiles = build_standardized_profiles(open_tables(spark, source), year)
    pairs = find_nearest_neighbors(
        profiles.withColumnRenamed("unitid", "id"), PROFILE_COLUMNS, k
    )
    return pairs.selectExpr(
        "id AS unitid", "neighbor_id AS peer_unitid", "place", "distance"
    )


def peer_group_clusters(
    spark: SparkSession,
    source: Source,
    year: int = LATEST_YEAR,
    groups: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Assign k-means peer groups, with each profile's ``distance`` to its cluster centroid."""
    profiles = build_standardized_profiles(open_tables(spark, source), year)
    clustered = k_means(profiles, PROFILE_COLUMNS, "unitid", groups, seed=seed)
    return clustered.selectExpr("unitid", "cluster AS peer_group", "distance")
