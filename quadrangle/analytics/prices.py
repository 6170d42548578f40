"""In-state tuition trends and forecasts per institution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    lit,
    max_by,
    regr_intercept,
    try_add,
    when,
)

from quadrangle.analytics.figures import yearly_figures
from quadrangle.sources.tables import Source, open_tables


def _get_yearly_tuition(spark: SparkSession, source: Source) -> DataFrame:
    yearly_tuition = yearly_figures(open_tables(spark, source), ["tuitionfee_in"])
    return yearly_tuition.withColumnRenamed("tuitionfee_in", "avg_tuition").dropna()


def tuition_yearly_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each opeid's tuition with the previous calendar year and its first reported year."""
    window = Window.partitionBy("opeid").orderBy("year")
    is_consecutive_year = lag("year").over(window) + 1 == col("year")
    previous_tuition = when(is_consecutive_year, lag("avg_tuition").over(window))
    tuition = col("avg_tuition")
    return _get_yearly_tuition(spark, source).select(
        "*",
        previous_tuition.alias("previous_tuition"),
        (tuition / previous_tuition).alias("yearly_ratio"),
        first("year").over(window).alias("first_year"),
        (tuition / first(tuition).over(window)).alias("ratio_to_first"),
    )


def tuition_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast next year's tuition by linear regression for each opeid with at least two years."""
    # Offset years from the forecast year so that the regression intercept is the forecast.
    year_offset = col("year") - (F.max("year").over(Window.partitionBy("opeid")) + 1.0)
    return (
        _get_yearly_tuition(spark, source)
        .withColumn("offset", year_offset)
        .groupBy("opeid")
        .agg(
            count("*").cast("int").alias("years_used"),
            try_add(F.max("year"), lit(1)).alias("forecast_year"),
            max_by("avg_tuition", "year").alias("last_tuition"),
            regr_intercept("avg_tuition", "offset").alias("forecast_tuition"),
        )
        .filter("years_used >= 2")
    )
