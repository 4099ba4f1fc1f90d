"""Datasets for the comparison charts, derived from the monthly reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, concat_ws, count, expr

from farelane.reports.monthly import distance_stats, passenger_months, payment_mix
from farelane.sources.dataset import read_trips

BAR_KEYS = ("year", "passenger_count")


def payment_series(payment_counts: DataFrame) -> DataFrame:
    """Return the payment mix as one series per labelled payment type."""
    labelled_counts = payment_counts.filter("payment_label IS NOT NULL")
    return labelled_counts.select("year_month", "payment_label", "trip_count")


def passenger_series(monthly_stats: DataFrame) -> DataFrame:
    """Return monthly trip counts as one series per year, with a point per passenger count."""
    return monthly_stats.selectExpr(
        "string(year) AS series", "month", "passenger_count", "trip_count"
    )


def distance_series(monthly_stats: DataFrame) -> DataFrame:
    """Return monthly distances as two series per year, e.g. ``Avg 2019`` and ``Median 2019``."""
    renamed = monthly_stats.withColumnsRenamed(
        {"avg_distance": "Avg", "median_distance": "Median"}
    )
    unpivoted = renamed.unpivot(
        ["year", "month"], ["Avg", "Median"], "statistic", "value"
    )
    return unpivoted.select(
        concat_ws(" ", "statistic", "year").alias("series"), "month", "value"
    )


def yearly_passenger_bars(monthly_stats: DataFrame) -> DataFrame:
    """Average the monthly mean tips, mean totals and trip counts by year and passenger count.

    Months with trips are weighted equally, so a bar represents a typical month rather than a
    typical trip. A month whose mean is NaN is excluded from that bar.
    """
    return monthly_stats.groupBy(*BAR_KEYS).agg(
        count("*").cast("int").alias("months"),
        expr("avg(nanvl(avg_tip, NULL))").alias("mean_monthly_tip"),
        expr("avg(nanvl(avg_total, NULL))").alias("mean_monthly_total"),
        avg("trip_count").alias("mean_monthly_trips"),
    )


def yearly_tip_by_passengers(monthly_stats: DataFrame) -> DataFrame:
    """Return the data for the tip bar chart."""
    return yearly_passenger_bars(monthly_stats).select(*BAR_KEYS, "mean_monthly_tip")


def yearly_total_by_passengers(monthly_stats: DataFrame) -> DataFrame:
    """Return the data for the total amount bar chart."""
    return yearly_passenger_bars(monthly_stats).select(*BAR_KEYS, "mean_monthly_total")


def yearly_trips_by_passengers(monthly_stats: DataFrame) -> DataFrame:
    """Return the data for the passenger bar chart: mean monthly trips, not period totals."""
    return yearly_passenger_bars(monthly_stats).select(*BAR_KEYS, "mean_monthly_trips")


def run_payment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart series of monthly trip counts for each labelled payment type."""
    return payment_series(payment_mix(read_trips(spark, data_dir)))


def run_passenger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart series of each year's monthly trips by passenger count."""
    return passenger_series(passenger_months(read_trips(spark, data_dir)))


def run_distance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart series of each year's monthly mean and exact median distance."""
    return distance_series(distance_stats(read_trips(spark, data_dir)))


def run_yearly_passenger_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean monthly tips, totals and trips across years by passenger count."""
    return yearly_passenger_bars(passenger_months(read_trips(spark, data_dir)))
