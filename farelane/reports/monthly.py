"""Monthly reports that compare the same months across years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, percentile_approx

from farelane.functions.amounts import (
    partial_mean_state,
    merge_mean_states,
    rounded_mean,
    round_two_decimals,
)
from farelane.functions.labels import payment_label, year_month_label
from farelane.operators.ranks import exact_quantiles
from farelane.operators.trips import filter_period
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips

VENDOR_TARIFF_SQL = """
    SELECT year, vendor_id, rate_code_id,
           count(*) AS trip_count,
           sum(passenger_count) AS passenger_sum,
           avg(trip_distance) AS avg_distance
    FROM {view}
    GROUP BY ALL
"""

_MONTH_KEYS = ("year", "month")
_PASSENGER_KEYS = (*_MONTH_KEYS, "passenger_count")


def order_report(report: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort a report by the given keys, ascending with nulls first."""
    return report.orderBy(*map(asc_nulls_first, sort_keys))


def payment_mix(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count trips per month and payment type. Null and unmapped codes form unlabelled groups."""
    counts = filter_period(trips, period).groupBy(*_MONTH_KEYS, "payment_type").count()
    labelled_counts = counts.select(
        *_MONTH_KEYS,
        "payment_type",
        year_month_label().alias("year_month"),
        payment_label().alias("payment_label"),
        col("count").alias("trip_count"),
    )
    return order_report(labelled_counts, *_MONTH_KEYS, "payment_type")


def passenger_months(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute the trip count, mean tip and mean total per month and passenger count.

    Means are rounded to cents. Two reports and three charts are derived from this aggregate.
    """
    return (
        filter_period(trips, period)
        .groupBy(*_PASSENGER_KEYS)
        .agg(
            count("*").alias("trip_count"),
            rounded_mean("tip_amount").alias("avg_tip"),
            rounded_mean("total_amount").alias("avg_total"),
        )
    )


def tip_total_by_passengers(monthly_stats: DataFrame) -> DataFrame:
    """Select the mean tips and totals from :func:`passenger_months`, across all payment types."""
    return order_report(
        monthly_stats.select(*_PASSENGER_KEYS, "avg_tip", "avg_total"), *_PASSENGER_KEYS
    )


def trips_by_passengers(monthly_stats: DataFrame) -> DataFrame:
    """Select the trip counts from :func:`passenger_months`, using the year as the series name."""
    counts = monthly_stats.selectExpr(
        *_PASSENGER_KEYS, "string(year) AS series", "trip_count"
    )
    return order_report(counts, *_PASSENGER_KEYS)


def distance_stats(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the mean and median distance per month, rounded to two decimal places.

    The median is always an observed value and rounding preserves order, so it can be computed from
    a histogram of rounded distances, which has 100 bins per mile regardless of row count. This is
    exact and faster than the ``percentile_approx`` sketch used when ``exact=False``. The sketch has
    a rank error of at most n / ``accuracy`` and suits data with unbounded distances.
    """
    trips = filter_period(trips, period)
    if exact:
        histogram = trips.groupBy(
            *_MONTH_KEYS, round_two_decimals("trip_distance").alias("miles")
        ).agg(
            count("trip_distance").alias("n"),
            partial_mean_state("trip_distance").alias("parts"),
        )
        mean = merge_mean_states("parts").alias("avg_distance")
        median = {"median_distance": 0.5}
        stats = exact_quantiles(
            histogram, _MONTH_KEYS, "miles", median, mean, few_values=True
        )
    else:
        median = percentile_approx("trip_distance", 0.5, accuracy)
        stats = trips.groupBy(*_MONTH_KEYS).agg(
            rounded_mean("trip_distance").alias("avg_distance"),
            F.round(median, 2).alias("median_distance"),
        )
    return order_report(stats, *_MONTH_KEYS)


def query_trips(
    trips: DataFrame,
    statement: str | None = None,
    view: str = "trips",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Register the period's trips as a temporary view and run an ad hoc SQL statement.

    The default statement aggregates trips by year, vendor and rate code.
    """
    filter_period(trips, period).createOrReplaceTempView(view)
    return trips.sparkSession.sql(statement or VENDOR_TARIFF_SQL.format(view=view))


def run_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by month and payment type."""
    return payment_mix(read_trips(spark, data_dir))


def run_tip_total_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and total amount by month and passenger count."""
    return tip_total_by_passengers(passenger_months(read_trips(spark, data_dir)))


def run_trips_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by month and passenger count."""
    return trips_by_passengers(passenger_months(read_trips(spark, data_dir)))


def run_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median trip distance per month."""
    return distance_stats(read_trips(spark, data_dir))


def run_query_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by year, vendor and rate code using SQL on the ``trips`` view."""
    return query_trips(read_trips(spark, data_dir))
