"""Trip duration and speed reports.

Durations are whole seconds with at most 21,600 distinct values, so exact quantiles can be computed
from small histograms regardless of group size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from farelane.operators.ranks import exact_quantiles, value_counts
from farelane.operators.trips import (
    filter_period,
    filter_has_route,
    timed_trips,
    with_duration,
)
from farelane.operators.years import rename_year_columns, agg_per_year, sum_or_zero
from farelane.operators.zones import with_borough
from farelane.schema import ROUTE_KEYS
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips, read_zones


def trip_duration_stats(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count monthly trips with and without a valid duration, and compute its mean, median and p90."""
    group_keys = ["year", "month"]
    trips_with_duration = with_duration(filter_period(trips, period))
    return exact_quantiles(
        value_counts(
            trips_with_duration, group_keys, "seconds", count("*").alias("trips")
        ),
        group_keys,
        "seconds",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        F.sum("n").alias("timed_trips"),
        expr("sum(trips - n)").alias("untimed_trips"),
        expr("try_divide(sum(seconds * n), sum(n))").alias("avg_seconds"),
        few_values=True,
    )


def traffic_speed_by_hour(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute average speed in mph for both years, by pickup borough and hour of day.

    Speed is total miles divided by total hours. Unlike a mean of per-trip speeds, this is robust
    to short trips with inaccurate timestamps.
    """
    zone_totals = (
        timed_trips(filter_period(trips, period))
        .groupBy("year", "pickup_location_id", F.hour("pickup_ts").alias("hour"))
        .agg(
            count("*").alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("seconds").alias("seconds"),
        )
    )
    speeds = (
        with_borough(zone_totals, zones)
        .groupBy("borough", "hour")
        .agg(
            *agg_per_year(period, "trips", sum_or_zero, "trips"),
            *agg_per_year(period, "miles", F.sum, "miles"),
            *agg_per_year(period, "seconds", F.sum, "seconds"),
        )
        .selectExpr(
            "borough",
            "hour",
            "trips_before",
            "trips_after",
            "miles_before / (seconds_before / 3600) AS mph_before",
            "miles_after / (seconds_after / 3600) AS mph_after",
        )
    )
    speed_ratio = try_divide("mph_after", "mph_before")
    return rename_year_columns(speeds.withColumn("speed_ratio", speed_ratio), period)


def route_travel_times(trips: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Compute the median and p95 travel time per route and time-of-day bucket."""
    group_keys = [*ROUTE_KEYS, "from_hour"]
    hour = F.hour("pickup_ts")
    bucketed_trips = timed_trips(filter_has_route(trips)).withColumn(
        "from_hour", hour - hour % bucket_hours
    )
    return exact_quantiles(
        value_counts(bucketed_trips, group_keys, "seconds"),
        group_keys,
        "seconds",
        {"median_seconds": 0.5, "p95_seconds": 0.95},
        F.sum("n").alias("trip_count"),
        few_values=True,
    ).withColumn("delay_ratio", expr("p95_seconds / median_seconds"))


def run_trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip durations month by month."""
    return trip_duration_stats(read_trips(spark, data_dir))


def run_traffic_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average speeds between the two years by borough and hour."""
    return traffic_speed_by_hour(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def run_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p95 travel times by route and time of day."""
    return route_travel_times(read_trips(spark, data_dir))
