"""Trip volume reports by month, day, hour and second."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    month,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from farelane.functions.times import add_seconds, seconds_between
from farelane.operators.days import (
    YOY_LAG_DAYS,
    build_date_spine,
    count_daily_trips,
    with_rolling_7d_counts,
)
from farelane.operators.ranks import share_of_group
from farelane.operators.trips import filter_dates, filter_period, timed_trips
from farelane.settings import LOADED_SPAN, DEFAULT_PERIOD, DateSpan, Period
from farelane.sources.dataset import read_trips

_DAY_SECONDS = 24 * 3600


def monthly_ride_volume(trips: DataFrame, span: DateSpan = LOADED_SPAN) -> DataFrame:
    """Compute trips, passengers, trips per day and month-over-month ratio per month in ``span``."""
    month_start = trunc("pickup_date", "month").alias("month_start")
    month_spine = (
        build_date_spine(trips.sparkSession, span)
        .groupBy(month_start)
        .agg(count("*").alias("days"))
    )
    current_and_next_month_expr = """
        stack(2, month_start, trips, passengers, 0L, add_months(month_start, 1), 0L, 0L, trips)
        AS (month_start, trip_count, passenger_sum, previous)
    """
    monthly_counts = (
        filter_dates(trips, span)
        .groupBy(month_start)
        .agg(count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
        .selectExpr(current_and_next_month_expr)
        .groupBy("month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trip_count", "passenger_sum", "previous")
            )
        )
    )
    return (
        month_spine.join(monthly_counts, "month_start", "left")
        .fillna(0)
        .select(
            year("month_start").alias("year"),
            month("month_start").alias("month"),
            "trip_count",
            "passenger_sum",
            expr("trip_count / days").alias("trips_per_day"),
            try_divide("trip_count", "previous").alias("ratio_to_previous"),
        )
    )


def daily_volume_trend(trips: DataFrame, span: DateSpan = LOADED_SPAN) -> DataFrame:
    """Compute daily trip counts, their 7-day rolling average and a year-over-year baseline.

    The baseline is the rolling average on the same weekday a year earlier. An average is null
    unless its entire 7-day window falls within ``span``.
    """
    rolling_counts = with_rolling_7d_counts(
        count_daily_trips(trips, span), YOY_LAG_DAYS
    )

    def build_rolling_avg(sum_col: str, lag_days: int) -> Column:
        first_full_window_end = span.first + timedelta(lag_days + 6)
        return when(col("pickup_date") >= first_full_window_end, col(sum_col) / 7)

    return (
        build_date_spine(trips.sparkSession, span)
        .join(rolling_counts, "pickup_date", "left")
        .fillna(0)
        .select(
            "pickup_date",
            "trip_count",
            build_rolling_avg("trips_7d", 0).alias("avg_7d"),
            build_rolling_avg("baseline_7d", YOY_LAG_DAYS).alias("baseline_7d"),
        )
        .withColumn("ratio", try_divide("avg_7d", "baseline_7d"))
    )


def weekday_hour_profile(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count trips per year for each of the 168 hours of the week. Weekday 1 is Monday.

    ``trips_per_day`` normalizes by the number of times each weekday occurs in the period.
    """
    full_years_span = DateSpan(
        date(min(period.years), 1, 1), date(max(period.years), 12, 31)
    )
    date_spine = build_date_spine(trips.sparkSession, full_years_span).selectExpr(
        "year(pickup_date) year",
        "month(pickup_date) month",
        "weekday(pickup_date) + 1 weekday",
    )
    hour_spine = (
        filter_period(date_spine, period)
        .groupBy("year", "weekday")
        .agg(count("*").alias("days"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
    )
    group_keys = ["year", "weekday", "hour"]
    hourly_counts = (
        filter_period(trips, period)
        .selectExpr(
            "year", "weekday(pickup_ts) + 1 AS weekday", "hour(pickup_ts) AS hour"
        )
        .groupBy(group_keys)
        .agg(count("*").alias("trip_count"))
    )
    return (
        hour_spine.join(hourly_counts, group_keys, "left")
        .fillna(0)
        .select(
            *group_keys,
            "trip_count",
            expr("trip_count / days").alias("trips_per_day"),
            share_of_group("trip_count", "year").alias("share"),
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute each date's peak trip concurrency, when it first occurred, and total trip seconds.

    Trips are split at midnight so that each date can be processed independently. Start and end
    events are then netted per second, which limits a date's running total to 86,401 rows.
    Intervals are half-open: a trip that ends as another starts does not overlap it.
    """
    midnight = to_date("pickup_ts").cast("timestamp_ntz")
    start_second = seconds_between(midnight, col("pickup_ts"))
    intervals = timed_trips(trips).select(
        to_date("pickup_ts").alias("date"),
        start_second.alias("start"),
        (start_second + col("seconds")).alias("stop"),
    )
    daily_intervals = intervals.selectExpr(
        "*", f"explode(sequence(0, int((stop - 1) DIV {_DAY_SECONDS}))) AS later"
    ).selectExpr(
        "date_add(date, later) AS service_date",
        f"greatest(start - later * {_DAY_SECONDS}, 0) AS start",
        f"least(stop - later * {_DAY_SECONDS}, {_DAY_SECONDS}) AS stop",
    )
    deltas = (
        daily_intervals.selectExpr(
            "service_date", "stack(2, start, 1, stop, -1) AS (second, change)"
        )
        .groupBy("service_date", "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = F.sum("change").over(
        Window.partitionBy("service_date").orderBy("second")
    )
    peak_second = expr("max_by(second, struct(under_way, -second))")
    return (
        deltas.withColumn("under_way", concurrency)
        .groupBy("service_date")
        .agg(
            F.max("under_way").alias("peak_trips"),
            add_seconds(col("service_date").cast("timestamp_ntz"), peak_second).alias(
                "peak_at"
            ),
            expr("-sum(change * second)").alias("busy_seconds"),
        )
    )


def run_monthly_ride_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip and passenger counts for every loaded month."""
    return monthly_ride_volume(read_trips(spark, data_dir))


def run_daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 7-day rolling average of daily trips year over year."""
    return daily_volume_trend(read_trips(spark, data_dir))


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip volume by weekday and hour between the two years."""
    return weekday_hour_profile(read_trips(spark, data_dir))


def run_peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet size from the peak number of concurrent trips."""
    return peak_concurrent_trips(read_trips(spark, data_dir))
