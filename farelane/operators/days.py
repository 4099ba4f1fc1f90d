"""Daily trip count series, with missing dates filled with 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    date_add,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from farelane.operators.trips import filter_dates
from farelane.operators.zones import with_borough
from farelane.settings import DateSpan

# Use 52 weeks so that year-over-year comparisons fall on the same day of the week.
YOY_LAG_DAYS = 52 * 7


def explode_dates(span: DateSpan) -> Column:
    """Return a generator expression that yields one ``pickup_date`` per day in the span."""
    return explode(sequence(lit(span.first), lit(span.last))).alias("pickup_date")


def build_date_spine(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Build a date spine with one row per ``pickup_date`` in the span."""
    return spark.range(1, numPartitions=1).select(explode_dates(span))


def count_daily_trips(
    trips: DataFrame, span: DateSpan, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``trip_count`` per key and ``pickup_date``, omitting days without trips."""
    grouped = filter_dates(trips, span).groupBy(*keys, "pickup_date")
    return grouped.agg(count("*").alias("trip_count"))


def fill_missing_dates(
    daily_counts: DataFrame, span: DateSpan, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and date in the span, filling missing counts with 0.

    Each key's counts are collected into a single map, bounded at one entry per day.
    """
    counts_by_date = map_from_entries(collect_list(struct("pickup_date", "trip_count")))
    return (
        daily_counts.groupBy(*keys)
        .agg(counts_by_date.alias("by_date"))
        .select("*", explode_dates(span))
        .withColumn(
            "trip_count", expr("coalesce(try_element_at(by_date, pickup_date), 0)")
        )
        .drop("by_date")
    )


def borough_days(
    daily_zone_counts: DataFrame, zones: DataFrame, span: DateSpan
) -> DataFrame:
    """Roll up daily pickup zone counts into a zero-filled daily series per known borough."""
    daily_counts = (
        with_borough(daily_zone_counts, zones)
        .filter("borough IS NOT NULL")
        .groupBy("borough", "pickup_date")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    return fill_missing_dates(daily_counts, span, ["borough"])


def with_rolling_7d_counts(
    daily_counts: DataFrame, lag_days: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the trailing 7-day sum ``trips_7d`` and its value ``lag_days`` earlier, ``baseline_7d``.

    Each daily count is exploded to the 14 dates whose windows include it, so the input may have
    missing or duplicate dates. Dates on which both sums would be 0 may be omitted.
    """
    day_offsets = sorted({*range(7), *range(lag_days, lag_days + 7)})
    return (
        daily_counts.withColumn("shift", explode(lit(day_offsets)))
        .groupBy(*keys, date_add("pickup_date", "shift").alias("pickup_date"))
        .agg(
            expr("sum(if(shift = 0, trip_count, 0))").alias("trip_count"),
            expr("sum(if(shift < 7, trip_count, 0))").alias("trips_7d"),
            expr(f"sum(if(shift >= {lag_days}, trip_count, 0))").alias("baseline_7d"),
        )
    )
