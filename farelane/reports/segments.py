"""Year-over-year demand change by trip segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from farelane.functions.labels import payment_label
from farelane.operators.trips import filter_period
from farelane.operators.years import rename_year_columns, trips_per_year
from farelane.operators.zones import with_borough
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips, read_zones

_TIME_OF_DAY_BUCKET = """
    CASE WHEN hour(pickup_ts) < 6 THEN 'night' WHEN hour(pickup_ts) < 12 THEN 'morning'
         WHEN hour(pickup_ts) < 18 THEN 'afternoon' ELSE 'evening' END
"""
_DISTANCE_BUCKET = """
    CASE WHEN trip_distance <= 1 THEN 'up to 1 mile' WHEN trip_distance <= 3 THEN '1 to 3 miles'
         WHEN trip_distance <= 10 THEN '3 to 10 miles' ELSE 'over 10 miles' END
"""


def demand_change_by_segment(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Break down the change in trip count between two years along six dimensions.

    Within a ``dimension``, ``share_of_change`` sums to 1 and ``excess_trips`` sums to 0.
    ``excess_trips`` is a segment's actual count minus the count expected from the citywide trend.
    Trips are aggregated once by all dimensions, so only the aggregated counts are unpivoted.
    """
    dimensions = {
        "time_of_day": expr(_TIME_OF_DAY_BUCKET),
        "day_type": expr("if(weekday(pickup_ts) < 5, 'weekday', 'weekend')"),
        "distance": expr(_DISTANCE_BUCKET),
        "party": expr("if(passenger_count = 1, 'alone', 'group')"),
        "payment": payment_label(),
    }
    trip_counts = (
        filter_period(trips, period)
        .withColumns(dimensions)
        .groupBy("pickup_location_id", *dimensions)
        .agg(*trips_per_year(period))
    )
    segments = (
        with_borough(trip_counts, zones)
        .unpivot(
            ["trips_before", "trips_after"],
            ["borough", *dimensions],
            "dimension",
            "segment",
        )
        .groupBy("dimension", "segment")
        .agg(
            F.sum("trips_before").alias("trips_before"),
            F.sum("trips_after").alias("trips_after"),
        )
    )

    before = col("trips_before")
    after = col("trips_after")
    dimension_window = Window.partitionBy("dimension")
    city_ratio = try_divide(
        F.sum(after).over(dimension_window), F.sum(before).over(dimension_window)
    )
    metrics = {
        "ratio": try_divide(after, before),
        "share_of_change": try_divide(
            after - before, F.sum(after - before).over(dimension_window)
        ),
        "excess_trips": after - before * city_ratio,
    }
    return rename_year_columns(segments.withColumns(metrics), period)


def run_demand_change_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down demand change by borough, time, day type, distance, party size and payment."""
    return demand_change_by_segment(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
