"""Estimated savings from pooling small parties that travel the same route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, floor

from farelane.functions.times import clock_seconds
from farelane.operators.trips import filter_period, filter_has_route
from farelane.schema import ROUTE_KEYS
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips

# Parties of one or two pack into four seats without gaps, so cabs = ceil(passengers / seats).
_SEATS = 4
_MAX_PARTY_SIZE = 2


def poolable_trips(
    trips: DataFrame, period: Period = DEFAULT_PERIOD, bucket_minutes: int = 15
) -> DataFrame:
    """Estimate monthly rides and miles saved by pooling trips per route and time bucket.

    A pool consists of parties of one or two with the same route and pickup time bucket. Each saved
    ride saves the pool's mean distance. Pools are only aggregated, without collecting or pairing
    their trips, so a high-volume route costs no more than a low-volume one.
    """
    time_bucket = floor(clock_seconds(col("pickup_ts")) / (60 * bucket_minutes))
    pools = (
        filter_has_route(filter_period(trips, period))
        .filter(col("passenger_count").between(1, _MAX_PARTY_SIZE))
        .groupBy("year", "month", *ROUTE_KEYS, time_bucket)
        .agg(
            count("*").alias("parties"),
            (count("*") - ceil(F.sum("passenger_count") / _SEATS)).alias("saved"),
            avg("trip_distance").alias("miles"),
        )
    )
    return pools.groupBy("year", "month").agg(
        F.sum("parties").alias("small_party_trips"),
        expr("sum(if(parties > 1, parties, 0))").alias("pooled_trips"),
        F.sum("saved").alias("rides_saved"),
        expr("sum(saved * miles)").alias("miles_saved"),
        expr("sum(saved) / sum(parties)").alias("share_saved"),
    )


def run_poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides and miles that pooling trips on the same route would have saved."""
    return poolable_trips(read_trips(spark, data_dir))
