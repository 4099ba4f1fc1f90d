"""Recover or impute missing dropoff times in clean trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, lit, when

from farelane.functions.times import add_seconds, parse_dropoff
from farelane.operators.joins import join_lookup
from farelane.operators.ranks import exact_quantiles
from farelane.operators.trips import filter_has_route, timed_trips
from farelane.schema import ROUTE_KEYS
from farelane.settings import ISO_FORMAT
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import checkpoint


def repair_missing_dropoffs(trips: DataFrame) -> DataFrame:
    """Recover or impute each missing dropoff time and record the ``method`` used.

    ``parsed`` reads the ISO format, which cleaning doesn't accept for dropoffs. ``route`` adds the
    route's median duration to the pickup time, and ``overall`` falls back to the median of all
    trips. The method is ``none`` when no trip has a duration to impute from.
    """
    group_keys = [*ROUTE_KEYS, "overall"]
    histograms = (
        timed_trips(trips)
        .groupingSets([[*ROUTE_KEYS, "seconds"], ["seconds"]], *ROUTE_KEYS, "seconds")
        .agg((grouping_id() > 0).alias("overall"), count("*").alias("n"))
    )
    medians = checkpoint(
        exact_quantiles(
            histograms, group_keys, "seconds", {"median": 0.5}, few_values=True
        )
    )
    overall_median = medians.filter("overall").agg(F.max("median")).first()[0]

    pickup = col("pickup_ts")
    candidates = {
        "parsed": parse_dropoff(formats=[ISO_FORMAT]),
        "route": add_seconds(pickup, col("median")),
        "overall": add_seconds(pickup, lit(overall_median).cast("bigint")),
    }
    methods = (
        when(dropoff.isNotNull(), method) for method, dropoff in candidates.items()
    )
    return join_lookup(
        trips.filter("dropoff_ts IS NULL"), filter_has_route(medians), ROUTE_KEYS
    ).select(
        "pickup_ts",
        "dropoff_text",
        *ROUTE_KEYS,
        coalesce(*candidates.values()).alias("dropoff_ts"),
        coalesce(*methods, lit("none")).alias("method"),
    )


def run_repair_missing_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover or impute missing dropoff times in the clean trips."""
    return repair_missing_dropoffs(read_trips(spark, data_dir))
