"""Approximate quantiles, distinct counts and top routes from mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from farelane.functions.amounts import finite_or_null
from farelane.operators.trips import (
    filter_dates,
    filter_period,
    filter_has_route,
    with_duration,
)
from farelane.schema import ROUTE_KEYS
from farelane.settings import LOADED_SPAN, DEFAULT_PERIOD, DateSpan, Period
from farelane.sources.dataset import read_trips
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def approx_trip_quantiles(trips: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate distance, total and duration quantiles per pickup zone.

    The rank error is at most n / ``accuracy``.
    """
    metrics = {
        "distance": "trip_distance",
        "total": finite_or_null("total_amount"),
        "seconds": "seconds",
    }
    probabilities = list(_QUANTILES.values())
    summaries = (
        struct(
            lit(name).alias("metric"),
            count(column).alias("value_count"),
            percentile_approx(column, probabilities, accuracy)
            .cast("array<double>")
            .alias("points"),
        )
        for name, column in metrics.items()
    )
    return (
        with_duration(trips)
        .groupBy("pickup_location_id")
        .agg(array(*summaries).alias("summaries"))
        .select("pickup_location_id", inline("summaries"))
        .filter("value_count > 0")
        .selectExpr(
            "*",
            *(f"points[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
        .drop("points")
    )


def daily_route_sketches(
    trips: DataFrame, span: DateSpan = LOADED_SPAN, precision: int = 15
) -> DataFrame:
    """Return each day's trip count and HyperLogLog sketches of its routes and route-hours.

    At the default precision a sketch takes at most 32 KiB and has a standard error of 0.6%.
    """
    epoch_hour = unix_date("pickup_date") * 24 + hour("pickup_ts")
    return (
        filter_has_route(filter_dates(trips, span))
        .groupBy("pickup_date")
        .agg(
            count("*").alias("trip_count"),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS), precision).alias("routes"),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS, epoch_hour), precision).alias(
                "route_hours"
            ),
        )
    )


def approx_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct routes and route-hours per day, month and year."""
    periods_expr = """
        stack(3, 'day', pickup_date,
                 'month', trunc(pickup_date, 'month'),
                 'year', trunc(pickup_date, 'year')) AS (grain, period_start)
    """

    def estimate_cardinality(column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(column)).alias(column)

    return (
        sketches_df.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            estimate_cardinality("routes"),
            estimate_cardinality("route_hours"),
        )
    )


def approx_frequent_routes(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    share: float = 0.002,
    error: float = 0.0005,
) -> DataFrame:
    """Find heavy-hitter routes that account for at least ``share`` of a year's trips.

    Counts are accurate to within ``error`` times the yearly total. Each task keeps one Misra-Gries
    sketch per year, whose size depends only on ``error``. The sketch is sized for ``error / 2``
    and filtered at ``share - error / 2``, so that no route at ``share`` is missed and none below
    ``share - error`` is reported.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error} and {share}")
    threshold = share - error / 2
    num_counters = math.ceil(4 / (error / 2))
    max_routes = min(num_counters, math.ceil(1 / (share - error)))
    route_key = "concat_ws(' ', pickup_location_id, dropoff_location_id)"
    return (
        filter_has_route(filter_period(trips, period))
        .groupBy("year")
        .agg(
            count("*").alias("year_trips"),
            expr(f"approx_top_k({route_key}, {max_routes}, {num_counters})").alias(
                "leaders"
            ),
        )
        .select("year", "year_trips", inline("leaders"))
        .filter(col("count") >= col("year_trips") * threshold)
        .selectExpr(
            "year",
            "bigint(split_part(item, ' ', 1)) AS pickup_location_id",
            "bigint(split_part(item, ' ', 2)) AS dropoff_location_id",
            "count AS estimated_trips",
            "year_trips",
        )
    )


def run_approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of distance, duration and total for every pickup zone."""
    return approx_trip_quantiles(read_trips(spark, data_dir))


def run_approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct routes per day, month and year."""
    sketches_df = daily_route_sketches(read_trips(spark, data_dir))
    return approx_distinct_routes(
        store(sketches_df, new_work_folder(spark, "route-sketches"))
    )


def run_approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequent routes, with approximate trip counts."""
    return approx_frequent_routes(read_trips(spark, data_dir))
