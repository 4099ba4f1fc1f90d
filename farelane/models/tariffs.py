"""Tariff rates estimated from observed fares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr

from farelane.operators.trips import timed_trips
from farelane.sources.dataset import read_trips


def fit_fare_tariff(
    trips: DataFrame, max_fare: float = 500, max_miles: float = 50, min_trips: int = 30
) -> DataFrame:
    """Fit fare = base + per_mile * miles + per_minute * minutes by least squares for each tariff.

    The fit is solved in closed form from means and covariances aggregated in a single pass. It is
    null when distance and duration are collinear or either is constant.
    """
    metered_trips = (
        timed_trips(trips)
        .filter(
            f"fare_amount > 0 AND fare_amount <= {max_fare} AND trip_distance <= {max_miles}"
        )
        .filter("rate_code_id IS NOT NULL")
        .selectExpr(
            "*",
            "trip_distance AS miles",
            "seconds / 60 AS minutes",
            "fare_amount AS fare",
        )
    )
    variables = ("miles", "minutes", "fare")
    pairs = combinations_with_replacement(variables, 2)
    moments = metered_trips.groupBy("rate_code_id").agg(
        count("*").alias("trip_count"),
        expr("min(miles) < max(miles) AND min(minutes) < max(minutes)").alias("varied"),
        *(avg(name).alias(name) for name in variables),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    determinant = "(miles_miles * minutes_minutes - miles_minutes * miles_minutes)"
    is_full_rank = f"varied AND {determinant} > 1e-12 * miles_miles * minutes_minutes"
    fits = moments.filter(col("trip_count") >= min_trips).selectExpr(
        "*",
        f"if({is_full_rank}, {determinant}, NULL) AS determinant",
        "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
        "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        "fare - per_mile * miles - per_minute * minutes AS base_fare",
        "sqrt(abs(fare_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
    result_columns = ("base_fare", "per_mile", "per_minute", "rmse")
    return fits.select(
        "rate_code_id", "trip_count", *(F.round(c, 4).alias(c) for c in result_columns)
    )


def run_fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tariff's base fare, price per mile and price per minute."""
    return fit_fare_tariff(read_trips(spark, data_dir))
