"""Fare quality checks: reconciliation of totals and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farelane.functions.amounts import MAX_DOLLARS, to_cents
from farelane.operators.joins import join_lookup
from farelane.operators.ranks import exact_quantiles, value_counts
from farelane.operators.trips import filter_has_route
from farelane.schema import CHARGE_COLUMNS, ROUTE_KEYS
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import checkpoint


def fare_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals with the sum of their charges, to the cent, per month and vendor.

    A trip with an invalid amount, such as NaN, counts as unchecked. ``usual_gap_cents`` is the most
    frequent non-zero difference, which is often a surcharge that has no column of its own.
    """
    diff_cents = to_cents("total_amount")
    for charge_col in CHARGE_COLUMNS:
        diff_cents -= to_cents(charge_col)
    group_keys = ["year", "month", "vendor_id"]
    diff_counts = trips.groupBy(*group_keys, diff_cents.alias("gap")).agg(
        count("*").alias("n")
    )
    return diff_counts.groupBy(group_keys).agg(
        expr("sum(if(gap IS NULL, n, 0))").alias("unchecked_trips"),
        expr("sum(if(gap = 0, n, 0))").alias("balanced_trips"),
        expr("sum(if(gap > 0, n, 0))").alias("over_trips"),
        expr("sum(if(gap < 0, n, 0))").alias("under_trips"),
        expr("sum(coalesce(gap, 0) * n)").alias("net_gap_cents"),
        expr("min_by(gap, struct(-n, gap)) FILTER (WHERE gap <> 0)").alias(
            "usual_gap_cents"
        ),
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare exceeds ``Q3 + iqr_multiplier * IQR`` (interquartile range).

    Fares are compared per route and rate code, and only in groups of at least ``min_trips`` trips.
    """
    group_keys = [*ROUTE_KEYS, "rate_code_id"]
    fares = (
        filter_has_route(trips)
        .filter(f"fare_amount > 0 AND fare_amount <= {MAX_DOLLARS}")
        .select(
            "pickup_ts",
            *group_keys,
            "trip_distance",
            to_cents("fare_amount").alias("fare_cents"),
        )
    )
    quartiles = exact_quantiles(
        value_counts(fares, group_keys, "fare_cents"),
        group_keys,
        "fare_cents",
        {"q1_cents": 0.25, "q3_cents": 0.75},
        F.sum("n").alias("group_trips"),
    )
    baselines = checkpoint(quartiles.filter(col("group_trips") >= min_trips))
    joined = join_lookup(fares, baselines, group_keys, "inner")
    return joined.filter(
        f"fare_cents > q3_cents + {iqr_multiplier} * (q3_cents - q1_cents)"
    )


def run_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per month and vendor whether totals equal the sum of their charges."""
    return fare_reconciliation(read_trips(spark, data_dir))


def run_route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route and rate code."""
    return route_fare_outliers(read_trips(spark, data_dir))
