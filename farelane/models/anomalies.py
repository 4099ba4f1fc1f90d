"""Anomaly scoring for trips whose fields are individually plausible but mutually inconsistent.

The model is a set of checks. Each learns a baseline (typical value and spread) for one measure in
a context, such as distance for a route. Baselines use medians and quantiles, which are robust to
outliers in the training data. Scoring per check lets each score be attributed to a reason.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, isnull, lit, struct

from farelane.functions.times import seconds_between
from farelane.operators.cleaning import with_column_no_pushdown
from farelane.operators.joins import join_lookup
from farelane.operators.ranks import exact_quantiles
from farelane.schema import CHARGE_COLUMNS, ROUTE_KEYS
from farelane.sources.dataset import read_trips
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder


class AnomalyCheck(NamedTuple):
    """SQL expressions for a measure and its grouping context, plus a lower bound on its spread."""

    measure: str
    context: tuple[str, ...]
    min_spread: float


_DISTANCE_BAND = "floor(2 * log2(trip_distance))"

# Measures are on a log scale, so a spread of 0.1 is roughly +/-10%.
ANOMALY_CHECKS = {
    "distance_for_route": AnomalyCheck("ln(trip_distance)", ROUTE_KEYS, 0.1),
    "duration_for_distance": AnomalyCheck(
        "ln(seconds / trip_distance)", (_DISTANCE_BAND, "hour(pickup_ts) DIV 3"), 0.1
    ),
    "fare_for_distance": AnomalyCheck(
        "asinh(fare_amount)", (_DISTANCE_BAND, "rate_code_id"), 0.1
    ),
    "tip_for_fare": AnomalyCheck(
        "asinh(tip_amount / (abs(fare_amount) + 5))", ("payment_type",), 0.05
    ),
    "total_for_charges": AnomalyCheck(
        f"asinh(total_amount - {' - '.join(CHARGE_COLUMNS)})", ("vendor_id",), 0.5
    ),
}

# Histogram bin width. Binning the measures bounds the histogram size for each context.
_STEP = 0.01

# Distance from a normal distribution's mean to its 10th or 90th percentile, in standard deviations.
_DECILE_IN_SIGMAS = 1.2816

# The deviation assigned to a NaN or infinite measure.
_INVALID_VALUE = 100.0


def score_trip_anomalies(
    trips: DataFrame, model_path: str, threshold: float = 6.0
) -> DataFrame:
    """Fit and save the baselines, then score every trip against the saved copy."""
    scored = score_trips(trips, store(fit_baselines(trips), model_path))
    return scored.select(
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_KEYS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "main_reason",
        (col("anomaly_score") >= threshold).alias("is_anomaly"),
    )


def fit_baselines(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute ``low`` (p10), ``usual`` (median) and ``high`` (p90) per ``check`` and ``context``.

    Contexts with fewer than ``min_trips`` trips are dropped. As a fallback, each check has a row
    with a null context, fitted on all trips.
    """
    binned_measures = (
        struct(
            lit(name).alias("check"),
            _context_key(check).alias("context"),
            F.expr(f"try_cast(rint({check.measure} / {_STEP}) AS INT)").alias("steps"),
        )
        for name, check in ANOMALY_CHECKS.items()
    )
    keys = ["check", "context"]
    histograms = (
        _with_duration_seconds(trips)
        .select(inline(array(*binned_measures)))
        .filter("steps IS NOT NULL")
        .groupBy(*keys, "steps")
        .count()
        .withColumn("context", F.expr("explode(array(context, NULL))"))
        .groupBy(*keys, (col("steps") * _STEP).alias("value"))
        .agg(F.sum("count").alias("n"))
    )
    quantiles = {"low": 0.1, "usual": 0.5, "high": 0.9}
    trip_count = F.sum("n").alias("trips")
    baselines = exact_quantiles(
        histograms, keys, "value", quantiles, trip_count, few_values=True
    )
    return baselines.filter(isnull("context") | (col("trips") >= min_trips))


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (the L2 norm of the per-check deviations) and ``main_reason``.

    Deviations are in standard deviations, estimated from the side of the median the value is on.
    A check that cannot be evaluated, e.g. for a trip with no dropoff time, contributes 0.
    """
    # Safe to collect: one row per check.
    global_baselines = {
        row.check: row for row in baselines.filter("context IS NULL").collect()
    }
    scored = _with_duration_seconds(trips)
    for name, check in ANOMALY_CHECKS.items():
        if name not in global_baselines:
            scored = scored.withColumn(name, lit(0.0))
            continue
        quantile_columns = ("low", "usual", "high")
        lookup = baselines.filter(col("check") == name).select(
            "context", *quantile_columns
        )
        decile_distance = "abs(if(measure > usual, high, low) - usual)"
        spread = (
            f"greatest({decile_distance} / {_DECILE_IN_SIGMAS}, {check.min_spread})"
        )
        scored = (
            join_lookup(
                scored.withColumn("context", _context_key(check)), lookup, ["context"]
            )
            .fillna(
                {column: global_baselines[name][column] for column in quantile_columns}
            )
            .withColumn("measure", F.expr(check.measure))
            .withColumn(
                name,
                F.expr(
                    f"least(nvl(abs(measure - usual) / {spread}, 0), {_INVALID_VALUE})"
                ),
            )
            .drop("context", "measure", *quantile_columns)
        )

    score = F.expr(f"sqrt({' + '.join(f'{name} * {name}' for name in ANOMALY_CHECKS)})")
    deviations = (
        struct(col(name).alias("size"), lit(name).alias("name"))
        for name in ANOMALY_CHECKS
    )
    reason = greatest(*deviations)["name"]
    return scored.select(
        *trips.columns, score.alias("anomaly_score"), reason.alias("main_reason")
    )


def _with_duration_seconds(trips: DataFrame) -> DataFrame:
    """Add the trip duration as ``seconds``, at least 1. Unlike in reports, outliers are kept."""
    elapsed = seconds_between(col("pickup_ts"), col("dropoff_ts"))
    with_duration = with_column_no_pushdown(trips, "seconds", elapsed)
    return with_duration.withColumn("seconds", F.expr("if(seconds < 1, 1, seconds)"))


def _context_key(check: AnomalyCheck) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each expression.
    return F.expr(
        f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in check.context)})"
    )


def run_score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean trip for unusual combinations of distance, duration, zones and amounts."""
    return score_trip_anomalies(
        read_trips(spark, data_dir), new_work_folder(spark, "trip-norms")
    )
