"""Trip duration prediction from pickup time, route and distance."""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, log

from farelane.models.training import (
    FeatureColumns,
    report_metrics,
    split_by_day,
    build_training_set,
    with_features,
)
from farelane.operators.ranks import exact_quantiles, value_counts
from farelane.operators.trips import timed_trips
from farelane.schema import ROUTE_KEYS
from farelane.settings import MAX_TRIP_SECONDS
from farelane.sources.dataset import read_trips
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder

_FEATURE_COLUMNS = FeatureColumns(
    numbers=("log_miles", "log_miles_squared"),
    categories=(*ROUTE_KEYS, "hour_of_day_type", "calendar_month"),
)

# L2 regularization strength: coefficients shrink as if this many extra trips showed no effect.
_PRIOR_TRIPS = 10


def predict_trip_duration(trips: DataFrame, output_dir: str) -> DataFrame:
    """Train and save a model, reload it to score the holdout set, and report mean absolute error.

    The error is compared with a baseline that always predicts the median training duration.
    """
    train_df, holdout_df = split_by_day(timed_trips(trips))
    train_duration_model(train_df).write().overwrite().save(f"{output_dir}/model")

    scored = score_durations(
        holdout_df, LinearRegressionModel.load(f"{output_dir}/model")
    )
    columns = (
        "pickup_ts",
        *ROUTE_KEYS,
        "trip_distance",
        "seconds actual_seconds",
        "predicted_seconds",
    )
    predictions = store(scored.selectExpr(*columns), f"{output_dir}/predictions")

    duration_counts = value_counts(train_df, [], "seconds")
    median = exact_quantiles(
        duration_counts, [], "seconds", {"median": 0.5}, few_values=True
    ).first()[0]
    metrics = predictions.selectExpr(
        "count(*) AS held_out_trips",
        "avg(abs(predicted_seconds - actual_seconds)) AS mean_absolute_error",
        f"avg(abs({median} - actual_seconds)) AS baseline_mean_absolute_error",
    )
    report_metrics(metrics, output_dir)
    return predictions


def train_duration_model(trips: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on log duration, so that traffic effects are multiplicative."""
    labelled = _with_feature_columns(trips).withColumns(
        {"label": log("seconds"), "trips": lit(1)}
    )
    examples, total_trips = build_training_set(labelled, _FEATURE_COLUMNS)
    ridge = LinearRegression(
        regParam=_PRIOR_TRIPS / total_trips, standardization=False, maxIter=30
    )
    return ridge.fit(examples)


def score_durations(trips: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the valid duration range."""
    scored = model.transform(
        with_features(_with_feature_columns(trips), _FEATURE_COLUMNS)
    )
    seconds = expr(
        f"round(exp(least(greatest(prediction, 0), {math.log(MAX_TRIP_SECONDS)})), 1)"
    )
    return scored.select(*trips.columns, seconds.alias("predicted_seconds"))


def _with_feature_columns(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        "ln(trip_distance) AS log_miles",
        "pow(ln(trip_distance), 2) AS log_miles_squared",
        "hour(pickup_ts) + if(weekday(pickup_ts) >= 5, 24, 0) AS hour_of_day_type",
        "year * 12 + month AS calendar_month",
    )


def run_predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip duration model and score the holdout set."""
    output_dir = new_work_folder(spark, "duration-model")
    return predict_trip_duration(read_trips(spark, data_dir), output_dir)
