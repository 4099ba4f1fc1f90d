"""Predict whether a trip will be paid in cash or by card.

Amounts are excluded from the features: only card tips are recorded, so they would leak the label.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor

from farelane.functions.labels import CARD, CASH
from farelane.models.training import (
    FeatureColumns,
    report_metrics,
    split_by_day,
    build_training_set,
    with_features,
)
from farelane.operators.ranks import with_running_totals
from farelane.schema import ROUTE_KEYS
from farelane.sources.dataset import read_trips
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder

_FEATURE_COLUMNS = FeatureColumns(
    numbers=("log_miles", "clock_sine", "clock_cosine"),
    categories=("pickup_location_id",),
)

# The precision of the prior on a zone's effect on the log odds.
_PRIOR_PRECISION = 2


def predict_cash_payment(
    trips: DataFrame, folder: str, bin_width: float = 0.25
) -> DataFrame:
    """Train and save a model, reload it to score the held-out trips, and report its AUC.

    See :func:`train_cash_model` for ``bin_width``.
    """
    labelled = trips.filter(col("payment_type").isin(CARD, CASH)).selectExpr(
        "pickup_ts",
        *ROUTE_KEYS,
        "passenger_count",
        "trip_distance",
        f"payment_type = {CASH} paid_cash",
    )
    training, held_out = split_by_day(labelled)
    train_cash_model(training, bin_width).write().overwrite().save(f"{folder}/model")

    scored = score_cash(held_out, LogisticRegressionModel.load(f"{folder}/model"))
    predictions = store(scored, f"{folder}/predictions")
    report_metrics(area_under_roc(predictions, "paid_cash", "cash_probability"), folder)
    return predictions


def train_cash_model(
    trips: DataFrame, bin_width: float = 0.25
) -> LogisticRegressionModel:
    """Fit a logistic regression of ``paid_cash`` on pickup zone, distance and time of day.

    All trips are used, grouped by zone, hour, label and log-distance bin of width ``bin_width``.
    Each group becomes one weighted example at its mean log distance, so solver cost stops growing
    with the number of trips. A width of 0 groups only equal distances, which is exactly equivalent
    to fitting on the individual trips.
    """
    distance_bin = (
        floor(col("log_miles") / bin_width) if bin_width else col("log_miles")
    )
    label = col("paid_cash").cast("double").alias("label")
    grouped = _with_feature_columns(trips).groupBy(
        *_FEATURE_COLUMNS.categories, "hour", label, distance_bin.alias("band")
    )
    means = (avg(name).alias(name) for name in _FEATURE_COLUMNS.numbers)
    examples, total_trips = build_training_set(
        grouped.agg(count("*").alias("trips"), *means), _FEATURE_COLUMNS
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="trips",
        regParam=_PRIOR_PRECISION / total_trips,
        standardization=False,
        maxIter=30,
    )
    return estimator.fit(examples)


def score_cash(trips: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add each trip's ``cash_probability``."""
    scored = model.transform(
        with_features(_with_feature_columns(trips), _FEATURE_COLUMNS)
    )
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(*trips.columns, probability.alias("cash_probability"))


def area_under_roc(
    scored: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Compute exact AUC: the probability that a positive outscores a negative (ties count half)."""
    counts = scored.groupBy(score_column).agg(
        count_if(label_column).alias("hits"),
        count_if(~col(label_column)).alias("misses"),
    )
    negative_share_below = "try_divide(misses_so_far - misses / 2, misses_total)"
    return with_running_totals(counts, [], [score_column], ["misses"]).selectExpr(
        "sum(hits + misses) AS held_out_trips",
        f"try_divide(sum(hits * {negative_share_below}), sum(hits)) AS area_under_roc",
    )


def _with_feature_columns(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        "ln(trip_distance) AS log_miles",
        "hour(pickup_ts) AS hour",
        "sin(hour * pi() / 12) AS clock_sine",
        "cos(hour * pi() / 12) AS clock_cosine",
    )


def run_predict_cash_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cash payment classifier and score the held-out trips."""
    return predict_cash_payment(
        read_trips(spark, data_dir), new_work_folder(spark, "cash-model")
    )
