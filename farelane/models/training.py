"""Shared helpers for prediction jobs: train/holdout split, feature assembly and metrics.

A job's output directory holds the saved ``model``, holdout ``predictions`` and metrics (``figures``).
"""

import logging
import math
from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth

from farelane.sources.parquet import store
from farelane.sources.workspace import materialize

log = logging.getLogger(__name__)

LAST_TRAINING_DAY = 24

_HASHED_FEATURES = 2**14
_EXAMPLES_PER_TASK = 100_000


class FeatureColumns(NamedTuple):
    """A model's numeric and categorical input columns."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]


def split_by_day(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (the first days of each month) and a holdout set."""
    is_training = dayofmonth("pickup_ts") <= LAST_TRAINING_DAY
    return trips.filter(is_training), trips.filter(~is_training)


def build_training_set(
    examples: DataFrame, inputs: FeatureColumns
) -> tuple[DataFrame, int]:
    """Add ``features`` to labelled examples and return them with the sum of their ``trips``.

    Only the columns the model needs are materialized, without a shuffle, so solver iterations do
    not parse and clean the trips again.
    """
    train_df = materialize(
        examples.select(*inputs.numbers, *inputs.categories, "label", "trips")
    )
    row_count, total_trips = train_df.selectExpr("count(*)", "sum(trips)").first()
    if not row_count:
        raise ValueError("there are no trips to train on")
    # Iterations do little work per example, so scheduling overhead would dominate small partitions.
    return (
        with_features(train_df, inputs).coalesce(
            math.ceil(row_count / _EXAMPLES_PER_TASK)
        ),
        total_trips,
    )


def with_features(df: DataFrame, inputs: FeatureColumns) -> DataFrame:
    """Add the ``features`` vector.

    Categorical features are hashed, so the model has a fixed size and null or unseen ids
    contribute nothing to a prediction.
    """
    categorical = list(inputs.categories)
    hasher = FeatureHasher(
        inputCols=categorical,
        categoricalCols=categorical,
        outputCol="hashed",
        numFeatures=_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*inputs.numbers, "hashed"], outputCol="features"
    )
    # Keep only the vector size; otherwise every task loads the assembler's per-feature metadata.
    size_metadata = {"ml_attr": {"num_attrs": len(inputs.numbers) + _HASHED_FEATURES}}
    return assembler.transform(hasher.transform(df)).withMetadata(
        "features", size_metadata
    )


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write and log a single row of model evaluation metrics."""
    log.info(
        "%s: %s", output_dir, store(metrics, f"{output_dir}/figures").first().asDict()
    )
