"""Size-bounded sampling, for example of labelled documents to train a classifier."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, shiftrightunsigned, xxhash64

from farelane.sources.workspace import materialize, scratch_tables


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` rows, sampled by hash.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are
    ids that have conflicting labels or do not match exactly one row of ``docs``. The sample is
    bounded, so its ids are broadcast to avoid shuffling the text.
    """
    int_labels = labels.select("doc_id", col("label").cast("int").alias("label"))
    avg_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    valid_labels = avg_labels.filter("label IN (0, 1)").join(
        unique_ids, "doc_id", "semi"
    )
    with scratch_tables(docs.sparkSession) as materializer:
        valid_labels = materializer(
            valid_labels.withColumn("label", col("label").cast("int"))
        )
        sampled_labels = materialize(
            sample_rows_by_hash(valid_labels, "doc_id", max_examples)
        )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def sample_rows_by_hash(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows of a materialized table whose unique ``key`` hashes lowest."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    # The lowest hashes fall well below this cutoff, so prefilter to keep the single-task sort small.
    candidates = df.filter(normalized_hash * df.count() < 2 * num_rows + 100)
    return candidates.orderBy(normalized_hash, key).limit(num_rows)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
