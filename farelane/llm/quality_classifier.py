"""Document quality classifier using gradient-boosted trees on document-level text statistics.

    model = fit_quality_model(docs, labels)
    scored = score_quality(docs, model)

The features describe text structure rather than vocabulary, so one model covers several languages.
"""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from farelane.llm.arrays import to_list_array
from farelane.llm.boosted_trees import BoostedTrees, BoostingSettings, fit_trees
from farelane.llm.columns import with_text_fields
from farelane.llm.examples import labelled_sample
from farelane.llm.texts import iter_texts, text_bytes
from farelane.sources.shipping import ship_library

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_end": b".!?",
    "clause_mark": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)

STATISTICS = (
    "log_words",
    "log_words_per_line",
    "log_mean_word_length",
    "log_longest_word",
    "distinct_word_share",
    "vocabulary_growth",
    "commonest_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "distinct_line_share",
    "finished_line_share",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingSettings | None = None,
) -> BoostedTrees:
    """Train a model to predict ``labels.label`` on at most ``max_examples`` documents.

    Features are computed on the executors, so the driver collects twenty values per example
    instead of the text. With no usable labels every score is 0.5; with a single class, every
    score is biased toward that class.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _statistics_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    sample_df = labelled_sample(docs, labels, max_examples)
    features_df = sample_df.select(
        "doc_id", "label", extract_features(text_bytes()).alias("statistics")
    )
    examples = features_df.toArrow().sort_by("doc_id")
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(STATISTICS))
    return fit_trees(
        features, examples["label"].to_numpy(), settings or BoostingSettings()
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of label 1, in one pass without a shuffle.

    The score depends only on the text. Null, empty and blank texts have all-zero features and
    therefore get the same score.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("score double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [model.predict(_statistics_matrix(texts))], ["score"]
        )

    return with_text_fields(docs, predict_scores)


def text_statistics(text: bytes) -> list[float]:
    """Compute the feature vector for a text, in :data:`STATISTICS` order."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n_words, word_counts = len(words), Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return [
        math.log1p(n_words),
        math.log(n_words / len(lines)),
        math.log(sum(map(len, words)) / n_words),
        math.log(max(map(len, word_counts))),
        len(word_counts) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        max(word_counts.values()) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(set(zip(words, words[1:], strict=False))) + 1) / n_words,
        len(set(lines)) / len(lines),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        *byte_freqs @ _CLASS_MATRIX,
    ]


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_statistics(text) for text in iter_texts(texts)]
    return np.array(rows).reshape(-1, len(STATISTICS))
