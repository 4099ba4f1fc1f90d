"""Select terms that predict toxicity using sequential covering.

A term is a lowercased word or a stem: the first four to eight characters of a longer word, which
groups related word forms. A feature (the ``cue`` column) indicates that a term is either present
or repeated in a text.

The most common type of abuse masks rarer ones: a feature shared by three of a hundred toxic
examples could be due to chance. Each iteration therefore removes the examples covered by the
selected features and searches again. Among five remaining examples, the same feature is significant.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log, when

from farelane.llm.shingles import shingle_hashes
from farelane.llm.texts import iter_texts, text_bytes
from farelane.sources.workspace import Materializer

STEM_LENGTHS = range(4, 9)

_WORD_PATTERN = re.compile(r"\w+")
_REPEAT_SUFFIX = "+"

# A task flushes its partial counts once it holds this many distinct features.
_FEATURES_IN_MEMORY = 400_000


def extract_words(text: bytes) -> list[str]:
    """Split the text into lowercased runs of word characters."""
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


def extract_stems(words: Collection[str]) -> list[str]:
    """Return each word's proper prefixes of :data:`STEM_LENGTHS`, marked with a trailing ``*``."""
    return [
        f"{word[:length]}*"
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    ]


def select_discriminative_terms(
    sample_df: DataFrame, max_terms: int, materialize: Materializer
) -> list[str]:
    """Return up to ``max_terms`` terms that predict ``label`` 1, or none if a class is missing."""
    texts_df = sample_df.select("label", text_bytes().alias("text"))
    uncovered_df = materialize(_dedupe_by_minhash(texts_df.filter("label = 1")))
    clean_df = texts_df.filter("label = 0")
    n_toxic = uncovered_df.count()
    n_clean = clean_df.count()
    if not (n_toxic and n_clean):
        return []
    # A feature found in only one toxic example is never statistically significant.
    shared_df = _count_features(uncovered_df, "toxic").filter("toxic > 1")
    candidates_df = counts_df = materialize(
        shared_df.join(_count_features(clean_df, "clean"), "cue", "left").fillna(0)
    )

    terms = {}
    while n_toxic > 1 and (
        features := _select_significant_features(
            counts_df, n_toxic, n_clean, max_terms - len(terms)
        )
    ):
        terms |= dict.fromkeys(
            feature.removesuffix(_REPEAT_SUFFIX) for feature in features
        )
        uncovered_df = materialize(
            _drop_texts_with_features(uncovered_df, set(features))
        )
        n_toxic = uncovered_df.count()
        counts_df = _count_features(uncovered_df, "toxic").join(
            candidates_df.drop("toxic"), "cue"
        )
    return list(terms)


def _extract_features(text: bytes) -> set[str]:
    word_counts = Counter(extract_words(text))
    stem_counts = Counter(extract_stems(word_counts))
    repeated_terms = [word for word, count in word_counts.items() if count > 1]
    repeated_terms += extract_stems(repeated_terms) + [
        stem for stem, count in stem_counts.items() if count > 1
    ]
    return {
        *word_counts,
        *stem_counts,
        *(term + _REPEAT_SUFFIX for term in repeated_terms),
    }


def _count_features(texts_df: DataFrame, output_col: str) -> DataFrame:
    """Return each feature as ``cue``, with its document frequency in ``output_col``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush_counts() -> pa.RecordBatch:
            columns = [
                pa.array(counts, pa.string()),
                pa.array(counts.values(), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, ["cue", "texts"])

        for batch in batches:
            for text in iter_texts(batch["text"]):
                counts.update(_extract_features(text))
                if len(counts) >= _FEATURES_IN_MEMORY:
                    yield flush_counts()
        yield flush_counts()

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "cue string, texts long"
    )
    return partial_counts_df.groupBy("cue").agg(F.sum("texts").alias(output_col))


def _select_significant_features(
    counts_df: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> list[str]:
    """Return the top features overrepresented in toxic examples, using a likelihood-ratio test."""
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    # Correct for multiple comparisons: more examples mean more features that could pass by chance.
    is_significant = log_likelihood_ratio > math.log(30 * (n_toxic + n_clean))
    significant_df = counts_df.filter(
        is_significant & (toxic / n_toxic > 5 * clean / n_clean)
    )
    return [
        row.cue
        for row in significant_df.orderBy(log_likelihood_ratio.desc(), "cue").take(
            max_features
        )
    ]


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    class_terms = (
        when(n > 0, n * log(n / (toxic + clean))).otherwise(0) for n in (toxic, clean)
    )
    return sum(class_terms)


def _drop_texts_with_features(texts_df: DataFrame, features: set[str]) -> DataFrame:
    @arrow_udf("boolean")
    def is_uncovered(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                features.isdisjoint(_extract_features(text))
                for text in iter_texts(batch)
            ],
            pa.bool_(),
        )

    return texts_df.filter(is_uncovered("text"))


def _dedupe_by_minhash(texts_df: DataFrame) -> DataFrame:
    """Keep one text per MinHash so rare words in heavily duplicated texts don't look significant."""

    @arrow_udf("long")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_hashes(text, 3).min(initial=2**62) for text in iter_texts(batch)]
        )

    minhash_groups = texts_df.withColumn("family", compute_minhash("text")).groupBy(
        "family"
    )
    return minhash_groups.agg(F.min("text").alias("text")).drop("family")
