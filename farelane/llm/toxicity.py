"""Toxicity scoring by k-nearest-neighbour voting, with the nearest labelled examples as evidence.

    model = fit_toxicity_model(docs, labels)
    scored = score_toxicity(docs, model)

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few abusive words make a long
text toxic but barely affect a full-vocabulary vector, whose neighbours would just share its topic
and language. Instead, each term associated with the toxic label gets a dimension, and one extra
dimension holds the total word count to distinguish a passing mention from sustained abuse. Terms
are words and their stems, selected by :mod:`farelane.llm.telling_terms`.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from farelane.llm.block_max import BlockMaxIndex
from farelane.llm.columns import pack_rows, unpack_rows, with_text_fields
from farelane.llm.examples import labelled_sample, logistic
from farelane.llm.telling_terms import (
    STEM_LENGTHS,
    extract_stems,
    select_discriminative_terms,
    extract_words,
)
from farelane.llm.texts import iter_texts, text_bytes
from farelane.sources.shipping import ship_library
from farelane.sources.workspace import scratch_tables

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR_TYPE)}
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Neighbour counts and size limits for the model, which is collected and broadcast.

    At most ``max_examples`` labelled documents are sampled. The index holds as many of them as
    fit in ``max_postings`` postings, at about 30 bytes per posting.
    """

    max_examples: int = 50_000
    max_postings: int = 1_000_000
    max_terms: int = 8192
    neighbours: int = 15
    evidence: int = 3


@dataclass(frozen=True)
class TermSpace:
    """The TF-IDF vocabulary: term IDs and their inverse document frequencies."""

    numbers: dict[str, int]
    idf: np.ndarray

    def counts(self, text: bytes) -> Counter[int]:
        """Return counts by term ID plus the word count as the last ID; empty if no term matches."""
        words = extract_words(text)
        prefixes = self._heads
        prefix_length = STEM_LENGTHS[0]
        candidates = [word for word in words if word[:prefix_length] in prefixes]
        counts = Counter(
            map(self.numbers.get, [*candidates, *extract_stems(candidates)])
        )
        counts.pop(None, None)
        if counts:
            counts[len(self.numbers)] = len(words)
        return counts

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return term IDs and L2-normalised TF-IDF weights; both are empty if no term matches."""
        terms, counts = (
            np.array(sorted(self.counts(text).items()), np.int32).reshape(-1, 2).T
        )
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / math.sqrt(weights @ weights or 1)

    @cached_property
    def _heads(self) -> set[str]:
        return {term[: STEM_LENGTHS[0]] for term in self.numbers}


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration from vote to probability."""

    settings: ToxicitySettings
    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    intercept: float = 0.0
    slope: float = 0.0

    def vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the inverse-distance-weighted share of toxic neighbours; 0 if there are none."""
        weights = cosines / (1.05 - cosines)
        return weights @ self.labels[neighbours] / (weights.sum() or 1)

    def judge(self, text: bytes) -> dict:
        """Return the toxicity ``score`` and ``evidence`` for one text."""
        terms, weights = self.space.vector(text)
        if not len(terms):
            return {"score": logistic(self.intercept), "evidence": []}
        neighbours, cosines = self.index.nearest(
            terms, weights, self.settings.neighbours
        )
        top = neighbours[: self.settings.evidence]
        return {
            "score": logistic(
                self.intercept + self.slope * self.vote(neighbours, cosines)
            ),
            "evidence": list(
                zip(self.doc_ids[top], self.labels[top], cosines, strict=False)
            ),
        }


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None
) -> ToxicityModel:
    """Fit the model, selecting terms and examples by ``labels.label`` and using corpus-wide IDF.

    Scores are calibrated on leave-one-out votes. With no toxic examples, every score is 0. With no
    discriminative terms, every score is roughly the fraction of examples that are toxic.
    """
    settings = settings or ToxicitySettings()
    ship_library(docs.sparkSession)
    sample = labelled_sample(docs, labels, settings.max_examples)
    with scratch_tables(docs.sparkSession) as persist:
        space = _fit_idf(
            docs, select_discriminative_terms(sample, settings.max_terms, persist)
        )
        examples = _limit_by_postings(
            persist(_vectorize_examples(sample, space)), settings.max_postings
        )
        model = _build_example_index(examples.toArrow(), space, settings)
        votes, example_labels = _leave_one_out_votes(examples, model)
    if not example_labels.any():
        return replace(model, intercept=-math.inf)
    intercept, slope = _fit_platt_scaling(votes, example_labels)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``evidence`` (the nearest examples).

    Both depend only on the text and are computed in one pass without a shuffle. A text with no
    vocabulary terms, such as a null or empty one, has no evidence and scores the toxic rate among
    such examples. Ties between examples are broken by index order.
    """
    ship_library(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(model_bc.value.judge, iter_texts(texts)), _PREDICTION_TYPE)

    return with_text_fields(docs, score_udf)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(pack_rows(docs, text=col("text")), model)
    return unpack_rows(scored.where(col("score") < threshold))


def _fit_idf(docs: DataFrame, terms: list[str]) -> TermSpace:
    """Compute each term's inverse document frequency over the whole corpus."""
    space = TermSpace(
        {term: term_id for term_id, term in enumerate(terms)}, np.empty(0)
    )
    if not terms:
        return space

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                doc_freq[list(space.counts(text))] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "docs": doc_freq[doc_freq > 0]}
        )

    counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_docs, "term long, docs long"
    )
    doc_freq = (
        counts.groupBy("term")
        .agg(F.sum("docs").alias("docs"))
        .toArrow()
        .sort_by("term")
    )
    return replace(
        space, idf=1 + np.log((1 + docs.count()) / (1 + doc_freq["docs"].to_numpy()))
    )


def _vectorize_examples(sample: DataFrame, space: TermSpace) -> DataFrame:
    @arrow_udf("terms array<int>, weights array<double>")
    def tfidf_udf(texts: pa.Array) -> pa.Array:
        vector_type = pa.struct(
            {"terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float64())}
        )
        return pa.array(map(space.vector, iter_texts(texts)), vector_type)

    examples = sample.withColumns(
        {"vector": tfidf_udf(text_bytes()), "lot": xxhash64("doc_id")}
    )
    return examples.select("doc_id", "label", "lot", "vector.*")


def _limit_by_postings(examples: DataFrame, max_postings: int) -> DataFrame:
    """Keep as many examples as fit in ``max_postings``, in ``lot`` (``doc_id`` hash) order."""
    sizes = (
        examples.select("lot", size("terms").alias("postings")).toArrow().sort_by("lot")
    )
    over_limit = sizes["lot"].to_numpy()[
        sizes["postings"].to_numpy().cumsum() > max_postings
    ]
    return (
        examples.where(col("lot") < int(over_limit[0])) if len(over_limit) else examples
    )


def _build_example_index(
    table: pa.Table, space: TermSpace, settings: ToxicitySettings
) -> ToxicityModel:
    table = table.filter(pc.greater(pc.list_value_length(table["terms"]), 0))
    # Sort so that examples with the same terms are adjacent, which tightens the block-max bounds.
    keys = list(zip(table["terms"].to_pylist(), table["lot"].to_pylist(), strict=True))
    table = table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    index = BlockMaxIndex(
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
    doc_ids = table["doc_id"].to_numpy()
    labels = table["label"].to_numpy()
    return ToxicityModel(settings, space, index, doc_ids, labels)


def _leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    k = model.settings.neighbours

    def compute_vote(doc_id: int, terms: list[int], weights: list[float]) -> float:
        if not terms:
            return 0.0
        indices, cosines = model_bc.value.index.nearest(
            np.array(terms), np.array(weights), k + 1
        )
        non_self = np.flatnonzero(model_bc.value.doc_ids[indices] != doc_id)[:k]
        return model_bc.value.vote(indices[non_self], cosines[non_self])

    @arrow_udf("double")
    def vote_udf(doc_ids: pa.Array, terms: pa.Array, weights: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (doc_ids, terms, weights))
        return pa.array(map(compute_vote, *columns), pa.float64())

    votes = examples.select(
        "lot", "label", vote_udf("doc_id", "terms", "weights").alias("vote")
    )
    table = votes.toArrow().sort_by("lot")
    return table["vote"].to_numpy(), table["label"].to_numpy()


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed labels keep the coefficients finite under perfect separation."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = logistic(features @ coefficients)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        coefficients += step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])
