"""Tests for the quality and toxicity classifiers. The spam and insults are synthetic."""

import random

import numpy as np
import pytest

from farelane.llm.block_max import BlockMaxIndex
from farelane.llm.boosted_trees import BoostingSettings, fit_trees
from farelane.llm.examples import labelled_sample, logistic
from farelane.llm.quality_classifier import fit_quality_model, score_quality
from farelane.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from farelane.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column

INSULTS = ["grumblewit", "grumblefoot", "grumblesnout", "nitwick", "dolt"]


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def rude_corpus(spark):
    rng = random.Random(7)
    texts = [
        " ".join(
            [generate_random_text(rng, 40), *rng.sample(INSULTS, 2 * (n % 5 == 0))]
        )
        for n in range(400)
    ]
    return documents(spark, texts), make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def toxicity(rude_corpus):
    return fit_toxicity_model(*rude_corpus)


def test_labelled_sample_skips_ambiguous_labels_and_respects_limit(spark):
    docs = documents(spark, "abcdefg", ids=[1, 2, 3, 4, 5, 5, None])
    labels = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (9, 1)]
    )
    assert_same_rows(labelled_sample(docs, labels, 10), [(1, "a", 1), (2, "b", 0)])
    assert labelled_sample(docs, labels, 1).count() == 1


def test_trees_learn_feature_interaction_and_match_manual_traversal():
    rows = np.random.default_rng(0).normal(size=(4_000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0)).astype(int)
    model = fit_trees(
        rows[:3_000], labels[:3_000], BoostingSettings(feature_share=0.75)
    )
    assert np.mean((model.predict(rows[3_000:]) > 0.5) == labels[3_000:]) > 0.97

    def traverse_tree(row, feature, threshold, leaf, node=0):
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        return leaf[node - len(feature)]

    trees = list(zip(model.feature, model.threshold, model.leaf, strict=True))
    expected = [
        logistic(model.base + sum(traverse_tree(row, *tree) for tree in trees))
        for row in rows[:50]
    ]
    assert model.predict(rows[:50]) == pytest.approx(expected)


def test_quality_score_uses_full_text(spark):
    rng = random.Random(2)
    spam = [" ### $$$" * 200, " buy" * 400, "\nhome | shop" * 150]
    texts = [
        f"{generate_random_text(rng, 100 + n)}." + (spam[n % 3] if n % 2 else "")
        for n in range(200)
    ]
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs, make_labels_df(spark, [(n, 1 - n % 2) for n in range(120)])
    )
    scores = collect_column(score_quality(docs, model).orderBy("doc_id"), "score")
    assert [score >= 0.7 for score in scores] == [True, False] * 100


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [0, 1, 0, 0, 1, 0, 0, 1]])
def test_scores_edge_case_texts_for_any_label_distribution(spark, fit, score, labels):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [*range(8), *[None] * 8]), "score"
    )
    rows = score(docs, fit(docs, make_labels_df(spark, enumerate(labels)))).collect()
    assert len(rows) == 16 and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text, row.score) for row in rows}) == 8
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("k", [1, 5, 900])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 4, (800, 30)) * (rng.random((800, 30)) < 0.15)
    index = BlockMaxIndex(
        *np.nonzero(vectors), vectors[vectors > 0].astype(float), block_size=8
    )
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = [
            n for n in np.argsort(-dot_products, kind="stable")[:k] if dot_products[n]
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (neighbors.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_detects_held_out_toxic_docs_and_reports_nearest_neighbors(
    rude_corpus, toxicity
):
    rows = score_toxicity(rude_corpus[0], toxicity).orderBy("doc_id").collect()
    assert all(
        row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.05
        for row in rows[300:]
    )
    vectors = np.zeros((len(rows), len(toxicity.space.idf)))
    for row in rows:
        terms, weights = toxicity.space.vector(row.text.encode())
        vectors[row.doc_id, terms] = weights
    for row in rows[300::5]:
        cosines = vectors[:300] @ vectors[row.doc_id]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            np.sort(cosines)[:-4:-1]
        )
        assert all(
            neighbor.cosine == pytest.approx(cosines[neighbor.doc_id])
            for neighbor in row.evidence
        )


def test_idf_is_computed_over_full_corpus(rude_corpus, toxicity):
    doc_frequency = rude_corpus[0].filter("contains(text, 'dolt')").count()
    idf = toxicity.space.idf[toxicity.space.numbers["dolt"]]
    assert idf == pytest.approx(1 + np.log(401 / (1 + doc_frequency)))


def test_detects_unseen_insult_variant_at_end_of_long_text(toxicity):
    text = generate_random_text(random.Random(1), 20_000)
    assert toxicity.judge(text.encode())["score"] < 0.05
    assert toxicity.judge(f"{text} GRUMBLEHEAD!".encode())["score"] > 0.9


@pytest.mark.parametrize("mentions", [0, 9])
def test_learns_both_rare_and_common_insults(spark, mentions):
    rng = random.Random(3)
    suffixes = ["dolt"] * 60 + ["oaf oaf oaf"] * 2 + ["oaf"] * mentions + [""] * 300
    docs = documents(
        spark, [f"{generate_random_text(rng, 40)} {suffix}" for suffix in suffixes]
    )
    labels = make_labels_df(spark, [(n, int(n < 62)) for n in range(len(suffixes))])
    assert fit_toxicity_model(docs, labels).space.numbers.keys() == {"dolt", "oaf"}
    single_term_model = fit_toxicity_model(docs, labels, ToxicitySettings(max_terms=1))
    assert single_term_model.space.numbers.keys() == {"dolt"}


def test_index_respects_max_postings(rude_corpus, toxicity):
    capped_model = fit_toxicity_model(*rude_corpus, ToxicitySettings(max_postings=200))
    assert 0 < len(capped_model.doc_ids) <= 200 / 6 < len(toxicity.doc_ids)
