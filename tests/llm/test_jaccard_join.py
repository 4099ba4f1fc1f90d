import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm.arrays import lengths_to_offsets
from farelane.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from farelane.llm.prefix_index import PrefixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_random_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column

# Small enough that a few hundred documents span many batches and blocks.
SMALL_BATCH_OPTIONS = {"batch_bytes": 10_000, "block_tokens": 3_000}


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters, some chained, with pairs above and below any threshold."""
    rng, corpus = random.Random(5), []
    for num_copies in (150, 40, *[4] * 40):
        cluster = [
            generate_random_text(rng, rng.randrange(1, 80), vocabulary=30).split()
        ]
        for _ in range(num_copies):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_random_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(words)
        corpus += map(" ".join, cluster)
    rng.shuffle(corpus)
    return corpus


def brute_force_jaccard_join(texts, width, threshold):
    shingle_sets = [
        frozenset(
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width, 0) + 1)
        )
        - {()}
        for words in map(str.split, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    exact_threshold = Fraction(str(threshold))
    return shingle_sets, [
        (j, i)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= exact_threshold * len(a | b)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [(4, 0.85, SMALL_BATCH_OPTIONS), (2, 0.9, SMALL_BATCH_OPTIONS), (5, 0.8, {})],
)
def test_near_duplicate_groups_match_brute_force(spark, texts, width, threshold, sizes):
    shingle_sets, pairs = brute_force_jaccard_join(texts, width, threshold)
    components = find_connected_components(range(len(texts)), pairs)
    actual = group_near_duplicates(
        documents(spark, texts), JaccardSettings(width, threshold, **sizes)
    )
    assert_same_rows(
        actual.drop("text"),
        [
            (n, len(shingle_sets[n]), component_id)
            for n, component_id in components.items()
        ],
    )


def test_each_similar_pair_of_distinct_sets_is_reported_once(spark, texts):
    shingle_sets, pairs = brute_force_jaccard_join(texts, 3, 0.7)
    duplicates = {
        n: shingle_sets.index(shingles)
        for n, shingles in enumerate(shingle_sets)
        if shingles and shingle_sets.index(shingles) != n
    }
    actual = find_similar_pairs(
        documents(spark, texts), JaccardSettings(3, 0.7, **SMALL_BATCH_OPTIONS)
    )
    assert_same_rows(actual.members, duplicates.items())
    assert_same_rows(
        actual.pairs, [pair for pair in pairs if not duplicates.keys() & pair]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_candidate_filters_have_no_false_negatives(token_sets, threshold):
    probe, *indexed_sets = token_sets
    sizes = np.array([len(token_set) for token_set in indexed_sets])
    tokens = np.concatenate([sorted(token_set) for token_set in indexed_sets])
    index = PrefixIndex(tokens, lengths_to_offsets(sizes), sizes, threshold)
    probe_tokens = np.array(sorted(probe))
    candidates = index.candidates(
        probe_tokens, len(probe_tokens), np.ones(len(indexed_sets), bool)
    )
    assert index.verify(probe_tokens, len(probe_tokens), candidates).tolist() == [
        n
        for n, token_set in enumerate(indexed_sets)
        if len(probe & token_set) >= threshold * len(probe | token_set)
    ]


def test_each_filter_prunes_a_candidate():
    indexed_sets = {
        "prefix": range(50, 60),
        "length": range(30),
        "position": [-2, -1, *range(2, 10)],
        "suffix": [0, *range(50, 59)],
        "similar": range(11),
    }
    sizes = np.array([len(token_set) for token_set in indexed_sets.values()])
    index = PrefixIndex(
        np.concatenate([*indexed_sets.values()]),
        lengths_to_offsets(sizes),
        sizes,
        Fraction(4, 5),
    )
    assert index.candidates(np.arange(10), 10, np.ones(5, bool)).tolist() == [4]


def test_handles_edge_case_texts_and_ids(spark):
    extra_texts = {
        20: "X\n",
        21: "é é 😀\x00",
        22: "AB ab\tab ab ab",
        23: "",
        None: "x",
        4: "x",
    }
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *extra_texts.values()], [*range(8), *extra_texts]
    )
    rows = group_near_duplicates(
        with_conflicting_columns(docs, "component_id", "component")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_shingles, row.component_id) for row in rows],
        [(n, int(n > 3), n) for n in range(8)]
        + [
            (20, 1, 4),
            (21, 1, 21),
            (22, 1, 7),
            (23, 0, 23),
            (None, None, None),
            (4, 1, 4),
        ],
    )
    assert_conflicting_columns_preserved(rows)


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    docs = documents(spark, ["a b c d e", "a b c d", "a b c f", None], ids=[9, 5, 7, 1])
    assert sorted(
        collect_column(drop_near_duplicates(docs, JaccardSettings(1, 0.8)), "doc_id")
    ) == [1, 5, 7]
