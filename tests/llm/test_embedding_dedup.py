import math

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm.embedding_dedup import dedupe_embeddings
from farelane.llm.pivot_cells import route
from farelane.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (6, 0.9), (32, 0.5)])
def test_embedding_dedup_matches_brute_force(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(500, dimensions))
    cluster = base_vectors[0] + 0.05 * rng.normal(size=(250, dimensions))
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, cluster, base_vectors[[1] * 50], 3 * base_vectors[:9]]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    df = create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_same_rows(
        dedupe_embeddings(df, threshold, block_rows=60).select(*RESULT_COLUMNS),
        [
            (n, int(adjacency[n].sum()) - 1, component_id, component_id == n)
            for n, component_id in components.items()
        ],
    )


def test_only_vectors_near_boundary_are_routed_to_multiple_cells():
    pivots = [np.array([1.0, 0.0]), np.array([0.0, 1.0])]
    routes = route(pa.array([[1, 0.1], [1, 0.9], [0.9, 1]]), pivots, threshold=0.98)
    assert routes.to_pylist() == [[0], [0, 1], [1]]


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [4.0, 3.0]),
        (21, [4.0, 3.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    df = create_small_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    rows = dedupe_embeddings(
        with_conflicting_columns(df, "kept", "id"), threshold=0.8
    ).collect()
    expected = [
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    expected += [(n, 0, n, True) for n in range(len(invalid_vectors))]
    assert_same_rows(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in rows], expected
    )
    assert_conflicting_columns_preserved(rows)
