"""Test the graph jobs against dense-matrix reference implementations."""

from itertools import combinations, pairwise

import numpy as np

from farelane.network import balancing, catchments, communities, pagerank, paths
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_rows,
    trip,
    make_zones_df,
)

EDGE_COLUMNS_SQL = "pickup_location_id AS a, dropoff_location_id AS b, 1"


def to_adjacency_matrix(edges):
    """Return the sorted node IDs and adjacency matrix for (source, target, weight) edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] += weight
    return nodes, matrix


def compute_expected_pagerank(year, edges):
    nodes, weights = to_adjacency_matrix(edges)
    out_degrees = weights.sum(axis=1, keepdims=True)
    n = len(nodes)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / n
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    columns = (
        nodes,
        out_degrees.ravel().tolist(),
        weights.sum(axis=0).tolist(),
        scores.tolist(),
    )
    return [(year, *row) for row in zip(*columns, strict=True)]


def test_pagerank_matches_linear_system_solution(spark, dataset):
    expected = []
    for year in (2019, 2020):
        edges = dataset.sql(
            f"SELECT {EDGE_COLUMNS_SQL} FROM spring WHERE a <> b AND year = {year}"
        )
        expected += compute_expected_pagerank(year, edges)
    assert_same_rows(
        pagerank.run_zone_pagerank(spark, dataset.path), expected, tolerance=1e-8
    )


def test_pagerank_converges_with_dangling_nodes_and_closed_cycle(spark):
    routes = [(1, 2), (1, 3), (1, 4), (1, 5), (5, 6), (6, 5)]
    ranks_df = pagerank.zone_pagerank(
        make_clean_trips_df(spark, [trip(route=route) for route in routes])
    )
    assert_same_rows(
        ranks_df,
        compute_expected_pagerank(2019, [(*route, 1) for route in routes]),
        1e-8,
    )


def test_fastest_paths_match_floyd_warshall(spark, dataset):
    nodes, direct_seconds = to_adjacency_matrix(dataset.sql("""
            SELECT pickup_location_id a, dropoff_location_id b, quantile_disc(seconds, 0.5)
            FROM trips WHERE a <> b GROUP BY ALL HAVING count(seconds) >= 3
            """))
    costs = np.where(direct_seconds > 0, direct_seconds * 1_000 + 1, np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    expected = [
        (
            nodes[a],
            nodes[b],
            *divmod(int(costs[a, b]), 1_000),
            int(direct_seconds[a, b]) or None,
        )
        for a, b in np.argwhere(np.isfinite(costs))
        if a != b
    ]
    assert_same_rows(paths.run_fastest_zone_paths(spark, dataset.path), expected)


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    edge_seconds = {(1, 2): 100, (2, 3): 100, (1, 3): 200, (3, 4): 50, (1, 4): 900}
    trips_df = make_clean_trips_df(
        spark, [trip(seconds=s, route=edge) for edge, s in edge_seconds.items()] * 3
    )
    paths_df = paths.fastest_zone_paths(trips_df).filter("from_location_id = 1")
    assert_same_rows(
        paths_df, [(1, 2, 100, 1, 100), (1, 3, 200, 1, 200), (1, 4, 250, 2, 900)]
    )


def test_catchments_follow_long_chains_and_cycles(spark):
    chain = list(range(1, 41))
    cycle = [57, 53, 55, 52, 56, 57]
    routes = [*pairwise(chain), *pairwise(cycle), (50, 55)]
    result_df = catchments.zone_catchments(
        make_clean_trips_df(spark, [trip(route=route) for route in routes])
    )
    assert_same_rows(
        result_df.select("location_id", "catchment_id", "catchment_zones"),
        [(zone, 1, 40) for zone in chain] + [(zone, 50, 6) for zone in {50, *cycle}],
    )


def test_community_modularity_is_locally_optimal_and_meets_borough_baseline(
    spark, dataset
):
    borough_by_zone = dict(dataset.sql("SELECT location_id, borough FROM city_zones"))
    routes = dataset.sql(f"SELECT {EDGE_COLUMNS_SQL} FROM trips WHERE a <> b")
    nodes, weights = to_adjacency_matrix(
        [edge for edge in routes if set(edge[:2]) <= borough_by_zone.keys()]
    )
    weights = weights + weights.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[
            np.array([[a == b for a in labels] for b in labels])
        ].sum()

    rows = sorted(collect_rows(communities.run_zone_communities(spark, dataset.path)))
    labels = [row[2] for row in rows]
    expected_ids = [nodes[labels.index(label)] for label in labels]
    modularity = float(compute_modularity(labels))
    expected = zip(nodes, degrees.tolist(), expected_ids, strict=True)
    assert_same_rows(rows, [(*row, modularity) for row in expected])
    assert (
        modularity
        >= max(0, compute_modularity([borough_by_zone[node] for node in nodes])) - 1e-12
    )

    membership = np.array(
        [[label == community for community in set(labels)] for label in labels]
    )
    gains = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert 2 * (gains.max(axis=1) - gains[membership]).max() <= 0.001


def test_communities_are_detected_when_boroughs_are_null(spark):
    routes = [
        *combinations((1, 3, 5, 7), 2),
        *combinations((2, 4, 6, 8), 2),
        (7, 8),
        (1, 99),
    ]
    trips_df = make_clean_trips_df(spark, [trip(route=route) for route in routes])
    result_df = communities.zone_communities(
        trips_df, make_zones_df(spark, dict.fromkeys(range(1, 10)))
    )
    expected_by_parity = [(zone, 2 - zone % 2) for zone in range(1, 9)]
    assert_same_rows(
        result_df.select("location_id", "community_id"), expected_by_parity
    )


def test_balancing_matches_iterative_proportional_fitting(spark, dataset):
    routes = dataset.sql("""
        SELECT pickup_location_id, dropoff_location_id,
               count(*) FILTER (year = 2019), count(*) FILTER (year = 2020)
        FROM spring WHERE routed GROUP BY ALL
        """)
    nodes, fitted = to_adjacency_matrix(
        [(a, b, trips_2019) for a, b, trips_2019, _ in routes]
    )
    _, observed = to_adjacency_matrix(
        [(a, b, trips_2020) for a, b, _, trips_2020 in routes]
    )
    for axis in (1, 0) * 20:
        marginals = fitted.sum(axis, keepdims=True)
        fitted *= observed.sum(axis, keepdims=True) / np.where(
            marginals > 0, marginals, 1
        )
    expected = [
        (*row, float(fitted[nodes.index(row[0]), nodes.index(row[1])]))
        for row in routes
    ]
    assert_same_rows(balancing.run_balance_route_matrix(spark, dataset.path), expected)
