import random

from farelane.llm.components import connected_components
from farelane.sources.small_tables import create_small_dataframe
from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows


def test_finds_components_of_chain_star_and_random_graphs_across_partitions(
    spark, many_tasks
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(-20, 20)] + [(999, n) for n in range(100, 300)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    edges += [(800, 800), (2**62, 801), (801, 2**62)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])
