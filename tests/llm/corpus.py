"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from farelane.sources.small_tables import create_small_dataframe

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "É é 😀\x00",
    "y" * 50_000,
    "ab " * 30_000,
]

# Names of the operators' temporary columns, plus one that looks like a nested field.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "salt",
    "part",
    "rate",
    "label",
    "result",
    "lines",
    "a.b",
)


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
):
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *output_columns: str):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 500
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}
