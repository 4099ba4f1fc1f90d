from collections import Counter

import pytest

from farelane.llm.mixing import (
    mix_sources,
    plan_mix,
    source_sizes,
    assign_weights_by_name,
    assign_weights_round_robin,
)
from farelane.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, collect_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark, many_tasks):
    names = ["", "B", "a", "s10", "s2", "é", "￿", "😀", None]
    sources = create_small_dataframe(
        spark, [(name, 1) for name in names[::-1]], "source string, source_size long"
    )
    weights = dict(
        collect_rows(
            assign_weights_round_robin(sources, (3, 1, 2)).select("source", "weight")
        )
    )
    assert [weights[name] for name in names] == [3, 1, 2] * 3


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1.5, [20, 400, 1080, 0, 0]),
        (0.06, [20, 20, 20, 0, 0]),
        (9, [20, 400, 1400, 0, 0]),
    ],
)
def test_plan_mix_redistributes_excess_from_capped_sources(spark, share, targets):
    sizes = [("a", 10), ("b", 200), (None, 700), ("empty", 0), ("unwanted", 90)]
    sources = create_small_dataframe(spark, sizes, "source string, source_size long")
    plan = plan_mix(
        assign_weights_by_name(sources, {"a": 3, "b": 1, None: 1, "empty": 5}),
        share,
        max_rate=2,
    )
    assert_same_rows(
        plan.select("source", "target"), zip(dict(sizes), targets, strict=True)
    )


def test_mix_replicates_by_integer_rate_and_samples_fractional_part(spark):
    docs = create_small_dataframe(
        spark, [(n, ["a", None][n % 2], "x") for n in range(8_000)], DOCUMENT_SCHEMA
    )
    plan = create_small_dataframe(
        spark, [("a", 2.25), (None, 0.5)], "source string, rate double"
    )
    mixed_rows = collect_rows(mix_sources(docs, plan).select("doc_id", "copy"))
    copy_counts = Counter(doc_id for doc_id, _ in mixed_rows)
    assert sorted(mixed_rows) == [
        (n, copy) for n in range(8_000) for copy in range(copy_counts[n])
    ]
    for first_id, min_copies, rate in ((0, 2, 2.25), (1, 0, 0.5)):
        counts = [copy_counts[n] for n in range(first_id, 8_000, 2)]
        assert set(counts) == {min_copies, min_copies + 1}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.03)
    assert_same_rows(
        mix_sources(docs.repartition(5), plan).select("doc_id", "copy"), mixed_rows
    )
    assert (
        Counter(collect_column(mix_sources(docs, plan, seed=1), "doc_id"))
        != copy_counts
    )


def test_mix_handles_edge_case_rows(spark):
    rows = [(None, None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "copy"
    )
    plan = plan_mix(assign_weights_round_robin(source_sizes(docs), [1]), total_share=2)
    assert collect_rows(plan.select("source_size", "rate")) == [(2 * 30_004, 2.0)]
    mixed_rows = mix_sources(docs, plan).collect()
    assert Counter((row.text, row.copy) for row in mixed_rows) == {
        (text, copy): 2 for text in EDGE_CASE_TEXTS for copy in (0, 1)
    }
    assert_conflicting_columns_preserved(mixed_rows)
