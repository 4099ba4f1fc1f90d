import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from farelane.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, int(rng.lognormvariate(3, 1)) + 3)
        for _ in range(3_000)
    ]
    return documents(spark, texts + texts[:100] * 4 + ["a hot text " * 15] * 2_000)


def collect_contiguous_shards(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_and_only_hot_keys_are_split(skewed):
    rows = assign_shards(skewed, 12).collect()
    assert sorted(row.doc_id for row in rows) == list(range(5_400))
    shards = collect_contiguous_shards(rows)
    sizes = [sum(len(row.text) + 8 for row in shards[shard]) for shard in range(12)]
    assert sizes == pytest.approx([sum(sizes) / 12] * 12, rel=0.1)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["a hot text " * 15]
    assert_same_rows(assign_shards(skewed.repartition(3), 12), rows)


def test_plan_shards_respects_max_range_bytes(skewed):
    plan = plan_shards(
        skewed.filter("startswith(text, 'a hot')"), 1, max_range_bytes=10 * 173
    )
    end_slots = [*plan.first_slot[1:], 2_000]
    assert max(end_slots - plan.first_slot) <= 10


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 3, ids=[None] * 8 + [7] * 16)
    rows = assign_shards(
        with_conflicting_columns(docs, "shard", "SLOT", "range"), 50
    ).collect()
    assert len(rows) == 24 and set(collect_contiguous_shards(rows)) <= set(range(50))
    assert_conflicting_columns_preserved(rows)


def test_write_shards_writes_all_documents_in_slot_order(skewed, tmp_path):
    write_shards(assign_shards(skewed, 3), str(tmp_path / "new"))
    assert_same_rows(
        pq.read_table(tmp_path / "new", columns=["doc_id", "text"]), skewed
    )
    for file in tmp_path.glob("new/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
