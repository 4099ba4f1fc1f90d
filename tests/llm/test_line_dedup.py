import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from farelane.llm.cuckoo import CuckooFilter, FilterFullError
from farelane.llm.line_dedup import LineIndex, drop_repeated_lines
from farelane.llm.reference_counts import ReferenceCounts
from farelane.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, collect_rows


def brute_force_line_dedup(indexed_texts, texts, min_docs):
    def normalize_line(line):
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for text in indexed_texts
        for key in set(map(normalize_line, text.split("\n")))
        if key
    )
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize_line(line)] < min_docs
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    templates = [
        "line {}",
        "LINE {}\r",
        " \tLine {}",
        "línea {}",
        "LÍNEA {}",
        "",
        "footer",
    ]
    return [
        "\n".join(rng.choice(templates).format(rng.randrange(150)) for _ in range(12))
        for _ in range(200)
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 30_000))
    cuckoo_filter = CuckooFilter.holding(keys[:10_000])
    cuckoo_filter.insert(keys[10_000:])
    cuckoo_filter.delete(keys[::2])
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(keys[1::2]).all()
    assert (
        cuckoo_filter.contains(np.concatenate([keys[::2], absent_keys])).mean() < 0.001
    )
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(absent_keys)


@pytest.mark.parametrize("keys_per_shard", [20, 1_000])
def test_inserts_accumulate_and_deletes_revert_them(
    spark, texts, tmp_path, keys_per_shard
):
    docs = documents(spark, texts)
    initial_docs = docs.filter("doc_id < 60")
    new_docs = docs.filter("doc_id >= 60")
    initial_index = LineIndex.empty(spark, 3, keys_per_shard).insert(initial_docs)
    initial_index.save(str(tmp_path / "index"))
    updated_index = LineIndex.load(spark, str(tmp_path / "index")).insert(new_docs)
    assert_same_rows(
        updated_index.drop_repeated_lines(docs), brute_force_line_dedup(texts, texts, 3)
    )

    restored_index = updated_index.delete(new_docs)
    assert_same_rows(restored_index.counts, initial_index.counts)
    no_broadcast_df = restored_index.drop_repeated_lines(docs, max_broadcast_bytes=0)
    assert_same_rows(no_broadcast_df, brute_force_line_dedup(texts[:60], texts, 3))
    slots = np.frombuffer(
        b"".join(collect_column(restored_index.filters, "content")), np.uint16
    )
    assert np.count_nonzero(slots) == initial_index.counts.filter("docs >= 3").count()
    with pytest.raises(ValueError, match="does not hold"):
        restored_index.delete(new_docs)


def test_small_update_writes_only_count_deltas(spark, texts, tmp_path):
    docs = documents(spark, texts)
    path = str(tmp_path)
    assert LineIndex.empty(spark, 3).insert(docs).save(path) == 1
    assert LineIndex.load(spark, path).delete(docs.filter("doc_id < 5")).save(path) == 2
    written_df = spark.read.parquet(f"{path}/version-2/keys/*")
    assert 0 < written_df.count() <= 5 * 12

    # Simulate the incomplete version directory left by an interrupted save.
    (tmp_path / "version-3").mkdir()
    for version, indexed_texts in ((None, texts[5:]), (1, texts)):
        deduplicated_df = LineIndex.load(spark, path, version).drop_repeated_lines(docs)
        assert_same_rows(
            deduplicated_df, brute_force_line_dedup(indexed_texts, texts, 3)
        )


def test_reference_counts_match_counter_and_layers_are_compacted(spark):
    rng, expected = random.Random(4), Counter()
    counts = ReferenceCounts.empty(spark, "key long, n long")
    for size in (300, 20, 20, 0, 5, 20, 300):
        deltas = [(rng.randrange(400), rng.choice([-1, 1, 2])) for _ in range(size)]
        previous = expected.copy()
        for key, delta in deltas:
            expected[key] += delta
        counts, changes_df = counts.add(
            create_small_dataframe(spark, deltas, "key long, n long")
        )
        assert_same_rows(
            changes_df,
            [(k, previous[k], n) for k, n in expected.items() if n != previous[k]],
        )
        assert all(old.size > 2 * new.size for old, new in pairwise(counts.layers))
    assert_same_rows(counts.totals(), [(key, n) for key, n in expected.items() if n])


def test_filter_false_positives_do_not_drop_lines(spark):
    common_text = "\n".join(f"common {n}" for n in range(2_000))
    index = LineIndex.empty(spark, 2).insert(documents(spark, [common_text] * 2))
    unseen_docs = documents(spark, ["\n".join(map(str, range(300_000)))])
    assert collect_rows(index.drop_repeated_lines(unseen_docs).drop("text")) == [
        (0, 300_000, 0)
    ]


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "once\nonce\n X", "\n\n", "twice", "twice"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * 10 + [1] * 2), "n_lines", "document"
    )
    rows = drop_repeated_lines(docs, min_docs=2).collect()
    expected_changes = {
        "x": ("", 1, 1),
        "once\nonce\n X": ("once\nonce", 3, 1),
        "twice": ("", 1, 1),
    }
    expected = [
        expected_changes.get(text, (text, (text or "").count("\n") + 1, 0))
        for text in texts
    ]
    assert_same_rows([(row.text, row.n_lines, row.n_dropped) for row in rows], expected)
    assert_conflicting_columns_preserved(rows)
