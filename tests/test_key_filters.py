import math

import pytest

from farelane.operators import key_filters
from farelane.sources.small_tables import create_small_dataframe
from tests.support import assert_same_rows, collect_column

DUPLICATE_ROWS = [(None, None)] * 2 + [
    (1, 0.0),
    (1, -0.0),
    (2, math.nan),
    (2, -math.nan),
]
SCHEMA = "id int, amount double"


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicates_are_never_classified_as_unique_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filters, "_WORDS", words)
    rows = DUPLICATE_ROWS + [(row_id, 1.0) for row_id in range(20)] * 2
    rows += [(row_id, -0.0) for row_id in range(100, 300)]
    unique_df, candidates_df = key_filters.split_duplicate_candidates(
        create_small_dataframe(spark, rows, SCHEMA), ["id", "amount"]
    )
    assert_same_rows(unique_df.union(candidates_df), rows)
    assert set(collect_column(unique_df, "id")) <= set(range(100, 300))
    assert set(map(repr, collect_column(unique_df, "amount"))) == {"0.0"}


def test_bloom_filter_keeps_all_rows_with_matching_keys(spark):
    df = create_small_dataframe(
        spark, DUPLICATE_ROWS + [(row_id, 1.0) for row_id in range(200)], SCHEMA
    )
    keys_df = create_small_dataframe(spark, DUPLICATE_ROWS[::2], SCHEMA)
    assert_same_rows(
        key_filters.bloom_filter_by_keys(df, keys_df, ["id", "amount"]), DUPLICATE_ROWS
    )
