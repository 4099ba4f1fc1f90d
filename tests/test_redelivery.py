from datetime import datetime

import pytest

from farelane.plans import redelivery
from farelane.schema import DELIVERY_SCHEMA
from farelane.sources.parquet import replace_partitions
from tests.support import assert_same_rows, make_raw_trips_df, trip


def make_delivery_df(spark, day, *passenger_counts, source_file="a.csv"):
    metadata = {"source_file": source_file, "delivered_at": datetime(2020, 7, day)}
    rows = [trip(passenger_count=count, **metadata) for count in passenger_counts]
    return make_raw_trips_df(spark, rows, DELIVERY_SCHEMA)


def first_load(spark):
    trips = [trip(source_file="a.csv", passenger_count=1), trip(source_file="b.csv")]
    return make_raw_trips_df(spark, trips)


def assert_table_rows(table, *rows):
    assert_same_rows(
        table.read().select("source_file", "passenger_count"), [("b.csv", 2), *rows]
    )


@pytest.fixture
def table(spark, tmp_path):
    table = redelivery.open_clean_table(spark, str(tmp_path))
    table.load(first_load(spark))
    return table


def test_merge_replaces_file_only_for_newer_delivery(spark, table, tmp_path):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("rows/file_key=b*/*")
        }

    original_mtimes = get_other_partition_mtimes()
    assert table.merge(make_delivery_df(spark, 5, 3, 3)) == ["a.csv"]
    assert table.merge(make_delivery_df(spark, 5, 3, 3)) == []
    assert table.merge(make_delivery_df(spark, 4, 4)) == []
    assert_table_rows(table, ("a.csv", 3), ("a.csv", 3))
    assert get_other_partition_mtimes() == original_mtimes != {}


def test_merge_does_not_write_one_file_per_input_partition(spark, table, tmp_path):
    table.merge(make_delivery_df(spark, 5, *[3] * 120).repartition(30))
    assert_table_rows(table, *[("a.csv", 3)] * 120)
    assert 0 < len(list(tmp_path.glob("rows/file_key=a*/*.parquet"))) <= 8


def test_delivery_without_valid_rows_clears_partition_and_blocks_stale_delivery(
    spark, table
):
    table.merge(make_delivery_df(spark, 5, 0))
    table.merge(make_delivery_df(spark, 4, 4))
    assert_table_rows(table)


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_merge_can_be_retried(spark, table, monkeypatch, written):
    def interrupt_write(*args):
        if written:
            replace_partitions(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(redelivery, "replace_partitions", interrupt_write)
        table.merge(make_delivery_df(spark, 5, 3))
    assert table.merge(make_delivery_df(spark, 4, 4)) == []
    assert table.merge(make_delivery_df(spark, 5, 3)) == ["a.csv"]
    assert_table_rows(table, ("a.csv", 3))


def test_summary_merge_retracts_replaced_rows_and_is_idempotent(spark, tmp_path):
    redelivery.MonthlySummary(spark, str(tmp_path)).load(first_load(spark))
    for _ in range(2):
        summary_df = redelivery.MonthlySummary(spark, str(tmp_path)).merge(
            make_delivery_df(spark, 5, 2, 3)
        )
        assert_same_rows(
            summary_df.select("passenger_count", "trip_count"), [(2, 2), (3, 1)]
        )
