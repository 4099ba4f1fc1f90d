"""Test the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest

from farelane.catalog import queries
from farelane.operators.cleaning import clean_trips
from farelane.plans.storage import write_month_partitions
from farelane.quality.repeats import dedupe_trips
from farelane.reports.monthly import payment_mix
from farelane.sources.csv_files import read_trips_csv
from farelane.sources.dataset import read_raw, read_trips
from farelane.sources.parquet import read_clean_parquet
from farelane.sources.workspace import shared_folder
from tests.support import (
    make_clean_trips_df,
    make_raw_trips_df,
    collect_rows,
    trip,
    write_lines,
)

ONE_PASS_AGGREGATES = [
    "airport_traffic",
    "borough_flow_matrix",
    "cancel_reversed_trips",
    "cleaning_funnel",
    "daily_volume_trend",
    "demand_change_by_segment",
    "distance_stats",
    "fare_reconciliation",
    "fit_fare_tariff",
    "monthly_ride_volume",
    "passenger_bar_intervals",
    "payment_mix",
    "peak_concurrent_trips",
    "poolable_trips",
    "revenue_rollup",
    "route_travel_times",
    "tip_total_by_passengers",
    "trip_duration_stats",
    "unknown_zone_ids",
    "zone_collapse_recovery",
    "zone_net_flow",
]


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_does_not_shuffle(spark, small, plan_of):
    plan = plan_of(read_trips(spark, small.path))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert "LessThanOrEqual(trip_distance,500.0)" in pushed_filters
    assert "GreaterThanOrEqual(passenger_count,1)" in pushed_filters
    assert "Exchange" not in plan


def test_report_prunes_columns_and_parses_timestamps_once(spark, small, plan_of):
    plan = plan_of(payment_mix(read_trips(spark, small.path)))
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert (
        scanned_columns
        == "pickup_text passenger_count trip_distance payment_type total_amount".split()
    )
    assert plan.count("RLIKE") == 1


def test_period_report_prunes_month_partitions(spark, tmp_path):
    trips_df = make_clean_trips_df(spark, [trip(), trip("2019-07-01 08:00:00")])
    write_month_partitions(trips_df, str(tmp_path))
    for file in tmp_path.glob("year=2019/month=7/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert payment_mix(read_clean_parquet(spark, str(tmp_path))).first().trip_count == 1


@pytest.mark.parametrize("name", ONE_PASS_AGGREGATES)
def test_trips_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small, plan_of, name
):
    plan = plan_of(queries()[name](spark, small.path))
    assert plan.count("raw_trips.parquet") == 1
    first_stage = plan.partition("raw_trips.parquet")[0].rpartition("Exchange")[2]
    assert "partial_" in first_stage
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|Exchange SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["redelivery_diff", "redelivery_corrections"])
def test_redelivery_comparison_pushes_down_source_file_filter(
    spark, small, plan_of, name
):
    plan_lines = plan_of(queries()[name](spark, small.path)).splitlines()
    [raw_scan] = [line for line in plan_lines if "raw_trips.parquet" in line]
    assert "In(source_file" in raw_scan.partition("PushedFilters")[2]


def test_deduplication_does_not_sort(spark, small, plan_of):
    assert "Sort" not in plan_of(dedupe_trips(read_raw(spark, small.path)))


def test_deduplication_excludes_unique_records_from_hash_aggregation(
    spark, grouped_records
):
    trips = [trip(seconds=seconds, source_file="b.csv") for seconds in range(50)]
    deduped_df = dedupe_trips(
        make_raw_trips_df(spark, [*trips, dict(trips[0], source_file="a.csv")])
    )
    copy_counts = collect_rows(deduped_df.select("copies", "first_file"))
    assert sorted(copy_counts) == [(1, "b.csv")] * 49 + [(2, "a.csv")]
    assert grouped_records == [2]


def test_preview_reads_one_column(spark, small, plan_of):
    plan = plan_of(queries()["preview_parse"](spark, small.path))
    assert "ReadSchema: struct<pickup_text:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["zone_pagerank", "fastest_zone_paths", "zone_catchments", "zone_communities"],
)
def test_graph_job_cleans_up_intermediate_tables(spark, odd, name):
    shared_dir = Path(shared_folder(spark))
    existing_tables = set(shared_dir.glob("steps/*"))
    result_df = queries()[name](spark, odd.path)
    [result_table] = set(shared_dir.glob("steps/*")) - existing_tables
    assert all(result_table.name in file for file in result_df.inputFiles())


def test_csv_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys
):
    for i in range(32):
        write_lines(tmp_path / f"{i}.csv", "header")
    clean_trips(read_trips_csv(spark, str(tmp_path))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods whose bytecode exceeds this size.
    assert max(map(int, method_sizes)) < 8_000
