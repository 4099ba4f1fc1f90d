"""Example-based tests for the audits. Full results are checked against reference SQL elsewhere."""

from datetime import datetime

from farelane.operators.cleaning import clean_trips
from farelane.quality.csv_audit import run_csv_file_audit
from farelane.quality.drift import compute_file_drift, run_csv_file_drift
from farelane.quality.lateness import month_completeness
from farelane.quality.redeliveries import redelivery_corrections
from farelane.schema import DELIVERY_SCHEMA
from tests.support import assert_same_rows, collect_column, make_raw_trips_df, trip


def test_drift_flags_file_with_swapped_tips_and_tolls(spark):
    baseline_trips = [trip(source_file=f"{month}.csv") for month in range(9)]
    swapped_trip = trip(source_file="swapped.csv", tip_amount=0.0, tolls_amount=2.0)
    drift_df = compute_file_drift(
        make_raw_trips_df(spark, [*baseline_trips, swapped_trip])
    )
    assert_same_rows(
        drift_df.filter("is_suspect").select("source_file", "field", "drift"),
        [("swapped.csv", "tip_amount", 1.0), ("swapped.csv", "tolls_amount", 1.0)],
    )


def test_drift_flags_only_files_with_shifted_columns(spark, small, medium):
    for dataset in (small, medium):
        audit_df = run_csv_file_audit(spark, dataset.path)
        valid_files = collect_column(
            audit_df.filter("header_status IN ('match', 'extended')"), "file_name"
        )
        suspect_files = collect_column(
            run_csv_file_drift(spark, dataset.path).filter("is_suspect"), "file_name"
        )
        assert valid_files and not set(suspect_files) & set(valid_files)
    shifted_files = collect_column(
        audit_df.filter("header_status IN ('reordered', 'incomplete')"), "file_name"
    )
    assert len(shifted_files) == 4 and set(suspect_files) == set(shifted_files)


def test_drift_is_null_for_single_file(spark):
    assert set(
        collect_column(compute_file_drift(make_raw_trips_df(spark, [trip()])), "drift")
    ) == {None}


def test_completeness_counts_early_trips_as_on_time_and_ignores_undated_files(spark):
    files = [
        "a_2019-02.csv",
        "a_2019-03.csv",
        "a_2019-03.csv",
        "a_2019-06.csv",
        "extra.csv",
    ]
    raw_df = make_raw_trips_df(
        spark, [trip(source_file=name, total_amount=10.0) for name in files]
    )
    assert_same_rows(
        month_completeness(clean_trips(raw_df, keep=["source_file"])),
        [(2019, 3, 0, 3, 3_000, 0.75, 0.75), (2019, 3, 3, 1, 1_000, 1.0, 1.0)],
    )


def test_only_one_to_one_replacements_count_as_corrections(spark):
    delivered_at = datetime(2020, 7, 1)
    original_trips = [trip(), trip(), trip(vendor_id=2), trip(vendor_id=3)]
    redelivered_trips = [
        trip(),
        trip(tip_amount=3.5, payment_type=None),
        trip(vendor_id=2, extra=1.0),
        trip(vendor_id=2, extra=2.0),
    ]
    delivery_df = make_raw_trips_df(
        spark,
        [dict(row, delivered_at=delivered_at) for row in redelivered_trips],
        DELIVERY_SCHEMA,
    )
    corrections_df = redelivery_corrections(
        make_raw_trips_df(spark, original_trips), delivery_df
    )
    assert_same_rows(
        corrections_df.drop("source_file"),
        [(delivered_at, "tip_amount", 1, 1.5), (delivered_at, "payment_type", 1, None)],
    )
