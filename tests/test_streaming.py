"""Test late data, batch boundaries and recovery. Final tables are compared with SQL elsewhere."""

import math
import os
import shutil
from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelane.sources.csv_files import stream_trips_csv
from farelane.streaming import tables
from farelane.streaming.alerts import start_demand_drop_alerts
from farelane.streaming.csv_cleaning import start_cleaning
from farelane.streaming.repeats import start_deduplication, start_reversal_ledger
from farelane.streaming.replay import stream_raw_trips
from farelane.streaming.spells import start_busy_spells
from farelane.streaming.summaries import (
    start_hourly_zone_pickups,
    start_monthly_summary,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_column,
    to_csv_line,
    collect_rows,
    trip,
    write_lines,
    write_table,
    make_zones_df,
)


@pytest.fixture
def feed(spark, tmp_path, set_conf):
    """Return a helper that writes trips, runs a job on all pending input and returns its table."""
    set_conf("spark.sql.shuffle.partitions", "2")
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(start_job, *trips):
        if trips:
            write_table(
                input_dir / f"{next(file_ids)}.parquet", "raw_trips", list(trips)
            )
        return start_job(
            stream_raw_trips(spark, str(input_dir)), str(tmp_path / "job")
        ).wait()

    return run_batch


def delete_last_commit(tmp_path):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = tmp_path / "job" / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "start",
    [
        start_cleaning,
        start_monthly_summary,
        start_hourly_zone_pickups,
        start_deduplication,
        start_reversal_ledger,
        start_busy_spells,
    ],
)
def test_batch_replay_is_idempotent(feed, tmp_path, start):
    feed(start, trip())
    expected = collect_rows(
        feed(start, trip(), trip(total_amount=-15.3), trip("2019-03-01 08:10:00"))
    )
    delete_last_commit(tmp_path)
    assert expected
    assert_same_rows(feed(start), expected)


def test_batch_updates_state_only_once(feed):
    jobs = []

    def start_and_record_job(raw_df, job_dir):
        jobs.append(start_monthly_summary(raw_df, job_dir))
        return jobs[-1]

    for _ in range(2):
        summary_df = feed(start_and_record_job, trip(payment_type=None))
    assert collect_column(summary_df, "trip_count") == [2]
    assert [
        job.query.lastProgress.stateOperators[0].numRowsUpdated for job in jobs
    ] == [1, 1]


@pytest.mark.parametrize(
    ("start", "columns", "expected"),
    [
        (
            start_deduplication,
            ["total_amount", "extra"],
            [(9.0, 0.0), (9.0, None), (-9.0, 0.0), (math.nan, 0.5), (15.3, 0.5)],
        ),
        (start_reversal_ledger, ["amount", "charges", "reversals"], [(9.0, 4, 1)]),
    ],
)
def test_records_are_matched_across_batches_without_state_store(
    feed, start, columns, expected
):
    jobs = []

    def start_and_record_job(raw_df, job_dir):
        jobs.append(start(raw_df, job_dir))
        return jobs[-1]

    def make_undated_trip(total, extra):
        return trip(pickup_text=None, total_amount=total, extra=extra)

    feed(
        start_and_record_job,
        make_undated_trip(9.0, 0.0),
        make_undated_trip(9.0, 0.0),
        trip(total_amount=math.nan),
    )
    feed(
        start_and_record_job, trip("2019-08-01 08:00:00"), make_undated_trip(-9.0, 0.0)
    )
    result_df = feed(
        start_and_record_job,
        make_undated_trip(9.0, -0.0),
        make_undated_trip(9.0, None),
        trip(total_amount=math.nan),
    )
    assert_same_rows(result_df.select(columns), expected)
    assert not any(job.query.lastProgress.stateOperators for job in jobs)


def test_interrupted_partition_overwrite_loses_no_rows(feed, tmp_path, monkeypatch):
    def delete_partition_and_fail(df, path, *_):
        shutil.rmtree(tmp_path / "job" / "table" / "period=201903")
        raise InterruptedError

    feed(start_busy_spells, trip("2019-03-01 08:00:00"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "replace_partitions", delete_partition_and_fail)
        feed(start_busy_spells, trip("2019-03-02 08:00:00"))
    assert collect_column(feed(start_busy_spells), "trip_count") == [1, 1]


def test_late_trip_merges_sessions_across_months(feed):
    first_pickup = datetime(2019, 3, 31, 23, 45)
    last_pickup = datetime(2019, 4, 1, 0, 15)
    separate_df = feed(
        start_busy_spells, trip(str(first_pickup)), trip(str(last_pickup))
    )
    assert collect_column(separate_df, "trip_count") == [1, 1]
    merged_df = feed(start_busy_spells, trip("2019-03-31 23:45:01"))
    assert collect_rows(merged_df) == [(10, first_pickup, last_pickup, 3, 6)]


def test_sessionization_prunes_non_adjacent_month_partitions(feed, tmp_path):
    feed(start_busy_spells, trip("2019-01-10 08:00:00"), trip("2019-03-31 23:50:00"))
    feed(start_busy_spells, trip("2019-06-10 08:00:00"))
    [january_file] = tmp_path.glob("job/table/period=201901/*.parquet")
    original_bytes = january_file.read_bytes()
    # Corrupt the file so that the batch fails if it reads this partition.
    january_file.write_bytes(bytes(len(original_bytes)))
    sessions_df = feed(start_busy_spells, trip("2019-04-01 00:05:00"))
    january_file.write_bytes(original_bytes)
    assert collect_column(sessions_df.orderBy("first_pickup"), "trip_count") == [
        1,
        2,
        1,
    ]


def test_refund_stays_unmatched_until_charge_arrives(feed):
    def post_to_ledger(total):
        ledger_df = feed(
            start_reversal_ledger, trip(vendor_id=None, total_amount=total)
        )
        return [row[5:] for row in collect_rows(ledger_df)]

    assert post_to_ledger(-9.0) == [(9.0, 0, 1, 1)]
    assert post_to_ledger(9.0) == [(9.0, 1, 1, 0)]


def test_out_of_range_timestamp_is_quarantined_without_advancing_watermark(
    feed, tmp_path
):
    def make_august_file_trips(*pickups):
        return [trip(pickup, source_file="trips_2019-08.csv") for pickup in pickups]

    feed(
        start_hourly_zone_pickups,
        *make_august_file_trips("2077-01-01 00:00:00", "2019-09-30 23:59:59"),
    )
    for _ in range(2):
        counts_df = feed(
            start_hourly_zone_pickups, *make_august_file_trips("2019-07-01 00:00:00")
        )
    expected = [(10, datetime(2019, 7, 1), 2, 4), (10, datetime(2019, 9, 30, 23), 1, 2)]
    assert_same_rows(counts_df, expected)
    assert pq.read_table(tmp_path / "job" / "set_aside")["year"].to_pylist() == [2077]


def test_late_file_is_quarantined_without_data_loss(feed, tmp_path):
    feed(start_hourly_zone_pickups, trip("2019-09-01 08:00:00"))
    pickups = ["2019-01-01 08:00:00", "2019-07-01 08:00:00", "2019-12-01 08:00:00"]
    feed(start_hourly_zone_pickups, *map(trip, pickups), trip(source_file="extra.csv"))
    delete_last_commit(tmp_path)
    counts_df = feed(start_hourly_zone_pickups)
    assert_same_rows(
        counts_df, [(10, datetime(2019, month, 1, 8), 1, 2) for month in (7, 9, 12)]
    )
    quarantined = pq.read_table(
        tmp_path / "job" / "set_aside", columns=["source_file", "reason"]
    )
    assert_same_rows(
        quarantined, [("trips_2019-01.csv", "late_file"), ("extra.csv", "undated")]
    )


def test_hourly_pickups_cache_aggregates_instead_of_raw_trips(spark, feed, monkeypatch):
    df_class = type(spark.range(0))
    cached_row_counts = []
    original_persist = df_class.persist

    def count_and_persist(df, *args):
        cached_row_counts.append(df.count())
        return original_persist(df, *args)

    monkeypatch.setattr(df_class, "persist", count_and_persist)
    trips = [trip(f"2019-03-01 08:{minute:02}:00") for minute in range(60)]
    counts_df = feed(start_hourly_zone_pickups, *trips)
    assert collect_rows(counts_df) == [(10, datetime(2019, 3, 1, 8), 60, 120)]
    assert cached_row_counts == [1]


def test_replayed_batch_raises_same_alerts(spark, feed, tmp_path):
    start_job = partial(
        start_demand_drop_alerts, zones=make_zones_df(spark, {10: "North"})
    )
    feed(start_job, *[trip("2019-03-01 08:00:00")] * 10)
    feed(start_job, *[trip("2019-03-29 08:00:00")] * 4)
    delete_last_commit(tmp_path)
    assert [row[2:] for row in collect_rows(feed(start_job))] == [(4, 10)] * 7


def test_job_uses_isolated_session_config(spark, feed, monkeypatch):
    def start_and_check_job(raw_df, job_dir):
        job = start_monthly_summary(raw_df, job_dir)
        job.query.awaitTermination()
        assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 4
        return job

    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *setting: pytest.fail(f"changed {setting}")
        )
        assert feed(start_and_check_job, trip()).count() == 1


def test_late_trips_retract_alerts(spark, feed):
    start_job = partial(
        start_demand_drop_alerts, zones=make_zones_df(spark, {10: "North"})
    )
    alerts_df = feed(
        start_job,
        *[trip("2019-03-01 08:00:00")] * 10,
        *[trip("2019-03-29 08:00:00")] * 4,
    )
    assert min(collect_rows(alerts_df)) == ("North", date(2019, 3, 29), 4, 10)
    assert alerts_df.count() == 7
    assert feed(start_job, trip("2019-03-29 09:00:00")).count() == 0


def test_job_runs_with_processing_time_trigger_and_preserves_session_config(
    spark, tmp_path
):
    write_lines(tmp_path / "inbox" / "a.csv", HEADER, to_csv_line(trip()))
    original_conf = spark.conf.getAll
    stream_df = stream_trips_csv(spark, str(tmp_path / "inbox"))
    job = start_cleaning(stream_df, str(tmp_path / "job"), every="100 milliseconds")
    query = job.query
    try:
        query.processAllAvailable()
        write_lines(tmp_path / "b.csv", HEADER, to_csv_line(trip()))
        (tmp_path / "b.csv").rename(tmp_path / "inbox" / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2
    assert spark.conf.getAll == original_conf


def test_each_file_is_read_once_regardless_of_name_or_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"

    def run_cleaning():
        return start_cleaning(
            stream_trips_csv(spark, str(input_dir)), str(tmp_path / "job")
        ).wait()

    for name in ("plain.csv", "copy [1].csv", "copy {2}.csv"):
        write_lines(input_dir / name, HEADER, to_csv_line(trip()))
    assert run_cleaning().count() == 3

    write_lines(input_dir / "old.csv", HEADER, to_csv_line(trip()))
    old_mtime = datetime(2019, 4, 1).timestamp()
    os.utime(input_dir / "old.csv", (old_mtime, old_mtime))
    assert run_cleaning().count() == 4
