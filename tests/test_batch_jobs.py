import math
import shutil
import time

import pyarrow.parquet as pq
import pytest

from farelane import CleaningRules, Period
from farelane.catalog import duckdb_sql
from farelane.plans import analysis, storage
from farelane.plans.csv_cleaning import clean_csv_to_parquet
from farelane.plans.end_to_end import load_clean_analyze
from farelane.quality.rejections import quarantine_rejected_trips
from farelane.sources import parquet
from farelane.sources.exports import export_reports
from farelane.sources.folders import Folder, IncompleteFolderError
from farelane.sources.parquet import (
    MIB,
    planned_files,
    read_clean_parquet,
    write_parquet,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    to_csv_line,
    make_raw_trips_df,
    collect_rows,
    trip,
    write_lines,
)


@pytest.mark.parametrize(
    ("mebibytes", "workers", "files"),
    [(0, 1, 2), (100, 3, 3), (2_560, 3, 12), (3_072, 3, 12)],
)
def test_planned_files(mebibytes, workers, files):
    assert planned_files(mebibytes * MIB, workers) == files


def test_failed_write_is_retried_once_with_half_the_files(spark, tmp_path, monkeypatch):
    failures = []

    def flaky_write(df, path):
        if failures:
            raise failures.pop()
        write_parquet(df, path)

    monkeypatch.setattr(parquet, "write_parquet", flaky_write)
    df = spark.range(100, numPartitions=10)
    for planned_count, expected_count in ((6, 3), (1, 1)):
        failures[:] = [OSError("first")]
        assert (
            parquet.write_with_fallback(df, str(tmp_path), planned_count)
            == expected_count
        )
        assert len(list(tmp_path.glob("*.parquet"))) == expected_count
        assert pq.read_table(tmp_path).num_rows == 100

    failures[:] = [OSError("second"), OSError("first")]
    with pytest.raises(OSError, match="second"):
        parquet.write_with_fallback(df, str(tmp_path), 6)


def test_cleaning_prints_raw_timestamps_and_overwrites_output(spark, tmp_path, capsys):
    source = tmp_path / "csv"
    target = tmp_path / "clean"
    write_lines(
        source / "a.csv",
        HEADER,
        to_csv_line(trip()),
        to_csv_line(trip(pickup_text="n/a")),
    )
    write_lines(source / "zones.csv", "location_id,zone_name", "1,Dock")
    for _ in range(2):
        assert clean_csv_to_parquet(spark, str(source), str(target)).count() == 1
    assert "n/a" in capsys.readouterr().out
    largest_file = max(target.glob("*.parquet"), key=lambda path: path.stat().st_size)
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"


def test_stages_reject_incomplete_input(spark, tmp_path):
    write_lines(tmp_path / "input" / "_temporary" / "a.csv", HEADER)
    source = str(tmp_path / "input")
    target = str(tmp_path / "output")
    for job in (
        clean_csv_to_parquet,
        analysis.analyze_clean_trips,
        storage.compact_trip_files,
    ):
        with pytest.raises(IncompleteFolderError):
            job(spark, source, target)


def test_chart_points_match_reports(spark, dataset):
    def fetch_report(name):
        return dataset.db.sql(duckdb_sql(name)).fetchall()

    expected = [
        ("payment_type", label, x, n, None)
        for x, label, n in fetch_report("payment_series")
    ]
    for year, passengers, _, *values in fetch_report("yearly_passenger_bars"):
        for chart, value in zip(analysis.CHARTS[1:4], values, strict=True):
            if value is not None:
                expected.append((chart, str(year), str(passengers), value, None))
    for year, month, mean, median in fetch_report("distance_stats"):
        expected.append(("trip_distance", str(year), str(month), mean, median))
    assert_same_rows(analysis.run_analyze_clean_trips(spark, dataset.path), expected)


def test_analysis_manifest_matches_written_tables(spark, tmp_path):
    source = str(tmp_path / "clean")
    target = tmp_path / "analysis"
    trips = [trip("2021-07-01 08:00:00", payment_type=code) for code in (2, None, 1)]
    storage.write_month_partitions(make_clean_trips_df(spark, [trip(), *trips]), source)

    july = Period((2021,), (7, 7))
    manifest_df = analysis.analyze_clean_trips(spark, source, str(target), july, "csv")
    written_paths = {str(marker.parent) for marker in target.glob("*/*/_SUCCESS")}
    assert len(written_paths) == 9
    assert set(collect_column(manifest_df, "path")) == written_paths
    payment_mix_df = spark.read.csv(
        str(target / "reports" / "payment_mix"), header=True
    )
    assert collect_column(payment_mix_df, "payment_type") == [None, "1", "2"]


def test_failed_export_is_not_marked_complete(spark, tmp_path):
    export_reports({"numbers": spark.range(1)}, str(tmp_path))
    failing_df = spark.range(1).selectExpr("string(raise_error('made to fail')) AS id")
    with pytest.raises(Exception, match="made to fail"):
        export_reports({"numbers": failing_df}, str(tmp_path))
    assert Folder(spark, str(tmp_path / "contents")).finished_at() is None


def test_resume_reruns_incomplete_and_downstream_stages(spark, tmp_path):
    source = tmp_path / "download"
    target = tmp_path / "out"
    write_lines(source / "a.csv", HEADER, to_csv_line(trip()), to_csv_line(trip()))
    write_lines(source / "unlisted.csv", HEADER, to_csv_line(trip()))
    markers = [
        target / stage / "_SUCCESS" for stage in ("raw", "clean", "analysis/contents")
    ]

    def run_pipeline():
        payment_mix_df = load_clean_analyze(
            spark, str(source), ["a.csv", "b.csv"], str(target), resume=True
        )
        assert collect_rows(payment_mix_df) == [(2019, 3, 1, "Credit card", 2)]
        return [marker.stat().st_mtime_ns for marker in markers]

    initial_mtimes = run_pipeline()
    assert run_pipeline() == initial_mtimes
    shutil.rmtree(target / "clean")
    (target / "clean" / "_temporary").mkdir(parents=True)
    assert [
        new > old for new, old in zip(run_pipeline(), initial_mtimes, strict=True)
    ] == [False, True, True]


def test_resume_reruns_stages_with_changed_inputs(spark, tmp_path):
    source = tmp_path / "download"
    target = tmp_path / "out"
    write_lines(source / "a.csv", HEADER, to_csv_line(trip()))
    write_lines(source / "b.csv", HEADER, *[to_csv_line(trip(trip_distance=50.0))] * 2)
    markers = [
        target / stage / "_SUCCESS" for stage in ("raw", "clean", "analysis/contents")
    ]

    def run_pipeline(manifest, *settings):
        previous_mtimes = [
            marker.exists() and marker.stat().st_mtime_ns for marker in markers
        ]
        payment_mix_df = load_clean_analyze(
            spark, str(source), manifest, str(target), *settings, resume=True
        )
        n_stages_run = sum(
            marker.stat().st_mtime_ns not in previous_mtimes for marker in markers
        )
        return collect_column(payment_mix_df, "trip_count"), n_stages_run

    all_files = ["a.csv", "b.csv"]
    short_trip_rules = CleaningRules(max_distance=10)
    assert run_pipeline(["a.csv"]) == ([1], 3)
    assert run_pipeline(all_files) == ([3], 3)
    assert run_pipeline(all_files, short_trip_rules) == ([1], 2)
    assert run_pipeline(all_files, short_trip_rules, Period(months=(4, 5))) == ([], 1)


def test_export_invalidates_stale_tables(spark, tmp_path):
    export_reports(
        {"charts/a": spark.range(1), "charts/b": spark.range(1)}, str(tmp_path)
    )
    export_reports({"charts/a": spark.range(1)}, str(tmp_path))
    assert [marker.parent.name for marker in tmp_path.glob("charts/*/_SUCCESS")] == [
        "a"
    ]


def test_quarantine_rerun_overwrites_both_tables(spark, tmp_path):
    for vendor in (1, 2):
        raw_df = make_raw_trips_df(
            spark, [trip(vendor_id=vendor), trip(vendor_id=vendor, passenger_count=0)]
        )
        quarantine_rejected_trips(raw_df, str(tmp_path))
    for table in ("clean", "quarantine"):
        assert pq.read_table(tmp_path / table)["vendor_id"].to_pylist() == [2]


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, tmp_path):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("part-*.parquet"))) < 18:
            if time.monotonic() > deadline:
                raise TimeoutError("the task is still holding its rows")
            time.sleep(0.1)

    df = spark.range(100_000, numPartitions=1).selectExpr("id", "id % 18 AS part")
    blocking_df = df.mapInArrow(yield_then_wait_for_files, df.schema)
    stored_df = parquet.store(blocking_df, str(tmp_path), partition_by=["part"])
    assert stored_df.filter("part = id % 18").count() == 100_000
    assert len(list(tmp_path.glob("part=*/*.parquet"))) == 18


def test_partitioned_write_preserves_session_conf_and_cache(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS part").persist()
    original_conf = spark.conf.getAll
    write_parquet(df, str(tmp_path), ["part"])
    assert df.storageLevel.useMemory and spark.conf.getAll == original_conf
    df.unpersist()


def test_compaction_preserves_month_partitions(spark, tmp_path):
    starts = ["2019-03-01 08:00:00", "2019-03-02 08:00:00", "2020-04-01 08:00:00"]
    storage.write_month_partitions(
        make_clean_trips_df(spark, map(trip, starts)), str(tmp_path / "old")
    )
    report = storage.compact_trip_files(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    ).first()
    files = list(tmp_path.glob("new/year=*/month=*/*.parquet"))
    assert {file.parent.name for file in files} == {"month=3", "month=4"}
    assert (report.files_written, report.trip_count) == (len(files), 3)


def test_write_month_partitions_removes_stale_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for start in ("2019-03-01 08:00:00", "2077-04-01 08:00:00"):
        storage.write_month_partitions(
            make_clean_trips_df(spark, [trip(start)]), str(tmp_path)
        )
    assert list(tmp_path.glob("year=*/month=*")) == [tmp_path / "year=2077" / "month=4"]
    assert collect_column(read_clean_parquet(spark, str(tmp_path)), "year") == [2077]


def test_compaction_preserves_all_rows(spark, dataset):
    report = storage.run_compact_trip_files(spark, dataset.path).first()
    assert report.input_bytes > 0
    assert 1 <= report.files_written <= report.planned_files == 3
    totals = dataset.sql(
        "SELECT count(*), sum(passenger_count), sum(trip_distance) FROM clean"
    )
    assert_same_rows([report[3:]], totals)


def test_compaction_fails_on_data_mismatch_and_preserves_source_files(
    spark, tmp_path, monkeypatch
):
    source = str(tmp_path / "old")
    target = str(tmp_path / "new")
    write_parquet(make_clean_trips_df(spark, [trip(tip_amount=math.nan)] * 2), source)
    monkeypatch.setattr(
        parquet, "write_parquet", lambda df, path: write_parquet(df.fillna(0), path)
    )
    with pytest.raises(RuntimeError, match="differ"):
        storage.compact_trip_files(spark, source, target)
    assert read_clean_parquet(spark, source).count() == 2
