import pyarrow.parquet as pq
import pytest

from farelane.catalog import queries
from farelane.cli import main
from tests.support import HEADER, to_csv_line, trip, write_lines


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ~ to tmp_path and returns the command's output rows."""
    lines = [to_csv_line(trip(trip_distance=miles)) for miles in (1.0, 1.0, 50.0)]
    write_lines(tmp_path / "download" / "a.csv", HEADER, *lines)
    write_lines(tmp_path / "manifest.txt", "a.csv", "", "b.csv")

    def run_command(command, *extra_args):
        args = (*command.split(), *extra_args, "--output=~/result")
        main([arg.replace("~", str(tmp_path)) for arg in args])
        return pq.read_table(tmp_path / "result").to_pylist()

    return run_command


def test_pipeline_stages_run_individually(run):
    report = run("land --source ~/download --manifest ~/manifest.txt --target ~/raw")
    statuses = {row["file_name"]: row["status"] for row in report}
    assert statuses == {"a.csv": "landed", "b.csv": "missing"}
    assert (
        len(run("clean --source ~/raw --target ~/clean --max-distance 10 --bind name"))
        == 2
    )
    assert run("compact --source ~/clean --target ~/compact")[0]["trip_count"] == 2
    assert (
        len(
            run(
                "analyze --source ~/compact --target ~/analysis --years 2019 --months 3 3"
            )
        )
        == 9
    )
    assert len(run("analyze --source ~/compact --target ~/analysis --error-bars")) == 10
    assert run("sql --source ~/compact", "SELECT count(*) AS n FROM trips") == [
        {"n": 2}
    ]


def test_audit_and_drift_check_download_folder(run):
    [audit] = run("audit --source ~/download")
    assert (audit["header_status"], audit["line_count"]) == ("match", 3)
    assert not any(row["is_suspect"] for row in run("drift --source ~/download"))


def test_reports_run_on_table_partitioned_by_month(run, tmp_path):
    write_lines(tmp_path / "zones.csv", "id,borough,name,kind", "10,North,Dock,Core")
    run("clean --source ~/download --target ~/clean --by-month")
    assert (tmp_path / "clean" / "year=2019" / "month=3").is_dir()

    [route] = run("report busiest_routes --source ~/clean --zones ~/zones.csv")
    assert (route["pickup_zone"], route["dropoff_zone"], route["trip_count"]) == (
        "Dock",
        None,
        3,
    )
    assert run("report payment_mix --source ~/clean --months 4 5") == []
    [march_volume] = run(
        "report monthly_ride_volume --source ~/clean --span 2019-03-01 2019-03-31"
    )
    assert march_volume["trip_count"] == 3
    with pytest.raises(SystemExit, match="--zones"):
        run("report busiest_routes --source ~/clean")


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="nowhere is missing"):
        run("analyze --source ~/nowhere --target ~/analysis")


def test_pipeline_runs_end_to_end(run):
    [payment_mix] = run(
        "all --source ~/download --manifest ~/manifest.txt --target ~/out"
    )
    assert (payment_mix["payment_label"], payment_mix["trip_count"]) == (
        "Credit card",
        3,
    )


def test_stream_reads_csv_files(run):
    assert (
        len(run("stream dedupe --source ~/download --target ~/job --files-per-batch 1"))
        == 2
    )
    with pytest.raises(SystemExit):
        run("stream alerts --source ~/download --target ~/job")


def test_deliveries_are_merged(run, small):
    deliveries_path, raw_path = (
        f"{small.path}/{name}_trips.parquet" for name in ("redelivered", "raw")
    )
    merged = run(
        f"merge --source {deliveries_path} --first-load {raw_path} --target ~/table"
    )
    assert len(merged) == len(
        small.sql("SELECT 1 FROM clean_records WHERE origin = 'current'")
    )
    assert len(run("analyze --source ~/table --target ~/analysis")) == 9
    [period_count] = run("sql --source ~/table", "SELECT count(*) AS n FROM trips")
    assert period_count["n"] == sum(
        row["year"] in (2019, 2020) and 2 <= row["month"] <= 6 for row in merged
    )


def test_curated_tables_feed_downstream_commands(run, odd):
    deliveries_path, raw_path = (
        f"{odd.path}/{name}_trips.parquet" for name in ("redelivered", "raw")
    )
    settled = run(
        f"settle --source {raw_path} --deliveries {deliveries_path} --target ~/settled"
    )
    input_args = f"--source ~/settled --zones {odd.path}/city_zones.parquet"
    member_totals = run(f"warehouse {input_args} --target ~/star")
    assert sum(row["trip_count"] for row in member_totals) == 6 * len(settled)
    assert len(run(f"release {input_args} --target ~/release --min-group 1")) == len(
        settled
    )
    assert len(run(f"forecast {input_args} --day 2019-02-01")) == 24 * len(
        odd.sql("FROM city_zones")
    )
    initial_snapshot = run(
        f"history --source {deliveries_path} --first-load {raw_path} --target ~/h --as-of 2000-01-01"
    )
    assert len(initial_snapshot) == len(odd.sql("FROM raw_trips"))


def test_queries_are_listed_and_run_by_name(run, small, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(queries())
    assert len(run(f"query monthly_ride_volume --source {small.path}")) == 18
