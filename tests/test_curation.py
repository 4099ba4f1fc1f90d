"""Tests for the curated table jobs: settled trips, history, star schema, release and forecasts."""

import math
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from farelane.models.dispatch import forecast_day, run_forecast_zone_hours
from farelane.plans import history, release, settlement
from farelane.plans.warehouse import build_trip_warehouse, run_build_trip_warehouse
from farelane.schema import DELIVERY_SCHEMA
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.parquet import read_clean_parquet
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    make_raw_trips_df,
    collect_rows,
    trip,
    make_zones_df,
)


def july_datetime(day):
    return datetime(2020, 7, day)


def sent(spark, rows_by_day):
    rows = [
        dict(row, delivered_at=july_datetime(day))
        for day, rows in rows_by_day.items()
        for row in rows
    ]
    return make_raw_trips_df(spark, rows, DELIVERY_SCHEMA)


def test_every_row_is_settled_or_excluded_with_reason(spark, tmp_path):
    april_pickup = "2019-04-01 08:00:00"
    raw_rows = [
        *[trip(tip_amount=tip) for tip in (math.nan, 1.0, 1.0, None)],
        *[trip(total_amount=-15.3, source_file="z.csv")] * 2,
        trip(tip_amount=1.0, source_file="z.csv"),
        trip(april_pickup),
    ]
    deliveries_df = sent(
        spark, {1: [trip(april_pickup)], 2: [trip(april_pickup, tip_amount=7.0)]}
    )
    settled_df = settlement.publish_settled_trips(
        make_raw_trips_df(spark, raw_rows), deliveries_df, f"{tmp_path}/out"
    )
    assert_same_rows(
        settled_df.select("month", "tip_amount"), [(3, math.nan), (3, 1.0), (4, 7.0)]
    )
    assert_same_rows(
        pq.read_table(
            tmp_path / "out" / "left_out",
            columns=["source_file", "reason", "row_count"],
        ),
        [
            ("trips_2019-03.csv", "cancelled", 1),
            ("trips_2019-03.csv", "repeat", 1),
            ("z.csv", "negative_total", 1),
            *[("z.csv", "repeat", 1)] * 2,
            *[("trips_2019-04.csv", "superseded", 1)] * 2,
        ],
    )


def test_settlement_groups_only_duplicate_and_refunded_trips(
    spark, tmp_path, grouped_records
):
    trips = [trip(seconds=seconds) for seconds in range(50)]
    redelivered = [*trips, trips[0], dict(trips[1], total_amount=-15.3)]
    settled_df = settlement.publish_settled_trips(
        make_raw_trips_df(spark, trips),
        sent(spark, {1: redelivered}),
        f"{tmp_path}/out",
    )
    reasons = pq.read_table(tmp_path / "out" / "left_out")["reason"].to_pylist()
    assert sorted(reasons) == [
        "cancelled",
        "negative_total",
        "repeat",
        *["superseded"] * 50,
    ]
    assert settled_df.count() == 49
    assert grouped_records == [4]


def test_failed_row_count_reconciliation_blocks_publish(spark, tmp_path, monkeypatch):
    def publish(*raw_rows):
        settlement.publish_settled_trips(
            make_raw_trips_df(spark, raw_rows), sent(spark, {}), f"{tmp_path}/out"
        )

    publish(trip(vendor_id=1))
    original_surplus = settlement._surplus
    monkeypatch.setattr(
        settlement, "_surplus", lambda df: original_surplus(df).limit(0)
    )
    with pytest.raises(RuntimeError, match="account for 1"):
        publish(trip(vendor_id=2), trip(vendor_id=2))
    assert collect_column(
        read_clean_parquet(spark, f"{tmp_path}/out"), "vendor_id"
    ) == [1]


def test_history_handles_out_of_order_and_replayed_deliveries(spark, tmp_path):
    a, b = trip(vendor_id=1), trip(vendor_id=2)
    record_history = history.RecordHistory(spark, f"{tmp_path}/history")
    record_history.load(make_raw_trips_df(spark, [a, b]))
    record_history.apply(sent(spark, {5: [a, b]}))
    for _ in range(2):
        record_history.apply(sent(spark, {3: [a], 5: [a, b], 7: [a, a, a, b]}))
    assert_same_rows(
        record_history.read().select("vendor_id", "copies", "valid_from", "valid_to"),
        [(1, 1, None, july_datetime(7)), (1, 3, july_datetime(7), None)]
        + [(2, 1, None, july_datetime(3)), (2, 1, july_datetime(5), None)],
    )
    for day, vendors in {2: [1, 2], 3: [1], 9: [1, 1, 1, 2]}.items():
        assert (
            sorted(
                collect_column(
                    record_history.raw_trips_as_of(july_datetime(day)), "vendor_id"
                )
            )
            == vendors
        )


def test_history_groups_only_duplicate_records_for_counting(
    spark, tmp_path, grouped_records
):
    trips = [trip(seconds=seconds) for seconds in range(50)]
    record_history = history.RecordHistory(spark, f"{tmp_path}/history")
    record_history.load(make_raw_trips_df(spark, [*trips, trips[0]]))
    record_history.apply(sent(spark, {1: [*trips, trips[0], trips[0]]}))
    assert sorted(collect_column(record_history.read(), "copies")) == [1] * 49 + [2, 3]
    assert grouped_records[:2] == [2, 3]


def test_interrupted_history_update_recovers_on_retry(spark, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(next(tmp_path.glob("history/runs/file_key=*")))
        raise InterruptedError

    record_history = history.RecordHistory(spark, f"{tmp_path}/history")
    record_history.load(make_raw_trips_df(spark, [trip(vendor_id=1)]))
    delivery_df = sent(spark, {1: [trip(vendor_id=2)]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "replace_partitions", delete_partition_and_fail)
        record_history.apply(delivery_df)
    record_history.apply(delivery_df)
    assert_same_rows(
        record_history.read().select("vendor_id", "valid_to"),
        [(1, july_datetime(1)), (2, None)],
    )


def test_warehouse_counts_every_trip_in_every_dimension(spark, dataset):
    zones_sql = "SELECT location_id, zone_name FROM city_zones"
    payments_sql = "FROM payment_labels"
    dimension_roles = {
        "date": ("pickup_date", "SELECT pickup_date, NULL FROM loaded_days"),
        "pickup_zone": ("pickup_location_id", zones_sql),
        "dropoff_zone": ("dropoff_location_id", zones_sql),
        "vendor": ("vendor_id", "SELECT NULL, NULL"),
        "rate": ("rate_code_id", "SELECT NULL, NULL"),
        "payment": ("payment_type", payments_sql),
    }
    expected = []
    for role, (key_column, lookup_sql) in dimension_roles.items():
        member_expr = (
            "unnest([pickup_location_id, dropoff_location_id])"
            if lookup_sql == zones_sql
            else key_column
        )
        expected += dataset.sql(f"""
            SELECT '{role}', member::VARCHAR, max(label)::VARCHAR, sum(n)::BIGINT, sum(miles)
            FROM (
                SELECT {key_column}, NULL, 1, trip_distance FROM trips
                UNION ALL SELECT {member_expr}, NULL, 0, 0 FROM trips
                UNION ALL SELECT *, 0, 0 FROM ({lookup_sql} UNION ALL SELECT NULL, NULL)
            ) AS uses (member, label, n, miles)
            GROUP BY member
            """)
    assert_same_rows(
        run_build_trip_warehouse(spark, dataset.path).drop("member_key"), expected
    )


def test_warehouse_rebuild_overwrites_facts_and_keeps_keys_stable(spark, tmp_path):
    def build_and_get_keys(*trips):
        zones_df = make_zones_df(spark, {10: "North"})
        totals_df = build_trip_warehouse(
            make_clean_trips_df(spark, trips), zones_df, f"{tmp_path}/star"
        )
        return {
            (role, member): key for role, member, key, *_ in collect_rows(totals_df)
        }

    before = build_and_get_keys(trip(route=(10, 20)))
    after = build_and_get_keys(trip(route=(-(2**63), 5), vendor_id=0))
    assert all(
        after[member] == key for member, key in before.items() if member in after
    )
    assert (
        after["pickup_zone", "5"]
        == after["dropoff_zone", "5"]
        > before["pickup_zone", "20"]
    )
    assert pq.read_table(tmp_path / "star" / "fact_trips")[
        "vendor_key"
    ].to_pylist() == [0]
    dim_date = pq.read_table(
        tmp_path / "star" / "dim_date", filters=[("member_key", "=", 20190301)]
    )
    assert collect_rows(dim_date.select(["year", "month", "weekday"])) == [(2019, 3, 5)]


def test_masking_level_groups_only_trips_not_released_at_finer_levels(spark, tmp_path):
    hours_and_routes = [
        *[("03-01 08", (1, 2))] * 2,
        *[(f"03-01 {hour}", (1, 2)) for hour in (10, 11)],
        *[("03-02 08", route) for route in ((1, None), (2, 99))],
        *[(f"03-0{day} 08", (2, 1)) for day in (1, 9)],
        ("04-01 08", (1, 2)),
    ]
    trips_df = make_clean_trips_df(
        spark,
        [trip(f"2019-{time}:30:00", route=route) for time, route in hours_and_routes],
    )
    zones_df = make_zones_df(spark, {1: "North", 2: "North"})
    masked_df = release.release_masked_trips(
        trips_df, zones_df, f"{tmp_path}/out", min_group=2
    )
    expected_groups = [
        ("zone_hour", datetime(2019, 3, 1, 8), 1, 2, "North", "North"),
        ("zone_day", datetime(2019, 3, 1), 1, 2, "North", "North"),
        ("borough_day", datetime(2019, 3, 2), None, None, "North", None),
        ("borough_month", datetime(2019, 3, 1), None, None, "North", "North"),
    ]
    assert_same_rows(
        masked_df, [(*group, 2, 3.5, 15.3) for group in expected_groups * 2]
    )
    report = dict(collect_rows(pq.read_table(tmp_path / "out" / "report")))
    assert report == dict.fromkeys(release.MASKING_LEVELS, 2) | {"withheld": 1}


@pytest.mark.parametrize(("scale", "limit"), [("small", 0.85), ("medium", 0.8)])
def test_hourly_forecasts_beat_four_week_average_baseline(spark, request, scale, limit):
    dataset = request.getfixturevalue(scale)
    forecasts_df = run_forecast_zone_hours(spark, dataset.path)
    forecast_count, min_forecast, mse_ratio = forecasts_df.selectExpr(
        "count(forecast_trips)",
        "min(forecast_trips)",
        "sum(pow(forecast_trips - actual_trips, 2)) / sum(pow(baseline_trips - actual_trips, 2))",
    ).first()
    assert forecast_count == len(dataset.sql("FROM city_zones")) * 151 * 24
    assert min_forecast >= 0 and mse_ratio <= limit
    counts_sql = """
        SELECT location_id, date_trunc('hour', pickup_ts) + to_weeks(ago::INTEGER) AS hour_start,
               count(*) FILTER (ago = 0), count(*) FILTER (ago > 0) / 4
        FROM (SELECT *, unnest(range(5)) AS ago FROM loaded)
        JOIN city_zones ON location_id = pickup_location_id
        WHERE hour_start::DATE BETWEEN '2020-02-01' AND '2020-06-30'
        GROUP BY ALL
    """
    nonzero_counts_df = forecasts_df.filter("actual_trips + baseline_trips > 0").drop(
        "forecast_trips"
    )
    assert_same_rows(nonzero_counts_df, dataset.sql(counts_sql))

    prior_trips_df = read_trips(spark, dataset.path).filter(
        "date(pickup_ts) < '2020-03-20'"
    )
    day_ahead_df = forecast_day(
        prior_trips_df, read_zones(spark, dataset.path), date(2020, 3, 20)
    )
    backtest_df = forecasts_df.filter("date(hour_start) = '2020-03-20'").select(
        day_ahead_df.columns
    )
    assert_same_rows(day_ahead_df, backtest_df)
