import math
from datetime import date, datetime

import pytest

from farelane import CleaningRules, DateSpan, Period
from farelane.operators.cleaning import clean_trips
from farelane.operators.trips import filter_period, with_duration
from farelane.quality.rejections import get_rejected_trips
from farelane.quality.rule_steps import run_clean_trips, run_preview_parse
from farelane.schema import CHARGE_COLUMNS
from farelane.settings import ISO_FORMAT
from farelane.sources.dataset import read_raw, read_trips
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    make_raw_trips_df,
    collect_rows,
    trip,
    write_dataset,
)


@pytest.mark.parametrize(
    ("field", "kept", "dropped"),
    [
        ("passenger_count", [1, 8], [None, 0, 9]),
        ("trip_distance", [0.01, 500.0], [None, -1.0, 0.0, 500.01, math.nan]),
        ("total_amount", [0.0, 1e6, math.nan], [None, -0.01]),
        ("pickup_text", ["2088-01-01 00:00:00"], [None, "n/a"]),
        ("dropoff_text", [None, "n/a", "2001-01-01 00:00:00"], []),
        ("payment_type", [None, 0, 7, 7], []),
        ("tip_amount", [-1.0, math.nan], []),
    ],
)
def test_cleaning_drops_only_invalid_values(spark, field, kept, dropped):
    clean_df = make_clean_trips_df(
        spark, [trip(**{field: value}) for value in kept + dropped]
    )
    assert_same_rows(clean_df.select(field), [(value,) for value in kept])


def test_null_charges_are_filled_with_zero(spark):
    clean_df = make_clean_trips_df(spark, [trip(**dict.fromkeys(CHARGE_COLUMNS))])
    assert collect_rows(clean_df.select(*CHARGE_COLUMNS)) == [(0.0,) * 6]


def test_nan_total_is_kept_when_other_parquet_totals_are_negative(spark, tmp_path):
    dataset = write_dataset(
        tmp_path, raw_trips=[trip(total_amount=-5.0), trip(total_amount=math.nan)]
    )
    assert run_clean_trips(spark, dataset.path).count() == 1


def test_cleaning_is_idempotent(spark, odd):
    clean_df = read_trips(spark, odd.path)
    assert_same_rows(clean_trips(clean_df), clean_df)


def test_limits_and_formats_are_configurable(spark):
    rules = CleaningRules(
        max_distance=3, max_passengers=9, dropoff_formats=(ISO_FORMAT,)
    )
    raw_rows = [
        trip(),
        trip(trip_distance=3.0, passenger_count=9, dropoff_text="2019-03-01T09:00:00"),
    ]
    clean_df = clean_trips(make_raw_trips_df(spark, raw_rows), rules)
    assert collect_column(clean_df, "dropoff_ts") == [datetime(2019, 3, 1, 9)]


def test_clean_and_rejected_counts_sum_to_input_count(spark, odd):
    raw_df = read_raw(spark, odd.path)
    rules = CleaningRules(max_distance=5, min_total=20)
    assert (
        clean_trips(raw_df, rules).count() + get_rejected_trips(raw_df, rules).count()
        == raw_df.count()
    )


def test_filter_period_applies_month_range_to_each_year(spark):
    in_period = ["2019-02-01 00:00:00", "2020-06-30 23:59:59"]
    out_of_period = [
        "2019-01-31 23:59:59",
        "2019-07-01 00:00:00",
        "2021-03-01 00:00:00",
    ]
    trips_df = make_clean_trips_df(spark, map(trip, in_period + out_of_period))
    assert collect_column(filter_period(trips_df), "pickup_text") == in_period
    assert (
        collect_column(filter_period(trips_df, Period((2021,), (3, 3))), "pickup_text")
        == out_of_period[2:]
    )


def test_duration_is_null_outside_one_second_to_six_hours(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(seconds=seconds) for seconds in (-1, 0, 1, 21_600, 21_601)]
    )
    assert collect_column(with_duration(trips_df), "seconds") == [
        None,
        None,
        1,
        21_600,
        None,
    ]


def test_preview_returns_ten_parsed_pickups_deterministically(spark, dataset):
    preview = collect_rows(run_preview_parse(spark, dataset.path))
    assert len(preview) == 10
    assert set(preview) <= set(dataset.sql("SELECT pickup_text, pickup_ts FROM parsed"))
    assert preview == collect_rows(run_preview_parse(spark, dataset.path))


def test_invalid_periods_raise_value_error():
    with pytest.raises(ValueError, match="months"):
        Period(months=(6, 2))
    with pytest.raises(ValueError, match="years"):
        Period(years=(2019, 2019))
    with pytest.raises(ValueError, match="before it starts"):
        DateSpan(date(2020, 1, 2), date(2020, 1, 1))
