"""Test report logic on small examples. Full results are compared with reference SQL elsewhere."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from farelane import DateSpan, Period
from farelane.quality.dropoffs import repair_missing_dropoffs
from farelane.quality.repeats import cancel_reversed_trips
from farelane.reports import (
    charts,
    demand,
    distances,
    monthly,
    routes,
    year_change,
    zones,
)
from farelane.reports.pooling import poolable_trips
from farelane.reports.revenue import tip_habits
from farelane.reports.segments import demand_change_by_segment
from farelane.sources.dataset import read_trips
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    make_raw_trips_df,
    collect_rows,
    trip,
    make_zones_df,
)

FEBRUARY = "2019-02-01 08:00:00"
MARCH = "2019-03-01 08:00:00"
NEXT_MARCH = "2020-03-01 08:00:00"


def test_reports_are_sorted_with_nulls_first(spark, odd, many_tasks):
    keys = [
        row[:3]
        for row in collect_rows(monthly.payment_mix(read_trips(spark, odd.path)))
    ]
    assert keys[0][2] is None
    assert keys == sorted(
        keys, key=lambda key: (*key[:2], -1 if key[2] is None else key[2])
    )


def test_null_tip_counts_as_zero(spark):
    monthly_df = monthly.passenger_months(
        make_clean_trips_df(spark, [trip(), trip(tip_amount=None)])
    )
    assert collect_column(monthly.tip_total_by_passengers(monthly_df), "avg_tip") == [
        1.0
    ]


def test_passenger_bars_weight_months_equally_and_skip_nan(spark):
    trips = [trip(FEBRUARY, tip_amount=1.0)] * 3
    trips.append(trip(MARCH, tip_amount=5.0, total_amount=math.nan))
    bars_df = charts.yearly_passenger_bars(
        monthly.passenger_months(make_clean_trips_df(spark, trips))
    )
    assert collect_rows(bars_df) == [(2019, 2, 2, 3.0, 15.3, 2.0)]


@pytest.mark.parametrize("exact", [False, True])
def test_median_is_not_interpolated(spark, exact):
    trips_df = make_clean_trips_df(
        spark, [trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0, 4.0)]
    )
    assert collect_rows(monthly.distance_stats(trips_df, exact=exact)) == [
        (2019, 3, 2.5, 2.0)
    ]


def test_approximate_median_is_exact_for_small_groups(spark, dataset):
    approx_df = monthly.distance_stats(read_trips(spark, dataset.path), exact=False)
    assert_same_rows(monthly.run_distance_stats(spark, dataset.path), approx_df)


def test_approximate_median_meets_rank_error_bound_for_large_group(spark):
    n = 50_000
    permuted_distance_expr = f"(id * 7919 % {n} + 1) / 100 AS trip_distance"
    trips_df = spark.range(n).selectExpr(
        "2019 AS year", "3 AS month", permuted_distance_expr
    )
    rank = monthly.distance_stats(trips_df, exact=False).first().median_distance * 100
    assert abs(rank - n / 2) <= n / 5_000


def test_mean_distance_uses_unrounded_values(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(trip_distance=miles) for miles in (1.004, 1.004, 1.007)]
    )
    assert collect_rows(monthly.distance_stats(trips_df)) == [(2019, 3, 1.01, 1.0)]


def test_query_trips_accepts_custom_sql_view_and_period(spark):
    trips_df = make_clean_trips_df(spark, map(trip, (FEBRUARY, MARCH, NEXT_MARCH)))
    sql = "SELECT count(*) FROM rides"
    period = Period((2019,), (3, 3))
    assert collect_rows(monthly.query_trips(trips_df, sql, "rides", period)) == [(1,)]


def test_columns_are_named_after_compared_years(spark):
    trips_df = make_clean_trips_df(spark, [trip(NEXT_MARCH)])
    row = year_change.payment_share_shift(trips_df, Period((2020, 2021))).first()
    assert (row.trips_2020, row.trips_2021, row.share_2021) == (1, 0, None)
    with pytest.raises(ValueError, match="two years"):
        year_change.payment_share_shift(trips_df, Period((2019, 2020, 2021)))


def test_calendar_reports_include_all_periods_for_empty_input(spark):
    empty_df = make_clean_trips_df(spark, [])
    assert (
        collect_column(demand.monthly_ride_volume(empty_df), "trip_count") == [0] * 18
    )
    assert (
        collect_column(demand.daily_volume_trend(empty_df), "trip_count") == [0] * 547
    )
    assert (
        collect_column(demand.weekday_hour_profile(empty_df), "share") == [None] * 336
    )
    assert (
        collect_column(year_change.year_over_year_change(empty_df), "ratio")
        == [None] * 30
    )


def test_peak_concurrency_spans_midnight_and_uses_half_open_intervals(spark):
    trips = [
        trip("2019-03-01 23:00:00", 1_800),
        trip("2019-03-01 23:30:00", 3_600),
        trip("2019-03-05 23:00:00", 3_600),
    ]
    assert_same_rows(
        demand.peak_concurrent_trips(make_clean_trips_df(spark, trips)),
        [
            (date(2019, 3, 1), 1, datetime(2019, 3, 1, 23), 3_600),
            (date(2019, 3, 2), 1, datetime(2019, 3, 2), 1_800),
            (date(2019, 3, 5), 1, datetime(2019, 3, 5, 23), 3_600),
        ],
    )


def test_distribution_shift_breaks_ties_by_shortest_distance(spark):
    trips = [
        trip(MARCH if miles % 2 else NEXT_MARCH, trip_distance=miles)
        for miles in range(1, 7)
    ]
    shift_df = distances.distance_distribution_shift(make_clean_trips_df(spark, trips))
    assert collect_rows(shift_df) == [(3, 3, 3, 1 / 3, 1.0)]


def test_route_rank_shift_reports_ranks_outside_top_n(spark):
    trips = [trip(MARCH, route=(1, 1))] * 2
    trips += [trip(pickup, route=(2, 1)) for pickup in (MARCH, NEXT_MARCH)]
    assert_same_rows(
        routes.route_rank_shift(make_clean_trips_df(spark, trips), top=1),
        [(1, 1, 2, 0, 1, None, "left"), (2, 1, 1, 1, 2, 1, "entered")],
    )


def test_collapse_and_recovery_each_require_two_consecutive_weeks(spark):
    mondays = [date(2019, 1, 7) + timedelta(weeks=week) for week in range(10)]
    weekly_counts = [4, 1, 4, 1, 0, 2, 0, 2, 3]
    trips = [
        trip(f"{mondays[week]} 08:00:00")
        for week, n in enumerate(weekly_counts)
        for _ in range(n)
    ]
    baseline_span, analysis_span = (
        DateSpan(mondays[a], mondays[b] - timedelta(1)) for a, b in ((0, 1), (1, 9))
    )
    result_df = zones.zone_collapse_recovery(
        make_clean_trips_df(spark, trips), baseline_span, analysis_span
    )
    assert collect_rows(result_df) == [(10, 4.0, 0, mondays[4], mondays[3], mondays[7])]


def test_refund_cancels_at_most_one_charge(spark):
    totals = (5.0, 5.0, -5.0, 7.0, -7.0, -7.0)
    raw_df = make_raw_trips_df(spark, [trip(total_amount=total) for total in totals])
    assert collect_rows(cancel_reversed_trips(raw_df)) == [
        (2019, 3, 3, 3, 2, 1, 17.0, 5.0)
    ]


def test_dropoff_stays_null_without_durations_to_impute_from(spark):
    repaired_df = repair_missing_dropoffs(
        make_clean_trips_df(spark, [trip(dropoff_text=None)])
    )
    assert collect_rows(repaired_df.select("dropoff_ts", "method")) == [(None, "none")]


def test_small_parties_in_same_time_window_are_pooled_into_four_seats(spark):
    pickups = [
        ("08:00:00", 2),
        ("08:05:00", 2),
        ("08:14:59", 1),
        ("08:15:00", 1),
        ("08:00:00", 3),
    ]
    trips = [
        trip(f"2019-03-01 {time}", passenger_count=passengers)
        for time, passengers in pickups
    ]
    assert collect_rows(poolable_trips(make_clean_trips_df(spark, trips))) == [
        (2019, 3, 4, 3, 1, 3.5, 0.25)
    ]


def test_tip_is_classified_by_first_matching_rule(spark):
    tips = {
        "none": 0.0,
        "20%": 2.66,
        "25%": 3.33,
        "whole dollars": 3.0,
        "round total": 1.7,
    }
    trips = [
        trip(tip_amount=tip, total_amount=13.3 + tip)
        for tip in (*tips.values(), 1.5, -1.0)
    ]
    assert_same_rows(
        tip_habits(make_clean_trips_df(spark, trips)).select("habit", "tip_rate"),
        [(habit, tip / 13.3) for habit, tip in {**tips, "other": 1.5}.items()],
    )


def test_segment_change_is_relative_to_citywide_change(spark):
    counts = {(MARCH, 1): 6, (MARCH, 2): 2, (NEXT_MARCH, 1): 1, (NEXT_MARCH, 2): 3}
    trips = [
        trip(pickup, payment_type=code) for pickup, code in Counter(counts).elements()
    ]
    change_df = demand_change_by_segment(
        make_clean_trips_df(spark, trips), make_zones_df(spark, {})
    )
    assert_same_rows(
        change_df.filter("dimension = 'payment'").drop("dimension"),
        [("Credit card", 6, 1, 1 / 6, 1.25, -2.0), ("Cash", 2, 3, 1.5, -0.25, 2.0)],
    )
