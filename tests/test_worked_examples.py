"""Test queries on small synthetic datasets against results hand-calculated from their specs."""

import math
from datetime import datetime

import pytest

from farelane.catalog import queries
from tests.support import assert_same_rows, collect_rows, trip, write_dataset

NEXT_YEAR = "2020-03-01 08:00:00"
SUMMER = "2019-07-01 08:00:00"
BASE_TIME = datetime(2019, 3, 1, 8)

ZONES = [
    (1, "East", "Airfield", "Airport"),
    (2, "East", "Strip ", "Airport"),
    (10, "North", "Dock", "Core"),
    (11, "North", "Mill", "Core"),
    (12, "North", "Pier", "Core"),
    (20, "Unknown", None, "airport"),
    (30, None, "Moor", None),
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, *trips, **tables):
        columns = ("location_id", "borough", "zone_name", "service_zone")
        zones = [dict(zip(columns, zone, strict=True)) for zone in ZONES]
        dataset = write_dataset(
            tmp_path / name, raw_trips=trips, city_zones=zones, **tables
        )
        return queries()[name](spark, dataset.path)

    return run_query


def test_passenger_queries_count_trips_per_passenger_count(ask):
    trips = (
        trip(),
        trip(),
        trip(passenger_count=8),
        trip(passenger_count=9),
        trip(SUMMER),
    )
    expected = [(2019, 3, 2, "2019", 2), (2019, 3, 8, "2019", 1)]
    assert_same_rows(ask("trips_by_passengers", *trips), expected)
    assert_same_rows(
        ask("passenger_series", *trips), [("2019", 3, 2, 2), ("2019", 3, 8, 1)]
    )


def test_payment_series_excludes_unmapped_payment_types(ask):
    series_df = ask(
        "payment_series", *(trip(payment_type=code) for code in (2, 2, 5, 7, None))
    )
    assert_same_rows(series_df, [("2019-03", "Cash", 2), ("2019-03", "Unknown", 1)])


def test_distance_series_rounds_half_up_and_does_not_interpolate_median(ask):
    df = ask(
        "distance_series",
        *(trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0, 4.02)),
    )
    assert_same_rows(df, [("Avg 2019", 3, 2.51), ("Median 2019", 3, 2.0)])


def test_airport_traffic_counts_inter_airport_trip_at_both_airports(ask):
    trips = trip(route=(1, 2)), trip(route=(1, 1), trip_distance=0.5), trip(), trip()
    assert_same_rows(
        ask("airport_traffic", *trips),
        [
            (2019, 3, 1, "from", "Airfield", 2, 2.0, 0.5),
            (2019, 3, 1, "to", "Airfield", 1, 0.5, 0.25),
            (2019, 3, 2, "to", "Strip ", 1, 3.5, 0.25),
        ],
    )


def test_flow_matrix_groups_null_boroughs_separately_from_unknown(ask):
    flows_df = ask(
        "borough_flow_matrix", *(trip(route=(10, dest)) for dest in (20, 30, 99, None))
    )
    expected = [
        (2019, "North", "Unknown", 1, 2, 0.25),
        (2019, "North", None, 3, 6, 0.75),
    ]
    assert_same_rows(flows_df, expected)


def test_tip_rates_include_only_card_trips_with_valid_fare_and_tip(ask):
    amounts = [
        (10.0, None),
        (10.0, 1.0),
        (20.0, 4.0),
        (60.0, 30.0),
        (0.0, 1.0),
        (9.0, -1.0),
    ]
    trips = [trip(fare_amount=fare, tip_amount=tip) for fare, tip in amounts]
    rates_df = ask(
        "card_tip_rates", *trips, trip(payment_type=2), trip(tip_amount=math.nan)
    )
    assert_same_rows(rates_df, [(2019, 3, "North", 4, 0.75, 0.35, 0.1)])


def test_cleaning_funnel_counts_row_under_first_failed_check(ask):
    bad_values = [
        ("pickup_text", "n/a"),
        ("total_amount", None),
        ("trip_distance", math.nan),
        ("passenger_count", 0),
    ]
    invalid_trips = [
        trip(**{"total_amount": -1.0, **dict(bad_values[i:])}) for i in range(5)
    ]
    valid_trips = trip(total_amount=math.nan, extra=None), trip(
        dropoff_text="2019-03-01T09:00:00"
    )
    funnel_df = ask("cleaning_funnel", *invalid_trips, *valid_trips)
    assert collect_rows(funnel_df) == [("trips_2019-03.csv", 7, 1, 1, 1, 1, 1, 2, 1, 1)]


def test_dedupe_matches_nulls_and_nans_but_not_different_timestamp_formats(ask):
    overrides = {"extra": None, "tip_amount": math.nan}
    duplicates = [
        trip(source_file=name, **overrides) for name in ("a.csv", "é.csv", "B.csv")
    ]
    df = ask(
        "dedupe_trips",
        *duplicates,
        trip(pickup_text="03/01/2019 08:00:00", **overrides),
    )
    expected = [(3, "B.csv"), (1, "trips_2019-03.csv")]
    assert_same_rows(df.select("copies", "first_file"), expected)


def test_distance_histogram_bins_include_upper_bound(ask):
    histogram_df = ask(
        "distance_histogram",
        *(trip(trip_distance=miles) for miles in (1.0, 1.01, 2.0, 500.0)),
    )
    expected = [(1, 1, 0.25, 0.25), (2, 2, 0.5, 0.75), (500, 1, 0.25, 1.0)]
    assert_same_rows(histogram_df.drop("year", "month"), expected)


def test_each_distance_limit_is_inclusive(ask):
    trips = (trip(trip_distance=miles) for miles in (25.0, 75.0, 501.0, math.nan, 0.0))
    assert_same_rows(
        ask("distance_limit_sensitivity", *trips).drop("year", "month"),
        [(10, 0, 3, None), (25, 1, 2, 25.0), (50, 1, 2, 25.0)]
        + [(100, 2, 1, 50.0), (500, 2, 1, 50.0)],
    )


def test_zone_enrichment_preserves_raw_names_and_unmatched_trips(ask):
    enriched_df = ask("enrich_trips_with_zones", *[trip(route=(2, 99))] * 2)
    zone_attributes = ("East", "Strip ", "Airport", None, None, None)
    assert (
        collect_rows(enriched_df)
        == [(BASE_TIME, 2, 99, 2, 3.5, 15.3, *zone_attributes)] * 2
    )


def test_fare_discrepancy_mode_breaks_ties_by_lowest_value(ask):
    totals = (15.3, 15.304, 17.8, 17.795, 15.0, 15.0, math.nan, 2e9)
    df = ask(
        "fare_reconciliation",
        *(trip(total_amount=total, vendor_id=None) for total in totals),
    )
    assert collect_rows(df) == [(2019, 3, None, 2, 2, 2, 2, 440, -30)]


def test_fill_sentinel_replaces_only_nulls(ask):
    trips = trip(trip_distance=None, passenger_count=None), trip(trip_distance=math.nan)
    filled_df = ask("fill_sentinel", *trips).select("trip_distance", "passenger_count")
    assert_same_rows(filled_df, [(-1.0, -1), (math.nan, 2)])


def test_misfiled_trips_month_offset_spans_years_and_is_null_for_invalid_file_month(
    ask,
):
    trips = [trip(start, source_file="a_2020-01.csv") for start in (SUMMER, NEXT_YEAR)]
    assert_same_rows(
        ask("misfiled_trips", *trips, trip(source_file="2019-13.csv")),
        [("a_2020-01.csv", 6, 1, 0.5), ("a_2020-01.csv", -2, 1, 0.5)]
        + [("2019-13.csv", None, 1, 1.0)],
    )


def test_column_profile_treats_signed_zeros_as_equal_and_compares_strings_exactly(ask):
    values = zip(
        (0.0, -0.0, math.nan, None, 2.5), ("", "n", "N", None, "N "), strict=True
    )
    df = ask(
        "raw_column_profile", *(trip(extra=x, store_and_fwd_flag=y) for x, y in values)
    )
    assert_same_rows(
        df.filter("column_name IN ('extra', 'store_and_fwd_flag')").drop("source_file"),
        [
            ("extra", 5, 1, 1, 2, 0.0, 2.5),
            ("store_and_fwd_flag", 5, 1, 0, 4, None, None),
        ],
    )


def test_redelivery_diff_compares_each_delivery_with_previous_version(ask):
    first = datetime(2020, 7, 1)
    second = datetime(2020, 7, 2)
    delivery_specs = [(second, 2), (first, 1), (first, 2), (first, 2)]
    deliveries = [
        trip(delivered_at=time, vendor_id=vendor) for time, vendor in delivery_specs
    ]
    df = ask("redelivery_diff", trip(), trip(), redelivered_trips=deliveries)
    assert_same_rows(
        df.drop("source_file"), [(first, 2, 3, 1, 2, 1), (second, 3, 1, 1, 0, 2)]
    )


def test_revenue_rollup_distinguishes_null_borough_from_subtotal(ask):
    dirty_trip = trip(
        route=(99, 1), fare_amount=-1.005, tip_amount=math.nan, total_amount=2e9
    )
    totals = (2, 1099, 200, 0, 1530)
    assert_same_rows(
        ask("revenue_rollup", trip(), dirty_trip),
        [
            ("borough", 2019, 3, "North", 1, 1200, 200, 0, 1530),
            ("borough", 2019, 3, None, 1, -101, 0, 0, 0),
            ("month", 2019, 3, None, *totals),
            ("year", 2019, None, None, *totals),
            ("all", None, None, None, *totals),
        ],
    )


def test_fare_outliers_must_exceed_iqr_threshold_in_group_of_at_least_ten(ask):
    fares = [10.0] * 3 + [11.0] * 4 + [12.0, 18.0, 18.01]
    small_group = [
        trip(fare_amount=fare, rate_code_id=2) for fare in [10.0] * 8 + [99.0]
    ]
    df = ask(
        "route_fare_outliers", *(trip(fare_amount=fare) for fare in fares), *small_group
    )
    assert collect_rows(df) == [(BASE_TIME, 10, 20, 1, 3.5, 1801, 10, 1000, 1200)]


def test_duration_quantiles_use_nearest_rank_method(ask):
    valid_trips = [trip(seconds=60 * minutes) for minutes in range(1, 21)]
    trips = *valid_trips, trip(seconds=0), trip(NEXT_YEAR, seconds=21_601)
    assert_same_rows(
        ask("route_travel_times", *trips), [(10, 20, 6, 20, 600, 1140, 1.9)]
    )
    expected = [(2019, 3, 20, 1, 630.0, 600, 1080), (2020, 3, 0, 1, None, None, None)]
    assert_same_rows(ask("trip_duration_stats", *trips), expected)


def test_price_index_uses_base_year_route_weights(ask):
    base = [
        trip(route=(1, dest), fare_amount=fare)
        for dest, fare in ((1, 10), (2, 30), (3, 99))
    ]
    current_fares = [(1, 20), *[(2, 30)] * 3]
    current = [
        trip(NEXT_YEAR, route=(1, dest), fare_amount=fare)
        for dest, fare in current_fares
    ]
    assert_same_rows(
        ask("same_route_price_index", *base, *current), [(3, 2, 2, 4, 1.375, 1.25, 1.1)]
    )


def test_timestamp_format_census_distinguishes_missing_from_unparseable(ask):
    timestamps = [
        ("03/01/2019 08:00:00", "2019-03-01T08:00:00"),
        ("", None),
        ("2019-02-30 08:00:00", None),
    ]
    format_counts_df = ask(
        "timestamp_format_census",
        *(trip(pickup_text=x, dropoff_text=y) for x, y in timestamps),
    )
    assert_same_rows(
        format_counts_df,
        [
            (1, "pickup", "us", 1, BASE_TIME, BASE_TIME),
            (1, "pickup", "unreadable", 2, None, None),
            (1, "dropoff", "iso", 1, BASE_TIME, BASE_TIME),
            (1, "dropoff", "missing", 2, None, None),
        ],
    )


def test_speed_is_total_miles_over_total_hours(ask):
    trips = trip(), trip(seconds=2_700), trip(NEXT_YEAR), trip(route=(None, 1))
    expected = [("North", 8, 2, 1, 7.0, 14.0, 2.0), (None, 8, 1, 0, 14.0, None, None)]
    assert_same_rows(ask("traffic_speed_by_hour", *trips), expected)


def test_unknown_zone_ids_include_null_id_but_not_zone_with_null_name(ask):
    trips = trip(route=(99, 20), source_file="a"), trip(
        route=(99, None), source_file="B"
    )
    expected = [("pickup", 99, 4, 2, "B"), ("dropoff", None, 2, 1, "B")]
    assert_same_rows(ask("unknown_zone_ids", *trips * 2), expected)


def test_zones_with_equal_losses_share_a_rank(ask):
    base = [trip(route=(zone, 1)) for zone in (10, 11, 12, 99)]
    current = [trip(NEXT_YEAR, route=(zone, 1)) for zone in (12, 1)]
    df = ask("zone_demand_change", *base, *current).select(
        "location_id", "ratio", "loss_rank"
    )
    unranked = [(zone, None, None) for zone in (1, 2, 20, 30)]
    assert_same_rows(df, [(10, 0.0, 1), (11, 0.0, 1), (12, 1.0, 3), *unranked])


def test_zone_net_flow_counts_arrivals_by_dropoff_hour(ask):
    trips = (
        trip(seconds=3_600),
        trip("2019-03-01 23:50:00", route=(20, 10)),
        trip(route=(1, None)),
    )
    assert_same_rows(
        ask("zone_net_flow", *trips).drop("year"),
        [
            (10, 0, 0, 1, 1, 1),
            (10, 8, 1, 0, -1, 0),
            (20, 9, 0, 1, 1, 1),
            (20, 23, 1, 0, -1, 0),
        ],
    )
