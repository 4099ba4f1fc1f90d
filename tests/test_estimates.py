import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from farelane.estimates import bootstrap, sampling, sketches
from farelane.reports.monthly import passenger_months
from farelane.sources.dataset import read_trips
from farelane.sources.small_tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    collect_rows,
    trip,
)


@pytest.fixture(params=["medium", "odd"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bounds(spark, dataset):
    exact_rows = dataset.sql("""
        SELECT pickup_location_id, metric, list(value ORDER BY value)
        FROM (SELECT pickup_location_id, unnest(['distance', 'total', 'seconds']) AS metric,
                     unnest([trip_distance, total_amount, seconds]) AS value FROM trips)
        WHERE isfinite(value) GROUP BY ALL
        """)
    values_by_group = {(zone, metric): values for zone, metric, values in exact_rows}
    approx_rows = collect_rows(sketches.run_approx_trip_quantiles(spark, dataset.path))
    for zone, metric, n, *quantiles in approx_rows:
        values = values_by_group.pop((zone, metric))
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - 1 - n / 1_000
                <= math.ceil(probability * n)
                <= max_rank + 1 + n / 1_000
            )
    assert not values_by_group


def test_distinct_route_counts_are_within_five_percent(spark, dataset):
    exact_rows = dataset.sql("""
        SELECT grain, date_trunc(grain, pickup_ts)::DATE, count(*),
               count(DISTINCT (pickup_location_id, dropoff_location_id)),
               count(DISTINCT (pickup_location_id, dropoff_location_id,
                               pickup_date, hour(pickup_ts)))
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM loaded WHERE routed)
        GROUP BY ALL
        """)
    approx_rows = collect_rows(sketches.run_approx_distinct_routes(spark, dataset.path))
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def assert_frequent_routes_within_bounds(approx_rows, exact_counts):
    yearly_totals = Counter()
    for route, n in exact_counts.items():
        yearly_totals[route[0]] += n
    assert {row[:3] for row in approx_rows} >= {
        r for r, n in exact_counts.items() if n >= 0.002 * yearly_totals[r[0]]
    }
    for *route, estimate, total in approx_rows:
        assert total == yearly_totals[route[0]]
        assert exact_counts[tuple(route)] >= 0.0015 * total
        assert abs(estimate - exact_counts[tuple(route)]) <= 0.0005 * total


def test_frequent_routes_are_within_error_bounds(spark, dataset):
    routes = dataset.sql(
        "SELECT year, pickup_location_id, dropoff_location_id FROM spring WHERE routed"
    )
    approx_rows = collect_rows(sketches.run_approx_frequent_routes(spark, dataset.path))
    assert_frequent_routes_within_bounds(approx_rows, Counter(routes))


def test_frequent_routes_are_within_error_bounds_when_sketch_overflows(spark):
    zone_expr = "if(id < 200000, floor(sqrt(id)), id)"
    trips_df = spark.range(400_000).selectExpr(
        "2019 AS year",
        f"{zone_expr} AS pickup_location_id",
        "1L AS dropoff_location_id",
    )
    approx_rows = collect_rows(
        sketches.approx_frequent_routes(trips_df.selectExpr("*", "3 month"))
    )
    assert_frequent_routes_within_bounds(approx_rows, Counter(collect_rows(trips_df)))


def test_stratified_sample_draws_one_percent_of_each_month_uniformly(spark, dataset):
    population = dataset.sql("""
        SELECT pickup_ts, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
               total_amount FROM loaded
        """)
    sample = collect_rows(sampling.run_stratified_trip_sample(spark, dataset.path))
    sampled_trips = [row[4:] for row in sample]

    def count_records(rows):
        return Counter((*row[:5], repr(row[5] + 0.0)) for row in rows)

    assert count_records(sampled_trips) <= count_records(population)
    monthly_counts = Counter((row[0].year, row[0].month) for row in population)
    assert Counter(row[:4] for row in sample) == {
        (*month, n, n / math.ceil(n / 100)): math.ceil(n / 100)
        for month, n in monthly_counts.items()
    }
    for predicate in (lambda row: row[4] <= 2, lambda row: row[0].day <= 15):
        sampling_error = statistics.fmean(
            map(predicate, sampled_trips)
        ) - statistics.fmean(map(predicate, population))
        assert abs(sampling_error) <= 2.5 / math.sqrt(len(sampled_trips))


def test_sample_depends_only_on_seed_and_draws_duplicates_independently(
    spark, many_tasks
):
    population_df = spark.range(30_000).selectExpr(
        "1 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )

    def draw_sample(df, seed):
        return sorted(
            collect_column(sampling.sample_strata(df, ["stratum"], 100, seed), "value")
        )

    sample = draw_sample(population_df, seed=1)
    assert (
        sample
        == draw_sample(population_df.repartition(5), seed=1)
        != draw_sample(population_df, seed=2)
    )
    assert len(sample) == 300
    assert 70 <= sample.count(-1) <= 130


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    value_counts = {"a": 1, "b": 4, "c": 5, None: 12}
    df = create_small_dataframe(
        spark, [(value,) for value in Counter(value_counts).elements()], "value string"
    )
    expected = [
        (value, index + 1) for value, n in value_counts.items() for index in range(n)
    ]
    assert_same_rows(sampling.number_duplicates(df, chunk=4), expected)


def test_bar_interval_bounds_lie_in_tails_of_exact_bootstrap_distribution(
    spark, dataset
):
    exact_rows = dataset.sql("""
        SELECT metric, year, passenger_count, list(value)
        FROM (SELECT *, unnest(['trips', 'tip', 'total']) AS metric,
                     unnest([trip_count, avg_tip, avg_total]) AS value FROM passenger_months)
        WHERE NOT isnan(value) GROUP BY ALL
        """)
    values_by_bar = {row[:3]: row[3] for row in exact_rows}
    intervals = collect_rows(bootstrap.run_passenger_bar_intervals(spark, dataset.path))
    for *bar_key, k, estimate, low, high in intervals:
        values = values_by_bar.pop(tuple(bar_key))
        assert_same_rows([(k, estimate)], [(len(values), sum(values) / len(values))])
        if k == 1:
            assert low is high is None
        elif math.isfinite(estimate):
            means = sorted(map(statistics.fmean, product(values, repeat=k)))
            for bound, probabilities in ((low, (0.005, 0.06)), (high, (0.94, 0.995))):
                min_bound, max_bound = (
                    means[math.ceil(p * len(means)) - 1] for p in probabilities
                )
                assert min_bound - 1e-6 <= bound <= max_bound + 1e-6
    assert not values_by_bar


def test_tip_intervals_match_normal_approximation(spark, dataset):
    exact_rows = dataset.sql("""
        SELECT month, list(n ORDER BY year), list(mean ORDER BY year), sqrt(sum(variance / n))
        FROM (SELECT year, month, count(*) AS n, avg(tip_amount) AS mean,
                     var_pop(tip_amount) AS variance
              FROM spring WHERE isfinite(tip_amount) GROUP BY ALL)
        GROUP BY month HAVING count(*) = 2
        """)
    intervals = collect_rows(bootstrap.run_bootstrap_tip_change(spark, dataset.path))
    for row, (month, counts, means, std_error) in zip(
        sorted(intervals), sorted(exact_rows), strict=True
    ):
        assert row[:5] == pytest.approx((month, *counts, *means))
        assert row[5] <= row[6]
        if min(counts) >= 100:
            expected_bounds = [
                means[1] - means[0] + z * std_error for z in (-1.96, 1.96)
            ]
            assert row[5:] == pytest.approx(expected_bounds, abs=0.6 * std_error)


def test_single_trip_per_year_gives_zero_width_interval(spark):
    trips_2020 = [
        trip("2020-03-01 08:00:00", tip_amount=5.0),
        trip("2020-04-01 08:00:00"),
    ]
    trips_df = make_clean_trips_df(spark, [trip(), *trips_2020])
    assert collect_rows(bootstrap.bootstrap_tip_change(trips_df)) == [
        (3, 1, 1, 2.0, 5.0, 3.0, 3.0)
    ]


def test_intervals_do_not_depend_on_partitioning(spark, small):
    trips_df = read_trips(spark, small.path)
    for compute_intervals in (
        bootstrap.bootstrap_tip_change,
        lambda df: bootstrap.passenger_bar_intervals(passenger_months(df)),
    ):
        assert_same_rows(
            compute_intervals(trips_df), compute_intervals(trips_df.repartition(5))
        )
