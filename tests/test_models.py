import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from farelane import DateSpan
from farelane.models import anomalies, cash, demand, duration, tariffs, zone_types
from farelane.sources.dataset import read_trips, read_zones
from tests.support import (
    assert_same_rows,
    make_clean_trips_df,
    collect_column,
    collect_rows,
    trip,
    make_zones_df,
)

HOLDOUT_FILTER = "day(pickup_ts) > 24"


def figures(model_dir):
    return pq.read_table(model_dir / "figures").to_pylist()[0]


def test_tariffs_match_numpy_least_squares(spark, dataset):
    groups = dataset.sql("""
        SELECT rate_code_id, list([1, trip_distance, seconds / 60, fare_amount]) FROM trips
        WHERE seconds > 0 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance <= 50
          AND rate_code_id IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 30
        """)
    expected = []
    for rate_code, rows in groups:
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, fares)[0]
        rmse = math.sqrt(np.mean((features @ coefficients - fares) ** 2))
        expected.append((rate_code, len(rows), *coefficients.tolist(), rmse))
    assert_same_rows(
        tariffs.run_fit_fare_tariff(spark, dataset.path), expected, tolerance=5.1e-5
    )


def test_tariff_is_null_without_unique_solution(spark):
    trips = []
    for i in range(1, 31):
        trips += [
            trip(rate_code_id=1, seconds=60 * i, trip_distance=0.7),
            trip(rate_code_id=2, seconds=60 * i, trip_distance=0.1 * i),
            trip(
                rate_code_id=3,
                seconds=60 * i,
                trip_distance=1.0 + i % 2,
                fare_amount=5.0 + i,
            ),
        ]
    assert_same_rows(
        tariffs.fit_fare_tariff(
            make_clean_trips_df(spark, [*trips, trip(rate_code_id=4)])
        ),
        [(1, 30, *[None] * 4), (2, 30, *[None] * 4), (3, 30, 5.0, 0.0, 1.0, 0.0)],
    )


def test_duration_model_halves_baseline_mae(spark, small, tmp_path):
    trips_df = read_trips(spark, small.path)
    rows = collect_rows(duration.predict_trip_duration(trips_df, str(tmp_path)))
    actual, predicted = np.array([row[4:] for row in rows]).T
    [(median,)] = small.sql(
        f"SELECT quantile_disc(seconds, 0.5) FROM trips WHERE NOT {HOLDOUT_FILTER}"
    )
    mae = np.abs(predicted - actual).mean()
    baseline_mae = np.abs(median - actual).mean()
    assert mae <= baseline_mae / 2
    assert list(figures(tmp_path).values()) == pytest.approx(
        [len(rows), mae, baseline_mae]
    )

    shifted_dropoff = expr(
        f"if({HOLDOUT_FILTER}, dropoff_ts + INTERVAL 1 SECOND, dropoff_ts)"
    )
    rescored_df = duration.predict_trip_duration(
        trips_df.withColumn("dropoff_ts", shifted_dropoff), str(tmp_path)
    )
    assert {(*row[:4], row[5]) for row in rows} <= set(
        collect_rows(rescored_df.drop("actual_seconds"))
    )


def test_duration_model_scores_all_edge_case_holdout_trips(spark, odd):
    scored_df = duration.run_predict_trip_duration(spark, odd.path)
    input_columns = ", ".join(scored_df.columns[:4])
    expected = odd.sql(
        f"SELECT {input_columns}, seconds FROM trips WHERE seconds > 0 AND {HOLDOUT_FILTER}"
    )
    assert_same_rows(scored_df.drop("predicted_seconds"), expected)
    assert all(
        0 < seconds < math.inf
        for seconds in collect_column(scored_df, "predicted_seconds")
    )


@pytest.mark.parametrize(("size", "least_area"), [("small", 0.6), ("medium", 0.67)])
def test_cash_model_meets_minimum_auc(spark, request, tmp_path, size, least_area):
    trips_df = read_trips(spark, request.getfixturevalue(size).path)
    rows = collect_rows(cash.predict_cash_payment(trips_df, str(tmp_path)))
    paid_cash, probs = np.array([row[5:] for row in rows]).T
    auc = (np.sign(probs[paid_cash == 1, None] - probs[paid_cash == 0]).mean() + 1) / 2
    assert auc >= least_area
    assert abs(probs.mean() - paid_cash.mean()) <= 0.06
    assert figures(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_cash_probabilities(spark, odd, tmp_path):
    scored_df = cash.run_predict_cash_payment(spark, odd.path)
    input_columns = ", ".join(scored_df.columns[:5])
    holdout_predicate = f"payment_type IN (1, 2) AND {HOLDOUT_FILTER}"
    expected_sql = (
        f"SELECT {input_columns}, payment_type = 2 FROM trips WHERE {holdout_predicate}"
    )
    assert_same_rows(scored_df.drop("cash_probability"), odd.sql(expected_sql))
    assert all(0 <= prob <= 1 for prob in collect_column(scored_df, "cash_probability"))

    flipped_label = expr(f"if({HOLDOUT_FILTER}, 3 - payment_type, payment_type)")
    trips_df = read_trips(spark, odd.path).withColumn("payment_type", flipped_label)
    rescored_df = cash.predict_cash_payment(trips_df, str(tmp_path))
    assert_same_rows(rescored_df.drop("paid_cash"), scored_df.drop("paid_cash"))


def test_duration_model_raises_on_empty_training_set(spark, tmp_path):
    holdout_df = make_clean_trips_df(spark, [trip("2019-03-25 08:00:00")])
    with pytest.raises(ValueError, match="no trips"):
        duration.predict_trip_duration(holdout_df, str(tmp_path))


@pytest.mark.parametrize("size", ["small", "medium", "odd"])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, request, size
):
    dataset = request.getfixturevalue(size)
    counts = {(borough, day): n for borough, day, n in dataset.sql("FROM borough_days")}
    train_boroughs = {
        borough for (borough, day), n in counts.items() if n and day < date(2020, 2, 1)
    }
    rows = collect_rows(demand.run_forecast_baseline_demand(spark, dataset.path))
    assert {row[:2]: row[2] for row in rows} == {
        key: n
        for key, n in counts.items()
        if key[0] in train_boroughs and key[1] >= date(2020, 2, 1)
    }

    forecast_error = baseline_error = 0
    for borough, day, actual, forecast, lost_trips in rows:
        assert 0 <= forecast < math.inf
        assert lost_trips == forecast - actual
        if day.month == 2:
            forecast_error += abs(lost_trips)
            baseline_error += abs(
                counts[borough, day - timedelta(weeks=math.ceil(day.day / 7))] - actual
            )
    assert forecast_error <= 1.1 * baseline_error


def test_future_trips_do_not_leak_into_forecast(spark, small, tmp_path):
    trips_df = read_trips(spark, small.path)
    zones_df = read_zones(spark, small.path)
    full_data_df = demand.forecast_baseline_demand(trips_df, zones_df, str(tmp_path))
    train_only_df = demand.forecast_demand(
        trips_df.filter("date(pickup_ts) < '2020-02-01'"), zones_df
    )
    columns = ["borough", "pickup_date", "forecast_trips"]
    assert_same_rows(full_data_df.select(columns), train_only_df.select(columns))
    assert (
        0
        < figures(tmp_path)["absolute_error"]
        < figures(tmp_path)["baseline_absolute_error"]
    )


def test_change_points_break_ties_by_earliest_date(spark):
    trips_df = make_clean_trips_df(
        spark, [trip(f"2019-03-0{day} 08:00:00") for day in (3, 4, 5)]
    )
    span = DateSpan(date(2019, 3, 1), date(2019, 3, 7))
    result_df = demand.demand_change_points(
        trips_df, make_zones_df(spark, {10: "North"}), span, min_days=1
    )
    assert collect_rows(result_df) == [("North", date(2019, 3, 3), 0.0, 0.6)]


@pytest.mark.parametrize("size", ["small", "medium", "odd"])
def test_zone_kmeans_converges_with_low_inertia(spark, request, size):
    dataset = request.getfixturevalue(size)
    counts = defaultdict(lambda: np.zeros(24))
    pickups_sql = "SELECT pickup_location_id AS id, hour(pickup_ts) FROM clean WHERE id IS NOT NULL"
    for zone, hour in dataset.sql(pickups_sql):
        counts[zone][hour] += 1
    zones = sorted(zone for zone in counts if counts[zone].sum() >= 20)
    profiles = np.array([counts[zone] / counts[zone].sum() for zone in zones])

    rows = sorted(
        collect_rows(zone_types.run_cluster_zone_profiles(spark, dataset.path))
    )
    assert [row[:2] for row in rows] == [(zone, counts[zone].sum()) for zone in zones]
    labels = [row[2] for row in rows]
    assigned_distances = np.array([row[3] for row in rows])
    assert len(set(labels)) == 4
    for label in set(labels):
        in_cluster = np.array(labels) == label
        distances = ((profiles - profiles[in_cluster].mean(axis=0)) ** 2).sum(axis=1)
        assert label == zones[labels.index(label)]
        assert assigned_distances[in_cluster] == pytest.approx(distances[in_cluster])
        assert (assigned_distances <= distances + 1e-4).all()
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_profile_gets_a_cluster_when_fewer_than_k(spark, tmp_path):
    hour_by_zone = {1: "08", 2: "22", 3: "08"}
    trips = [
        trip(f"2019-03-01 {hour}:00:00", route=(zone, 1))
        for zone, hour in hour_by_zone.items()
    ]
    result_df = zone_types.cluster_zone_profiles(
        make_clean_trips_df(spark, trips), str(tmp_path), min_trips=1
    )
    assert_same_rows(result_df, [(1, 1, 1, 0.0), (2, 1, 2, 0.0), (3, 1, 1, 0.0)])
    centroids = pq.read_table(tmp_path).to_pylist()
    assert {row["cluster_id"]: row["mean_profile"].index(1.0) for row in centroids} == {
        1: 8,
        2: 22,
    }


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = random.Random(3)

    def make_trip(
        miles,
        route,
        seconds_per_mile=240,
        fare_factor=1.0,
        tip_rate=0.2,
        total_offset=0.0,
    ):
        fare = (3 + 2.5 * miles) * fare_factor
        amounts = {"fare_amount": fare, "tip_amount": fare * tip_rate}
        total = sum(amounts.values()) + 1.3 + total_offset
        seconds = round(miles * seconds_per_mile * rng.uniform(0.8, 1.2))
        measures = {"trip_distance": miles, "total_amount": total, **amounts}
        return trip(seconds=seconds, route=route, **measures)

    normal_trips = [
        make_trip(zone * rng.uniform(0.9, 1.1), (1, zone)) for zone in (2, 20) * 200
    ]
    anomaly_by_reason = {
        "distance_for_route": make_trip(20.0, (1, 2)),
        "duration_for_distance": make_trip(2.1, (1, 2), seconds_per_mile=5_000),
        "fare_for_distance": make_trip(2.11, (1, 2), fare_factor=10),
        "tip_for_fare": make_trip(2.12, (1, 2), tip_rate=8),
        "total_for_charges": make_trip(2.13, (1, 2), total_offset=90),
    }
    trips_df = make_clean_trips_df(spark, [*normal_trips, *anomaly_by_reason.values()])
    scored_df = anomalies.score_trip_anomalies(trips_df, str(tmp_path))
    assert_same_rows(
        scored_df.filter("is_anomaly").select("main_reason", "trip_distance"),
        [
            (reason, record["trip_distance"])
            for reason, record in anomaly_by_reason.items()
        ],
    )


def test_negative_and_extreme_durations_are_anomalies(spark, tmp_path):
    trips = [trip(seconds=seconds) for seconds in (*range(800, 1_000), -60, 2_000_000)]
    trips = make_clean_trips_df(spark, [*trips, trip(dropoff_text=None)])
    flagged_df = anomalies.score_trip_anomalies(trips, str(tmp_path)).filter(
        "is_anomaly"
    )
    assert collect_column(flagged_df, "main_reason") == ["duration_for_distance"] * 2


def test_every_clean_trip_gets_a_finite_anomaly_score(spark, dataset):
    scores = collect_column(
        anomalies.run_score_trip_anomalies(spark, dataset.path), "anomaly_score"
    )
    assert [(len(scores),)] == dataset.sql("SELECT count(*) FROM clean")
    assert all(0 <= score < math.inf for score in scores)
