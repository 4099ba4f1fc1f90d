"""Clustering of zones into types, such as office, residential or nightlife, by hourly pickups."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farelane.sources.dataset import read_trips
from farelane.sources.parquet import store
from farelane.sources.workspace import checkpoint, new_work_folder

_HOURS = range(24)
_ZONES_PER_TASK = 100_000
_MAX_STARTS = 50


def cluster_zone_profiles(
    trips: DataFrame,
    profiles_path: str,
    num_clusters: int = 4,
    min_trips: int = 20,
    num_runs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster zones by their 24 hourly pickup shares and write the centroids to ``profiles_path``.

    A cluster's id is its minimum zone id. ``squared_distance`` to the centroid measures how
    atypical a zone is.
    """
    assigned = _assign_clusters(
        checkpoint(hourly_profiles(trips, min_trips)), num_clusters, num_runs, seed
    )
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    centroids = assigned.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"),
        count("*").alias("zones"),
        mean_profile.alias("mean_profile"),
    )
    squared_diffs = (
        "zip_with(profile, mean_profile, (share, mean) -> pow(share - mean, 2))"
    )
    return assigned.join(store(centroids, profiles_path), "cluster").selectExpr(
        "location_id",
        "trip_count",
        "cluster_id",
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square) AS squared_distance",
    )


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute each zone's ``trip_count`` and ``profile``, the share of its pickups in each hour."""
    by_zone_hour = trips.filter("pickup_location_id IS NOT NULL").groupBy(
        col("pickup_location_id").alias("location_id"),
        F.hour("pickup_ts").alias("hour"),
    )
    zones = (
        by_zone_hour.count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            expr("map_from_entries(collect_list(struct(hour, count)))").alias(
                "by_hour"
            ),
        )
    )
    shares = "transform(sequence(0, 23), h -> coalesce(try_element_at(by_hour, h), 0) / trip_count)"
    eligible_zones = zones.filter(col("trip_count") >= min_trips)
    return eligible_zones.selectExpr(
        "location_id", "trip_count", f"{shares} AS profile"
    )


def _assign_clusters(
    zones: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> DataFrame:
    """Add the ``cluster`` from the lowest-cost k-means run that has no empty clusters."""
    distinct_profiles = zones.groupBy("profile").agg(
        F.min("location_id").alias("cluster")
    )
    num_profiles = distinct_profiles.count()
    if num_profiles <= num_clusters:
        return zones.join(distinct_profiles, "profile")

    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    points = checkpoint(
        zones.repartition(math.ceil(num_profiles / _ZONES_PER_TASK), "location_id")
        .sortWithinPartitions("location_id")
        .withColumn("features", array_to_vector(col("profile")))
    )
    kmeans = KMeans(k=num_clusters, maxIter=500, tol=1e-9, predictionCol="cluster")
    valid_runs = []
    for attempt in range(_MAX_STARTS):
        run = kmeans.setSeed(seed + attempt).fit(points).summary
        if sum(size > 0 for size in run.clusterSizes) == num_clusters:
            valid_runs.append(run)
        if len(valid_runs) == num_runs:
            break
    if not valid_runs:
        raise RuntimeError(
            f"found no split into {num_clusters} clusters that all have zones"
        )
    return min(valid_runs, key=lambda run: run.trainingCost).predictions


def run_cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zones into four types by hourly pickup profile."""
    return cluster_zone_profiles(
        read_trips(spark, data_dir), new_work_folder(spark, "zone-types")
    )
