"""Community detection on the zone graph by greedy modularity optimization."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct

from farelane.network.edges import EDGE_COLUMN_MAPPING
from farelane.operators.joins import join_null_safe
from farelane.operators.trips import filter_inter_zone
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.workspace import Materializer, materialize, scratch_tables

# Modularity differences below this are treated as floating-point error.
_GAIN_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _CommunityPartition:
    """A partition of the zones into communities.

    ``members`` holds each ``source`` zone's weighted degree (``trip_ends``) and ``community``.
    ``ties`` holds the edge weight (``trips``) from each zone to its own and each neighbouring
    community (``other``). A community's ``volume`` is the sum of its zones' weighted degrees.
    """

    members: DataFrame
    ties: DataFrame
    modularity: float


def zone_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 0.0005
) -> DataFrame:
    """Partition the listed zones into communities and report the resulting modularity.

    Starts from singleton communities, then merges communities and moves zones until no change gains
    more than ``min_gain``. If partitioning by borough scores higher than the result, optimization
    restarts from the boroughs. The algorithm is deterministic.
    """
    with scratch_tables(trips.sparkSession) as materialize_temp:
        edges = materialize_temp(_undirected_edges(trips, zones))
        nodes = materialize_temp(
            edges.groupBy("source").agg(F.sum("trips").alias("trip_ends"))
        )
        total_degree = nodes.agg(F.sum("trip_ends")).first()[0] or 1
        optimizer = _ModularityOptimizer(
            edges, total_degree, min_gain, materialize_temp
        )

        best = optimizer.improve(
            optimizer.evaluate(nodes.withColumn("community", col("source")))
        )
        boroughs = nodes.join(
            zones.selectExpr("location_id AS source", "borough"), "source"
        )
        borough_partition = optimizer.evaluate(
            _label_by_min_zone_id(boroughs, "borough", "community")
        )
        if borough_partition.modularity > best.modularity:
            best = optimizer.improve(borough_partition)

        labelled = _label_by_min_zone_id(best.members, "community", "community_id")
        members = labelled.selectExpr(
            "source AS location_id", "trip_ends", "community_id"
        )
        return materialize(members.withColumn("modularity", lit(best.modularity)))


def _undirected_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build symmetric trip-weighted edges between listed zones, plus zero-weight self-loops."""
    routes = (
        filter_inter_zone(trips)
        .withColumnsRenamed(EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
        .count()
    )
    for endpoint in ("source", "target"):
        routes = routes.join(
            zones.selectExpr(f"location_id AS {endpoint}"), endpoint, "semi"
        )
    symmetric_edges_expr = """
        stack(4, source, target, count, target, source, count,
                 source, source, 0L, target, target, 0L) AS (source, target, trips)
    """
    by_edge = routes.selectExpr(symmetric_edges_expr).groupBy("source", "target")
    return by_edge.agg(F.sum("trips").alias("trips"))


def _label_by_min_zone_id(
    members: DataFrame, group_column: str, label_column: str
) -> DataFrame:
    labels = members.groupBy(group_column).agg(F.min("source").alias(label_column))
    return join_null_safe(members, labels, [group_column]).drop(group_column)


@dataclass(frozen=True)
class _ModularityOptimizer:
    """Greedy optimizer that reassigns zones in batches, accepting those that increase modularity."""

    edges: DataFrame
    all_ends: int
    min_gain: float
    keep: Materializer

    def evaluate(self, members: DataFrame) -> _CommunityPartition:
        volumes = members.groupBy("community").agg(F.sum("trip_ends").alias("volume"))
        with_volume = self.keep(members.join(volumes, "community"))
        neighbours = with_volume.selectExpr(
            "source target", "community other", "volume other_volume"
        )
        ties = self.keep(
            self.edges.join(neighbours, "target")
            .groupBy("source", "other", "other_volume")
            .agg(F.sum("trips").alias("trips"))
            .join(with_volume, "source")
        )
        modularity_term = self._surplus("trips", "trip_ends", "volume")
        modularity = (
            ties.filter("community = other")
            .selectExpr(f"sum({modularity_term})")
            .first()[0]
        )
        return _CommunityPartition(
            with_volume.drop("volume"), ties, round(modularity or 0, 14) + 0.0
        )

    def improve(self, current: _CommunityPartition) -> _CommunityPartition:
        while True:
            candidates = map(self.evaluate, self._steps(current))
            improved = next(
                (
                    c
                    for c in candidates
                    if c.modularity > current.modularity + _GAIN_TOLERANCE
                ),
                None,
            )
            if improved is None:
                return current
            current = improved

    def _steps(self, current: _CommunityPartition) -> Iterator[DataFrame]:
        """Yield candidate memberships, trying community merges before zone moves.

        Simultaneous changes can cancel each other's gains, so each full batch is followed by an
        independent subset of it.
        """
        # Merging can always raise a negative modularity to 0, but may need small gains to do so.
        min_gain = self.min_gain if current.modularity >= 0 else _GAIN_TOLERANCE
        for key, propose in (("community", self._merges), ("source", self._moves)):
            changes = self.keep(propose(current.ties))
            if not changes.filter(col("gain") > min_gain).isEmpty():
                for batch in (changes, _select_independent_changes(changes, key)):
                    yield current.members.join(
                        batch.select(key, "other"), key, "left"
                    ).select(
                        "source",
                        "trip_ends",
                        coalesce("other", "community").alias("community"),
                    )

    def _merges(self, ties: DataFrame) -> DataFrame:
        """Propose each community's best merge into a larger one, unless that target also merges."""
        gain = expr(f"2 * {self._surplus('sum(trips)', 'volume', 'other_volume')}")
        candidates = (
            ties.filter(
                "other_volume > volume OR other_volume = volume AND other < community"
            )
            .groupBy("community", "other", "volume", "other_volume")
            .agg(gain.alias("gain"))
        )
        best_merges = _best_change(candidates, "community")
        return best_merges.join(
            best_merges.selectExpr("community AS other"), "other", "anti"
        )

    def _moves(self, ties: DataFrame) -> DataFrame:
        """Propose each zone's highest-gain move to another community."""
        current_term = self._surplus("trips", "trip_ends", "(volume - trip_ends)")
        target_term = self._surplus("trips", "trip_ends", "other_volume")
        current_scores = ties.filter("community = other").selectExpr(
            "source", f"{current_term} AS staying"
        )
        candidates = ties.filter("community <> other").join(current_scores, "source")
        gains = candidates.selectExpr("*", f"2 * ({target_term} - staying) AS gain")
        return _best_change(gains, "source", "community")

    def _surplus(self, weight: str, degree: str, other_degree: str) -> str:
        """Return SQL for a modularity term: (observed - expected edge weight) / total degree."""
        return f"(({weight} - {degree} / {self.all_ends} * {other_degree}) / {self.all_ends})"


def _best_change(candidates: DataFrame, *keys: str) -> DataFrame:
    best_target = expr("max_by(other, struct(gain, -other))")
    positive_gains = candidates.filter(col("gain") > _GAIN_TOLERANCE).groupBy(*keys)
    return positive_gains.agg(best_target.alias("other"), F.max("gain").alias("gain"))


def _select_independent_changes(changes: DataFrame, key: str) -> DataFrame:
    """Select changes that rank first for both affected communities, so their gains are additive."""
    change = struct("gain", key, "other")
    exploded = changes.select(
        explode(array("community", "other")).alias("touched"), "*"
    )
    best_per_community = exploded.groupBy("touched").agg(F.max(change).alias("change"))
    return (
        best_per_community.groupBy("change")
        .count()
        .filter("count = 2")
        .select("change.*")
    )


def run_zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that are densely connected by trips."""
    return zone_communities(read_trips(spark, data_dir), read_zones(spark, data_dir))
