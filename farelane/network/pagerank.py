"""PageRank centrality of zones in the trip network."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelane.network.edges import yearly_edges
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import (
    IterationCheckpointer,
    materialize,
    scratch_tables,
)

_STEPS_PER_CHECK = 10


def zone_pagerank(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Compute trip-weighted PageRank per zone and year. Each year's scores sum to 1.

    Iterates until the total absolute score change in an iteration is below ``tolerance``. The
    teleport term needs an aggregation over the whole year, so it is only recomputed every few
    iterations. This has the same fixed point and needs at most one shuffle per iteration.
    """
    with scratch_tables(trips.sparkSession) as materialize_temp, closing(
        IterationCheckpointer()
    ) as checkpointer:
        edges = materialize_temp(yearly_edges(trips, period))
        zones = materialize_temp(_zone_totals(edges))
        transitions = materialize_temp(_transition_probabilities(edges, zones, damping))

        # Initialize from inbound trips, whose shares approximate the final scores.
        scores = zones.selectExpr("year", "source", "trips_in AS score")
        for _ in range(0, max_iterations, _STEPS_PER_CHECK):
            scores = _normalise_scores(scores, zones, damping)
            for _ in range(_STEPS_PER_CHECK):
                scores = _run_iteration(transitions, scores)
            scores = checkpointer.advance(scores)
            if (scores.agg(F.sum("moved")).first()[0] or 0) < tolerance:
                columns = (
                    "year",
                    "source AS location_id",
                    "trips_out",
                    "trips_in",
                    "score",
                )
                return materialize(
                    _normalise_scores(scores, zones, damping).selectExpr(*columns)
                )
    raise RuntimeError(f"PageRank did not settle within {max_iterations} steps")


def _zone_totals(edges: DataFrame) -> DataFrame:
    endpoints = (
        "stack(2, source, trips, 0L, target, 0L, trips) AS (source, leaving, arriving)"
    )
    by_zone = edges.selectExpr("year", endpoints).groupBy("year", "source")
    return by_zone.agg(
        F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in")
    )


def _transition_probabilities(
    edges: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (``chance``).

    Zero-weight self-loops keep every zone in the output of each iteration.
    """
    transitions = edges.join(zones, ["year", "source"]).selectExpr(
        "year", "source", "target", f"{damping}D * trips / trips_out AS chance"
    )
    return transitions.unionByName(
        zones.selectExpr("year", "source", "source AS target", "0D AS chance")
    )


def _run_iteration(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return new scores and their absolute change (``moved``), partitioned for the next iteration."""
    new_score = "sum(score * chance) + max(jump)"
    return (
        scores.join(transitions, ["year", "source"])
        .groupBy("year", "target")
        .agg(
            expr(f"{new_score} AS score"),
            expr("max(jump) AS jump"),
            expr(f"abs({new_score} - sum(if(source = target, score, 0))) AS moved"),
        )
        .withColumnRenamed("target", "source")
    )


def _normalise_scores(scores: DataFrame, zones: DataFrame, damping: float) -> DataFrame:
    """Normalise each year's scores to sum to 1 and add the teleport term (``jump``).

    The teleport term uniformly redistributes the score mass that is not propagated along edges.
    """
    scored = zones.join(scores.select("year", "source", "score"), ["year", "source"])
    propagated_mass = f"{damping}D * sum(if(trips_out > 0, score, 0)) / sum(score)"
    yearly_totals = scored.groupBy("year").agg(
        F.sum("score").alias("total"),
        expr(f"(1 - {propagated_mass}) / count(*)").alias("jump"),
    )
    return scored.join(yearly_totals, "year").withColumn("score", expr("score / total"))


def run_zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones by their centrality in each year's trip network."""
    return zone_pagerank(read_trips(spark, data_dir))
