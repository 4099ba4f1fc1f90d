"""All-pairs shortest travel times between zones, including pairs with no direct trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelane.network.edges import EDGE_COLUMN_MAPPING
from farelane.operators.ranks import exact_quantiles, value_counts
from farelane.operators.trips import filter_inter_zone, timed_trips
from farelane.schema import ROUTE_KEYS
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import IterationCheckpointer

# Path cost is encoded as seconds * _SECOND + edge count, so a single min finds the fastest path
# and breaks ties by fewest edges.
_SECOND = 2**20


def fastest_zone_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find the fastest path from each zone to every other reachable zone.

    Each edge is a route with at least ``min_trips`` timed trips, weighted by their median duration.
    """
    duration_counts = value_counts(
        timed_trips(filter_inter_zone(trips)), ROUTE_KEYS, "seconds"
    )
    routes = exact_quantiles(
        duration_counts,
        ROUTE_KEYS,
        "seconds",
        {"median": 0.5},
        F.sum("n").alias("trips"),
        few_values=True,
    )
    edges = routes.filter(col("trips") >= min_trips).withColumnsRenamed(
        EDGE_COLUMN_MAPPING
    )
    paths = shortest_paths(
        edges.selectExpr("source", "target", f"median * {_SECOND} + 1 AS cost")
    )
    return paths.selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        f"cost DIV {_SECOND} AS best_seconds",
        f"int(cost % {_SECOND}) AS legs",
        f"direct DIV {_SECOND} AS direct_seconds",
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum path ``cost`` and the ``direct`` edge cost for all connected pairs.

    Runs Bellman-Ford from all sources at once; costs must be positive. Each iteration extends only
    the paths improved in the previous one, and the search ends when no path improves.
    """
    edge_checkpointer = IterationCheckpointer()
    path_checkpointer = IterationCheckpointer()
    paths = edge_checkpointer.advance(
        edges.selectExpr("*", "cost AS direct", "true AS improved")
    )
    outgoing_edges = paths.selectExpr(
        "source AS target", "target AS next", "cost AS next_cost"
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        # The join fans out, so use more partitions than the input size suggests.
        extended_paths = (
            paths.filter("improved")
            .repartition(num_partitions, "source")
            .join(outgoing_edges, "target")
            .filter("source <> next")
            .selectExpr("source", "next AS target", "cost + next_cost AS cost")
        )
        paths = path_checkpointer.advance(
            paths.selectExpr("source", "target", "cost", "direct", "cost AS known")
            .unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                F.min("direct").alias("direct"),
                expr("NOT (min(cost) <=> min(known))").alias("improved"),
            )
        )
        if paths.filter("improved").isEmpty():
            edge_checkpointer.close()
            return paths.drop("improved")


def run_fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between all zones as shortest paths over observed routes."""
    return fastest_zone_paths(read_trips(spark, data_dir))
