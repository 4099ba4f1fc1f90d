"""Catchment areas: connected components of the graph linking zones to their main destinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from farelane.network.edges import yearly_edges
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import IterationCheckpointer


def zone_catchments(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Link each zone to its most frequent destination and find the connected components."""
    endpoints = "stack(2, source, target, target, NULL) AS (location_id, destination)"
    main_destination = "min_by(destination, struct(-trips, destination)) FILTER (WHERE destination IS NOT NULL)"
    zones = (
        yearly_edges(trips, period)
        .selectExpr("year", "trips", endpoints)
        .groupBy("year", "location_id")
        .agg(expr(main_destination).alias("main_destination_id"))
    )
    labelled = _label_catchments(zones)
    catchments = labelled.groupBy("year", "label").agg(
        F.min("location_id").alias("catchment_id"), count("*").alias("catchment_zones")
    )
    assigned = labelled.join(catchments, ["year", "label"])
    return assigned.select(*zones.columns, "catchment_id", "catchment_zones")


def _label_catchments(zones: DataFrame) -> DataFrame:
    """Add a ``label`` identifying each zone's connected component, using pointer doubling.

    Following main destinations, all zones in a component reach the same cycle. Each iteration
    doubles the distance of the ``ahead`` pointer, tracks the minimum id on the path in ``lowest``,
    and labels the zone with the minimum id in the second half of the path. Labels converge after
    log(longest path) iterations.
    """
    successor = "coalesce(main_destination_id, location_id)"
    checkpointer = IterationCheckpointer()
    state = checkpointer.advance(
        zones.selectExpr(
            "*", f"{successor} AS next", f"{successor} AS ahead", "location_id lowest"
        )
    )
    while True:
        pointer_targets = state.selectExpr(
            "year", "location_id ahead", "ahead further", "lowest label"
        )
        state = checkpointer.advance(
            state.drop("label")
            .join(pointer_targets, ["year", "ahead"])
            .withColumns({"ahead": col("further"), "lowest": least("lowest", "label")})
            .drop("further")
        )
        successor_labels = state.selectExpr(
            "year", "location_id AS next", "label AS next_label"
        )
        if (
            state.join(successor_labels, ["year", "next"])
            .filter("label <> next_label")
            .isEmpty()
        ):
            return state


def run_zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each year's zones into catchment areas by their main destinations."""
    return zone_catchments(read_trips(spark, data_dir))
