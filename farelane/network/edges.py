"""Edge lists for the zone graphs. Iterative jobs scan the trips once, then use only the edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farelane.operators.trips import filter_inter_zone, filter_period
from farelane.settings import Period

EDGE_COLUMN_MAPPING = {"pickup_location_id": "source", "dropoff_location_id": "target"}


def yearly_edges(trips: DataFrame, period: Period) -> DataFrame:
    """Count inter-zone ``trips`` by ``year``, ``source`` zone and ``target`` zone."""
    inter_zone = filter_inter_zone(filter_period(trips, period)).withColumnsRenamed(
        EDGE_COLUMN_MAPPING
    )
    return inter_zone.groupBy("year", "source", "target").agg(count("*").alias("trips"))
