"""Zone name and borough lookups for pickup and dropoff locations."""

from pyspark.sql import DataFrame

from farelane.operators.joins import join_lookup


def with_borough(
    zone_totals: DataFrame,
    zones: DataFrame,
    location_col: str = "pickup_location_id",
    output_col: str = "borough",
) -> DataFrame:
    """Add the borough to per-zone totals, or null if the location ID is null or unmatched.

    Aggregate by zone first, so that the join is not skewed regardless of which strategy Spark
    picks for the lookup's size.
    """
    boroughs = zones.selectExpr(
        f"location_id AS {location_col}", f"borough AS {output_col}"
    )
    return zone_totals.join(boroughs, location_col, "left")


def with_zone_names(trips: DataFrame, zones: DataFrame, *prefixes: str) -> DataFrame:
    """Add the borough, zone name and service zone for each prefix (``pickup`` or ``dropoff``)."""
    for prefix in prefixes:
        zone_lookup = zones.selectExpr(
            f"location_id AS {prefix}_location_id",
            f"borough AS {prefix}_borough",
            f"zone_name AS {prefix}_zone",
            f"service_zone AS {prefix}_service_zone",
        )
        trips = join_lookup(trips, zone_lookup, [f"{prefix}_location_id"])
    return trips
