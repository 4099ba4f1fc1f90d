"""Route-level trip reports. A route is an ordered pair of pickup and dropoff zone IDs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, row_number, when

from farelane.operators.ranks import with_row_number, share_of_group
from farelane.operators.trips import filter_period, filter_has_route
from farelane.operators.years import rename_year_columns, agg_per_year, sum_or_zero
from farelane.operators.zones import with_borough
from farelane.schema import ROUTE_KEYS
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.workspace import checkpoint


def busiest_routes(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD, top: int = 20
) -> DataFrame:
    """Return each month's top routes with zone names, mean distance and share of routed trips."""
    month_keys = ["year", "month"]
    route_stats = checkpoint(
        filter_has_route(filter_period(trips, period))
        .groupBy(*month_keys, *ROUTE_KEYS)
        .agg(count("*").alias("trip_count"), avg("trip_distance").alias("avg_distance"))
    )
    # Use this window only for ranking so Spark can apply the top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy(month_keys).orderBy(_route_rank_order())
    )
    top_routes = route_stats.withColumn("route_rank", rank).filter(
        col("route_rank") <= top
    )
    for endpoint in ("pickup", "dropoff"):
        zone_names = zones.selectExpr(
            f"location_id AS {endpoint}_location_id", f"zone_name AS {endpoint}_zone"
        )
        top_routes = top_routes.join(zone_names, f"{endpoint}_location_id", "left")

    monthly_totals = route_stats.groupBy(month_keys).agg(
        F.sum("trip_count").alias("month_trips")
    )
    return top_routes.join(monthly_totals, month_keys).selectExpr(
        *month_keys,
        "route_rank",
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "avg_distance",
        "trip_count / month_trips AS share",
    )


def route_rank_shift(
    trips: DataFrame, period: Period = DEFAULT_PERIOD, top: int = 100
) -> DataFrame:
    """Return routes that stayed in, entered or left the top N, with their overall rank per year."""
    grouped = filter_has_route(filter_period(trips, period)).groupBy(
        "year", *ROUTE_KEYS
    )
    ranked = with_row_number(
        grouped.agg(count("*").alias("trip_count")), ["year"], _route_rank_order()
    )
    was_top = col("rank_before") <= top
    is_top = col("rank_after") <= top
    movement = (
        when(was_top & is_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    pivoted = ranked.groupBy(*ROUTE_KEYS).agg(
        *agg_per_year(period, "trips", sum_or_zero, "trip_count"),
        *agg_per_year(period, "rank", F.min, "rank"),
    )
    return rename_year_columns(
        pivoted.filter(was_top | is_top).withColumn("movement", movement), period
    )


def borough_flow_matrix(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate trips and passengers by year and borough pair. Unknown boroughs are null."""
    flows = (
        filter_period(trips, period)
        .groupBy("year", *ROUTE_KEYS)
        .agg(count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
    )
    for endpoint in ("pickup", "dropoff"):
        flows = with_borough(
            flows, zones, f"{endpoint}_location_id", f"{endpoint}_borough"
        )
    return (
        flows.groupBy("year", "pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("passengers").alias("passenger_sum"),
        )
        .withColumn(
            "origin_share", share_of_group("trip_count", "year", "pickup_borough")
        )
    )


def _route_rank_order() -> list[Column]:
    return [desc("trip_count"), *map(asc, ROUTE_KEYS)]


def run_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 busiest routes of each month."""
    return busiest_routes(read_trips(spark, data_dir), read_zones(spark, data_dir))


def run_route_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that entered, left or stayed in the top 100."""
    return route_rank_shift(read_trips(spark, data_dir))


def run_borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and passengers between boroughs in each year."""
    return borough_flow_matrix(read_trips(spark, data_dir), read_zones(spark, data_dir))
