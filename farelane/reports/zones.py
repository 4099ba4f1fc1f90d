"""Zone-level demand reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    isnotnull,
    lead,
    lit,
    rank,
    try_divide,
    when,
)

from farelane.operators.ranks import share_of_group
from farelane.operators.trips import (
    filter_dates,
    filter_period,
    filter_has_route,
    timed_trips,
)
from farelane.operators.years import rename_year_columns, trips_per_year
from farelane.settings import LOADED_SPAN, DEFAULT_PERIOD, DateSpan, Period
from farelane.sources.dataset import read_trips, read_zones

# Full Monday-to-Sunday weeks: a 52-week baseline, then the first 25 of 2020, when demand collapsed.
BASELINE_WEEKS = DateSpan(date(2019, 1, 7), date(2020, 1, 5))
ANALYSIS_WEEKS = DateSpan(date(2020, 1, 6), date(2020, 6, 28))


def zone_demand_change(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return both years' pickups for every lookup zone, ranked by relative decline per borough."""
    pickups = filter_period(trips, period).groupBy(
        col("pickup_location_id").alias("location_id")
    )
    rank_window = Window.partitionBy("borough").orderBy(asc_nulls_last("ratio"))
    demand_change = (
        zones.select("location_id", "borough", "zone_name")
        .join(pickups.agg(*trips_per_year(period)), "location_id", "left")
        .fillna(0, ["trips_before", "trips_after"])
        .withColumn("ratio", try_divide("trips_after", "trips_before"))
        .withColumn("loss_rank", when(isnotnull("ratio"), rank().over(rank_window)))
    )
    return rename_year_columns(demand_change, period)


def zone_net_flow(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count arrivals, departures and net arrivals by year, zone and hour of day.

    ``running_net`` is the zone's cumulative net arrivals since midnight.
    """
    endpoints_expr = """
        stack(2, pickup_location_id, hour(pickup_ts), false,
                 dropoff_location_id, hour(pickup_ts + seconds * INTERVAL 1 SECOND), true)
        AS (location_id, hour, arrives)
    """
    cumulative_window = Window.partitionBy("year", "location_id").orderBy("hour")
    return (
        timed_trips(filter_has_route(filter_period(trips, period)))
        .selectExpr("year", endpoints_expr)
        .groupBy("year", "location_id", "hour")
        .agg(
            expr("count_if(NOT arrives) AS departures"),
            expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_arrivals", expr("arrivals - departures"))
        .withColumn("running_net", F.sum("net_arrivals").over(cumulative_window))
    )


def airport_traffic(
    trips: DataFrame, zones: DataFrame, span: DateSpan = LOADED_SPAN
) -> DataFrame:
    """Return monthly trips ``from`` and ``to`` each airport and their share of all trips."""
    group_keys = ["year", "month", "location_id", "direction"]
    endpoints_expr = """
        stack(2, pickup_location_id, 'from', dropoff_location_id, 'to') AS (location_id, direction)
    """
    # Each trip appears once per direction, so each direction sums to the monthly trip count.
    zone_traffic = (
        filter_dates(trips, span)
        .selectExpr("year", "month", "trip_distance", endpoints_expr)
        .groupBy(group_keys)
        .agg(count("*").alias("trip_count"), avg("trip_distance").alias("avg_distance"))
        .withColumn(
            "share_of_month", share_of_group("trip_count", "year", "month", "direction")
        )
    )
    airport_stats = zone_traffic.join(
        zones.filter("service_zone = 'Airport'"), "location_id"
    )
    return airport_stats.select(
        *group_keys, "zone_name", "trip_count", "avg_distance", "share_of_month"
    )


def zone_collapse_recovery(
    trips: DataFrame,
    baseline_span: DateSpan = BASELINE_WEEKS,
    analysis_span: DateSpan = ANALYSIS_WEEKS,
) -> DataFrame:
    """Find each zone's demand collapse, trough and recovery weeks.

    The baseline is the zone's mean weekly pickups over ``baseline_span``. Collapse is the first
    two consecutive weeks below half the baseline. Recovery is the first two consecutive weeks
    after that at or above half. Weeks are identified by their start date.
    """
    if (
        baseline_span.days % 7
        or analysis_span.days % 7
        or baseline_span.last >= analysis_span.first
    ):
        raise ValueError(
            "give whole weeks, with the usual ones before the examined ones"
        )
    num_baseline_weeks = baseline_span.days // 7
    num_analysis_weeks = analysis_span.days // 7
    pickup_date = col("pickup_date")
    week_index = when(pickup_date <= baseline_span.last, -1).when(
        pickup_date >= analysis_span.first,
        floor(datediff(pickup_date, lit(analysis_span.first)) / 7).cast("int"),
    )
    zone_counts = (
        filter_dates(trips, DateSpan(baseline_span.first, analysis_span.last))
        .filter("pickup_location_id IS NOT NULL")
        .groupBy(
            col("pickup_location_id").alias("location_id"), week_index.alias("week")
        )
        .count()
        .filter("week IS NOT NULL")
        .groupBy("location_id")
        .agg(
            expr("map_from_entries(collect_list(struct(week, count)))").alias("by_week")
        )
        .filter("map_contains_key(by_week, -1)")
    )
    weekly_counts = zone_counts.selectExpr(
        "*", f"explode(sequence(0, {num_analysis_weeks - 1})) AS week"
    ).selectExpr(
        "location_id",
        f"by_week[-1] / {num_baseline_weeks} AS baseline",
        f"date_add(DATE '{analysis_span.first}', 7 * week) AS week",
        "coalesce(try_element_at(by_week, week), 0) AS trips",
    )

    zone_window = Window.partitionBy("location_id").orderBy("week")
    is_low = col("trips") < col("baseline") / 2
    next_is_low = lead(is_low).over(zone_window)
    return (
        weekly_counts.withColumns(
            {"falls": is_low & next_is_low, "holds": ~is_low & ~next_is_low}
        )
        .withColumn("has_fallen", F.max("falls").over(zone_window))
        .groupBy("location_id", "baseline")
        .agg(
            F.min("trips").alias("trough_trips"),
            expr("min_by(week, struct(trips, week))").alias("trough_week"),
            expr("min(week) FILTER (WHERE falls)").alias("collapse_week"),
            expr("min(week) FILTER (WHERE has_fallen AND holds)").alias(
                "recovery_week"
            ),
        )
    )


def run_zone_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones of each borough by the share of pickups they lost."""
    return zone_demand_change(read_trips(spark, data_dir), read_zones(spark, data_dir))


def run_zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and cumulative net arrivals for each zone."""
    return zone_net_flow(read_trips(spark, data_dir))


def run_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips to and from each airport by month."""
    return airport_traffic(read_trips(spark, data_dir), read_zones(spark, data_dir))


def run_zone_collapse_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's demand collapse, trough and recovery weeks."""
    return zone_collapse_recovery(read_trips(spark, data_dir))
