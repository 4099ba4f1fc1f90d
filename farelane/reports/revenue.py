"""Fare and tip reports by month and borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from farelane.functions.amounts import to_cents, is_finite
from farelane.functions.labels import CARD
from farelane.operators.ranks import exact_quantiles, share_of_group, value_counts
from farelane.operators.trips import filter_period
from farelane.operators.years import sum_or_zero
from farelane.operators.zones import with_borough, with_zone_names
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips, read_zones

_KEYS = ("year", "month", "borough")
_REVENUE_MEASURES = ("fare", "tip", "tolls", "total")


def card_tip_rates(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute tip rates for trips paid by card, per month and pickup borough.

    Cash tips are not recorded, so including cash trips would make a shift to cash look like a drop
    in tips. ``tip_rate`` is total tips divided by total fares, and ``median_tip_rate`` is the
    median of the per-trip rates.
    """
    card_trips = (
        filter_period(trips, period)
        .filter(f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount >= 0")
        .filter(is_finite("fare_amount") & is_finite("tip_amount"))
        .withColumn("rate", expr("tip_amount / fare_amount"))
    )
    histogram = value_counts(
        with_zone_names(card_trips, zones, "pickup").withColumnRenamed(
            "pickup_borough", "borough"
        ),
        _KEYS,
        "rate",
        expr("count_if(tip_amount > 0)").alias("tipped"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
    )
    return exact_quantiles(
        histogram,
        _KEYS,
        "rate",
        {"median_tip_rate": 0.5},
        F.sum("n").alias("card_trips"),
        expr("sum(tipped) / sum(n)").alias("tipped_share"),
        expr("sum(tips) / sum(fares)").alias("tip_rate"),
    )


def tip_habits(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    preset_percents: Sequence[int] = (15, 20, 25, 30),
) -> DataFrame:
    """Count each month's card trips by tipping habit, to explain changes in the mean tip.

    ``habit`` is the first category that matches to the cent: no tip, a preset percentage of the
    bill, a whole-dollar tip, a whole-dollar total, or other. The bill is the total excluding the
    tip, and ``tip_rate`` is the sum of tips divided by the sum of bills.
    """
    card_trips = (
        filter_period(trips, period)
        .filter(col("payment_type") == CARD)
        .withColumns({"tip": to_cents("tip_amount"), "total": to_cents("total_amount")})
        .withColumn("bill", expr("total - tip"))
        .filter("tip >= 0 AND bill > 0")
    )
    habit_conditions = {
        "none": "tip = 0",
        **{
            f"{percent}%": f"abs(100 * tip - {percent} * bill) <= 50"
            for percent in preset_percents
        },
        "whole dollars": "tip % 100 = 0",
        "round total": "total % 100 = 0",
    }
    habit_exprs = (
        when(expr(condition), name) for name, condition in habit_conditions.items()
    )
    return (
        card_trips.groupBy(
            "year", "month", coalesce(*habit_exprs, lit("other")).alias("habit")
        )
        .agg(
            count("*").alias("trip_count"),
            expr("sum(tip) / sum(bill)").alias("tip_rate"),
        )
        .withColumn("share", share_of_group("trip_count", "year", "month"))
    )


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by pickup borough and month, with month and year subtotals and a grand total.

    Amounts are summed as integer cents, so each level reconciles exactly with the one above.
    ``level`` distinguishes subtotal rows from the group of trips with an unknown borough.
    """
    zone_totals = trips.groupBy("year", "month", "pickup_location_id").agg(
        count("*").alias("trip_count"),
        *(
            sum_or_zero(to_cents(f"{name}_amount")).alias(f"{name}_cents")
            for name in _REVENUE_MEASURES
        ),
    )
    rollup_level = expr("""
        CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year'
             WHEN grouping(borough) = 1 THEN 'month' ELSE 'borough' END
        """)
    measures = ["trip_count", *(f"{name}_cents" for name in _REVENUE_MEASURES)]
    return (
        with_borough(zone_totals, zones)
        .rollup(*_KEYS)
        .agg(
            rollup_level.alias("level"), *(F.sum(name).alias(name) for name in measures)
        )
        .select("level", *_KEYS, *measures)
    )


def run_card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip rates for card trips by month and borough."""
    return card_tip_rates(read_trips(spark, data_dir), read_zones(spark, data_dir))


def run_tip_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's card tips as preset percentages, round amounts, no tip or other."""
    return tip_habits(read_trips(spark, data_dir))


def run_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tips, tolls and totals by year, month and borough, with subtotals."""
    return revenue_rollup(read_trips(spark, data_dir), read_zones(spark, data_dir))
