"""Year-over-year comparisons of monthly trip metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide

from farelane.functions.amounts import finite_or_null, is_finite
from farelane.operators.ranks import share_of_group
from farelane.operators.trips import filter_period, filter_has_route
from farelane.operators.years import rename_year_columns, agg_per_year, trips_per_year
from farelane.schema import ROUTE_KEYS
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips


def payment_share_shift(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return each payment type's monthly trip share in both years and the ratio of the shares."""
    grouped = filter_period(trips, period).groupBy("month", "payment_type")
    shares = grouped.agg(*trips_per_year(period)).select(
        "*",
        share_of_group("trips_before", "month").alias("share_before"),
        share_of_group("trips_after", "month").alias("share_after"),
    )
    ratio = try_divide("share_after", "share_before")
    return rename_year_columns(shares.withColumn("share_ratio", ratio), period)


def year_over_year_change(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return six summary metrics per month of the period, with both years' values and their ratio.

    Months without trips have zero totals and null means. NaN and infinite amounts are excluded
    only from the mean of their own column.
    """
    sum_metrics = {
        "trips": lit(1),
        "passengers": "passenger_count",
        "miles": "trip_distance",
    }
    mean_metrics = {
        "mean_distance": "trip_distance",
        "mean_tip": finite_or_null("tip_amount"),
        "mean_total": finite_or_null("total_amount"),
    }
    agg_exprs, stack_rows = [], []
    for metrics, agg_func, default_sql in (
        (sum_metrics, F.sum, "0"),
        (mean_metrics, avg, "NULL"),
    ):
        for name, column in metrics.items():
            agg_exprs += agg_per_year(period, name, agg_func, column)
            year_exprs = (
                f"double(nvl({name}_{suffix}, {default_sql}))"
                for suffix in ("before", "after")
            )
            stack_rows.append(f"'{name}', {', '.join(year_exprs)}")

    first, last = period.months
    months = trips.sparkSession.range(first, last + 1, numPartitions=1).selectExpr(
        "int(id) month"
    )
    monthly_metrics = filter_period(trips, period).groupBy("month").agg(*agg_exprs)
    unpivoted = months.join(monthly_metrics, "month", "left").selectExpr(
        "month",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, value_before, value_after)",
    )
    ratio = try_divide("value_after", "value_before")
    return rename_year_columns(unpivoted.withColumn("ratio", ratio), period)


def same_route_price_index(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each month's change in mean fare into a price effect and a mix effect.

    Only routes with positive fares in that month of both years are included. ``price_index`` is
    the Laspeyres index: the cost of the first year's trips at the second year's fares, divided by
    their actual cost. ``mix_index`` is the residual factor due to changes in the route mix.
    """
    paid_trips = filter_has_route(filter_period(trips, period)).filter(
        is_finite("fare_amount") & (col("fare_amount") > 0)
    )
    monthly_index = (
        paid_trips.groupBy("month", *ROUTE_KEYS)
        .agg(
            *trips_per_year(period),
            *agg_per_year(period, "fares", F.sum, "fare_amount"),
        )
        .filter("trips_before > 0 AND trips_after > 0")
        .groupBy("month")
        .agg(
            count("*").alias("routes"),
            F.sum("trips_before").alias("trips_before"),
            F.sum("trips_after").alias("trips_after"),
            expr(
                "(sum(fares_after) / sum(trips_after)) / (sum(fares_before) / sum(trips_before))"
            ).alias("fare_ratio"),
            expr(
                "sum(fares_after / trips_after * trips_before) / sum(fares_before) price_index"
            ),
        )
    )
    mix_index = try_divide("fare_ratio", "price_index")
    return rename_year_columns(monthly_index.withColumn("mix_index", mix_index), period)


def run_payment_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each payment type's share of trips changed between the years."""
    return payment_share_shift(read_trips(spark, data_dir))


def run_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly summary metrics year over year."""
    return year_over_year_change(read_trips(spark, data_dir))


def run_same_route_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in mean fare into same-route price and route mix effects."""
    return same_route_price_index(read_trips(spark, data_dir))
