"""Reports on the full distribution of trip distances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, struct

from farelane.operators.ranks import with_running_totals, share_of_group
from farelane.operators.trips import filter_period
from farelane.operators.years import rename_year_columns, trips_per_year
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips


def distance_histogram(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count each month's trips in one-mile bins, labelled by their inclusive upper bound."""
    bin_upper_bound = ceil("trip_distance").cast("int").alias("up_to_miles")
    bins = filter_period(trips, period).groupBy("year", "month", bin_upper_bound)
    month_window = Window.partitionBy("year", "month")
    cumulative_count = F.sum("trip_count").over(month_window.orderBy("up_to_miles"))
    return bins.agg(count("*").alias("trip_count")).select(
        "*",
        share_of_group("trip_count", "year", "month").alias("share"),
        (cumulative_count / F.sum("trip_count").over(month_window)).alias(
            "cumulative_share"
        ),
    )


def distance_distribution_shift(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the monthly Kolmogorov-Smirnov statistic between the two years' trip distances.

    ``max_gap`` is the largest absolute difference between the two empirical CDFs, and
    ``at_distance`` is the shortest distance at which it occurs. Differences are compared as integer
    numerators over a common denominator, so rounding errors cannot break a tie.
    """
    grouped = filter_period(trips, period).groupBy("month", "trip_distance")
    counts = grouped.agg(*trips_per_year(period))
    scaled_cdf_diff = expr("""
        abs(cast(trips_before_so_far AS DECIMAL(18)) * cast(trips_after_total AS DECIMAL(18))
          - cast(trips_after_so_far AS DECIMAL(18)) * cast(trips_before_total AS DECIMAL(18)))
        """)
    ks_stats = (
        with_running_totals(
            counts, ["month"], ["trip_distance"], ["trips_before", "trips_after"]
        )
        .filter("trips_before_total > 0 AND trips_after_total > 0")
        .groupBy("month", "trips_before_total", "trips_after_total")
        .agg(
            F.min(struct((-scaled_cdf_diff).alias("gap"), "trip_distance")).alias(
                "widest"
            )
        )
        .selectExpr(
            "month",
            "trips_before_total AS trips_before",
            "trips_after_total AS trips_after",
            "abs(double(widest.gap)) / (double(trips_before_total) * trips_after_total) AS max_gap",
            "widest.trip_distance AS at_distance",
        )
    )
    return rename_year_columns(ks_stats, period)


def run_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly histogram of trip distances with one-mile bins."""
    return distance_histogram(read_trips(spark, data_dir))


def run_distance_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each month's distance distribution between the two years."""
    return distance_distribution_shift(read_trips(spark, data_dir))
