"""Reports on late- and early-arriving trips, by source file and by pickup month.

Both reports require clean trips that include the ``source_file`` column.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from farelane.functions.amounts import to_cents
from farelane.functions.times import file_month, month_number
from farelane.operators.ranks import share_of_group
from farelane.operators.trips import filter_dates
from farelane.operators.years import sum_or_zero
from farelane.settings import LOADED_SPAN, DateSpan
from farelane.sources.dataset import read_trips


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Count each file's clean trips by the lag between their pickup month and the file's month.

    ``months_late`` is negative for trips dated after the file's month, and null if the file name
    contains no month.
    """
    return (
        _aggregate_by_file_and_month(trips)
        .groupBy("source_file", "months_late")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn("share", share_of_group("trip_count", "source_file"))
    )


def month_completeness(trips: DataFrame, span: DateSpan = LOADED_SPAN) -> DataFrame:
    """Compute trip and revenue completeness per pickup month, to decide when it can be closed.

    Each row has the totals that arrived ``months_waited`` months after the month's own file, and
    the cumulative shares of the final totals. Early-arriving trips count as on time. Files without
    a month in their name cannot be ordered and are excluded.
    """
    month_window = Window.partitionBy("year", "month")
    arrivals = (
        _aggregate_by_file_and_month(filter_dates(trips, span))
        .filter("months_late IS NOT NULL")
        .groupBy(
            "year", "month", expr("greatest(months_late, 0)").alias("months_waited")
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_cents").alias("total_cents"),
        )
    )
    totals = {"trips_known": F.sum("trip_count"), "takings_known": F.sum("total_cents")}
    running_window = month_window.orderBy("months_waited")
    return arrivals.withColumns(
        {
            name: try_divide(total.over(running_window), total.over(month_window))
            for name, total in totals.items()
        }
    )


def _aggregate_by_file_and_month(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy("source_file", "year", "month")
        .agg(
            count("*").alias("trip_count"),
            sum_or_zero(to_cents("total_amount")).alias("total_cents"),
        )
        .withColumn(
            "months_late", file_month() - month_number(col("year"), col("month"))
        )
    )


def run_misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late or early trips arrive relative to their pickup month."""
    return misfiled_trips(read_trips(spark, data_dir, keep=["source_file"]))


def run_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each month's trips and revenue after each subsequent file."""
    return month_completeness(read_trips(spark, data_dir, keep=["source_file"]))
