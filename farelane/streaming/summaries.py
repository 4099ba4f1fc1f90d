"""Streaming aggregations by month and payment type, and by zone and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from farelane.functions.amounts import finite_or_null
from farelane.functions.times import file_month, hour_start, month_number
from farelane.operators.cleaning import clean_trips, with_column_no_pushdown
from farelane.schema import RULE_FIELDS
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.dataset import read_raw
from farelane.sources.folders import Folder
from farelane.sources.parquet import write_parquet
from farelane.sources.workspace import new_work_folder
from farelane.streaming.jobs import (
    SMALL_STATE_CONF,
    RunningJob,
    start_query,
    stream_writer,
)
from farelane.streaming.replay import replay
from farelane.streaming.tables import PartitionUpdate, StreamTable, month_period

_HOURLY_SCHEMA = StructType(
    [
        StructField("pickup_location_id", LongType()),
        StructField("hour_start", TimestampNTZType()),
        StructField("trip_count", LongType()),
        StructField("passenger_sum", LongType()),
    ]
)


def start_monthly_summary(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningJob:
    """Maintain trip and passenger totals, mean distance and mean tip per month and payment type.

    There is no watermark: the state holds one small row per group, and a trip updates its month
    no matter how late it arrives.
    """
    keys = ["year", "month", "payment_type"]
    summary = (
        clean_trips(raw, rules)
        .groupBy(keys)
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passenger_sum"),
            avg("trip_distance").alias("avg_distance"),
            avg(finite_or_null("tip_amount")).alias("avg_tip"),
        )
    )
    table = StreamTable(raw.sparkSession, folder, summary.schema, col("year"))
    writer = stream_writer(summary, SMALL_STATE_CONF).outputMode("update")
    query = start_query(writer.foreachBatch(table.upsert_by(keys)), folder, every)
    return RunningJob(query, table.read)


def start_hourly_zone_pickups(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    max_months_late: int = 2,
) -> RunningJob:
    """Maintain pickup and passenger counts per zone and hour.

    Each clean trip is either counted or quarantined in the ``set_aside`` table with a ``reason``:
    its file has no date (``undated``), it is more than a month from its file's month
    (``wrong_clock``), or its file is more than ``max_months_late`` months older than the latest
    file counted by an earlier batch (``late_file``). Counts for hours that old are therefore
    final. The output table is the state: each batch adds its counts to the affected months.
    """
    spark = raw.sparkSession
    table = StreamTable(spark, folder, _HOURLY_SCHEMA, month_period(col("hour_start")))
    progress = Folder(spark, f"{folder}/newest_month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Marker files are named <batch>-<month>. A replayed batch must ignore its own marker.
        markers = (map(int, entry.name.split("-")) for entry in progress.entries())
        latest_month = max(
            (month for marker_batch_id, month in markers if marker_batch_id < batch_id),
            default=None,
        )
        reason = _quarantine_reason(lit(latest_month).cast("int") - max_months_late)
        trips = clean_trips(batch_df, rules, keep=["source_file"])
        flagged_df = with_column_no_pushdown(
            trips, "file_month", file_month()
        ).withColumn("reason", reason)
        quarantined_df = flagged_df.filter("reason IS NOT NULL").drop("file_month")
        write_parquet(quarantined_df, f"{folder}/set_aside/batch={batch_id}")
        # Read the batch twice so that only the counts, bounded by zones x hours, need caching.
        counts = _aggregate_hourly_pickups(
            flagged_df.filter("reason IS NULL")
        ).persist()
        try:
            # Collects only one row per pickup month.
            if file_month_by_period := dict(
                counts.groupBy(table.period).agg(F.max("file_month")).collect()
            ):
                table.revise(
                    batch_id,
                    lambda: _merge_pickup_counts(
                        table, counts, sorted(file_month_by_period)
                    ),
                )
                progress.touch(f"{batch_id}-{max(file_month_by_period.values())}")
        finally:
            counts.unpersist()

    writer = stream_writer(raw).foreachBatch(process_batch)
    return RunningJob(start_query(writer, folder, every), table.read)


def _quarantine_reason(cutoff_month: Column) -> Column:
    file_month_col = col("file_month")
    return (
        when(file_month_col.isNull(), "undated")
        .when(
            F.abs(file_month_col - month_number(col("year"), col("month"))) > 1,
            "wrong_clock",
        )
        .when(file_month_col < cutoff_month, "late_file")
    )


def _aggregate_hourly_pickups(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        "pickup_location_id", hour_start("pickup_ts").alias("hour_start")
    ).agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passenger_sum"),
        F.max("file_month").alias("file_month"),
    )


def _merge_pickup_counts(
    table: StreamTable, counts: DataFrame, periods: list[int]
) -> PartitionUpdate:
    new_counts = counts.select(*_HOURLY_SCHEMA.names)
    by_zone_hour = (
        table.read_periods(periods)
        .union(new_counts)
        .groupBy("pickup_location_id", "hour_start")
    )
    return (
        by_zone_hour.agg(
            *(F.sum(name).alias(name) for name in _HOURLY_SCHEMA.names[2:])
        ),
        periods,
    )


def run_stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a stream and incrementally update the monthly payment report."""
    work_dir = new_work_folder(spark, "stream-summary")
    fields = [*RULE_FIELDS, "payment_type", "tip_amount"]
    return replay(read_raw(spark, data_dir), start_monthly_summary, work_dir, fields)


def run_stream_hourly_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a stream and count pickups per zone and hour."""
    work_dir = new_work_folder(spark, "stream-hourly")
    return replay(read_raw(spark, data_dir), start_hourly_zone_pickups, work_dir)
