"""Sessionize pickups into periods of continuous demand (busy spells) per zone.

A late trip can merge two sessions at any time, which Spark's session windows support only by
retaining and emitting all sessions with every batch. This job uses the output table as its state
instead, and each batch reads and rewrites only the monthly partitions it can affect.
"""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull

from farelane.functions.times import clock_seconds, seconds_between
from farelane.operators.cleaning import clean_trips
from farelane.schema import RULE_FIELDS
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.dataset import read_raw
from farelane.sources.workspace import new_work_folder
from farelane.streaming.jobs import RunningJob, start_query, stream_writer
from farelane.streaming.replay import replay
from farelane.streaming.tables import (
    PERIOD_COLUMN,
    PartitionUpdate,
    StreamTable,
    month_period,
)

_ZONE_COLUMN = "pickup_location_id"
_BOUNDS_METADATA = "_reach"

# Maps each month to the earliest start and latest end, in seconds, of the sessions starting in it.
_MonthBounds = dict[int, tuple[int, int]]


def start_busy_spells(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    gap_seconds: int = 30 * 60,
) -> RunningJob:
    """Maintain one row per session: a zone's consecutive pickups under ``gap_seconds`` apart."""
    # Initialize each trip as a single-trip session.
    sessions = (
        clean_trips(raw, rules)
        .filter(isnotnull(_ZONE_COLUMN))
        .selectExpr(
            _ZONE_COLUMN,
            "pickup_ts AS first_pickup",
            "pickup_ts AS last_pickup",
            "1L AS trip_count",
            "bigint(passenger_count) AS passenger_sum",
        )
    )
    start_month = month_period(col("first_pickup"))
    table = StreamTable(raw.sparkSession, folder, sessions.schema, start_month)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Trips in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits even the busiest zone to one row per bucket.
        time_bucket = floor(clock_seconds(col("first_pickup")) / gap_seconds)
        partial_sessions = _merge_overlapping_spells(
            batch_df.withColumn("spell", time_bucket)
        ).persist()
        try:
            bounds = _load_month_bounds(table)
            table.revise(
                batch_id,
                lambda: _merge_partial_sessions(
                    table, bounds, partial_sessions, gap_seconds
                ),
            )
            _record_max_end_times(table, bounds)
        finally:
            partial_sessions.unpersist()

    writer = stream_writer(sessions).foreachBatch(process_batch)
    return RunningJob(start_query(writer, folder, every), table.read)


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge sessions in the same zone that overlap or are less than ``gap_seconds`` apart."""
    zone_window = Window.partitionBy(_ZONE_COLUMN).orderBy("first_pickup")
    max_previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(max_previous_end, col("first_pickup")) >= gap_seconds
    )
    flagged_df = sessions.withColumn("starts_anew", is_new_session)
    return _merge_overlapping_spells(
        flagged_df.withColumn("spell", count_if("starts_anew").over(zone_window))
    )


def _merge_partial_sessions(
    table: StreamTable,
    bounds: _MonthBounds,
    partial_sessions: DataFrame,
    gap_seconds: int,
) -> PartitionUpdate:
    """Merge partial sessions with the stored months whose bounds are within the gap of them."""
    batch_bounds = _reach(partial_sessions.withColumn(PERIOD_COLUMN, table.period))
    padded_ranges = [
        (first - gap_seconds, last + gap_seconds)
        for first, last in batch_bounds.values()
    ]
    overlapping_periods = {
        period
        for period, (first, last) in bounds.items()
        if any(start < last and first < end for start, end in padded_ranges)
    }
    periods = sorted(overlapping_periods | set(batch_bounds))
    return (
        merge_sessions(
            table.read_periods(periods).unionByName(partial_sessions), gap_seconds
        ),
        periods,
    )


def _load_month_bounds(table: StreamTable) -> _MonthBounds:
    """Load bounds from the journal, falling back to a table scan if an interruption lost them."""
    if table.journal.exists(_BOUNDS_METADATA):
        return dict(json.loads(table.journal.first_line(_BOUNDS_METADATA)))
    return _reach(table.read_partitioned())


def _record_max_end_times(table: StreamTable, previous_bounds: _MonthBounds) -> None:
    """Save the updated bounds. An emptied month keeps stale bounds, costing only extra reads."""
    if table.journal.finished_at() and not table.journal.exists(_BOUNDS_METADATA):
        bounds = previous_bounds | _reach(table.read_revised())
        table.journal.write_note(_BOUNDS_METADATA, json.dumps(list(bounds.items())))


def _reach(sessions: DataFrame) -> _MonthBounds:
    bound_exprs = map(clock_seconds, (F.min("first_pickup"), F.max("last_pickup")))
    bounds_df = sessions.groupBy(PERIOD_COLUMN).agg(*bound_exprs)
    return {period: (first, last) for period, first, last in bounds_df.collect()}


def _merge_overlapping_spells(sessions: DataFrame) -> DataFrame:
    merged_df = sessions.groupBy(_ZONE_COLUMN, "spell").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("passenger_sum").alias("passenger_sum"),
    )
    return merged_df.drop("spell")


def run_stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a stream and sessionize pickups per zone."""
    work_dir = new_work_folder(spark, "stream-spells")
    return replay(
        read_raw(spark, data_dir),
        start_busy_spells,
        work_dir,
        [*RULE_FIELDS, _ZONE_COLUMN],
    )
