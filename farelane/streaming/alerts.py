"""Streaming alerts for drops in demand by borough."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.operators.cleaning import clean_trips
from farelane.operators.days import count_daily_trips, with_rolling_7d_counts
from farelane.operators.joins import join_lookup
from farelane.schema import RULE_FIELDS
from farelane.settings import DEFAULT_RULES, LOADED_SPAN, CleaningRules, DateSpan
from farelane.sources.dataset import read_raw, read_zones
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet, write_parquet
from farelane.sources.workspace import new_work_folder
from farelane.streaming.jobs import (
    SMALL_STATE_CONF,
    RunningJob,
    start_query,
    stream_writer,
)
from farelane.streaming.replay import replay

_ALERT_SCHEMA = "borough string, alert_date date, trips_7d bigint, baseline_7d bigint"


def demand_drop_alerts(
    daily_df: DataFrame,
    span: DateSpan = LOADED_SPAN,
    lag_days: int = 28,
    min_baseline: int = 10,
) -> DataFrame:
    """Return the dates on which a borough's rolling 7-day trip count is below half its baseline.

    ``daily_df`` holds trip counts per borough and day. The baseline is the 7-day count ``lag_days``
    earlier, and must be at least ``min_baseline``. Both windows must fall within ``span``.
    """
    return (
        with_rolling_7d_counts(daily_df, lag_days, ["borough"])
        .filter(
            col("pickup_date").between(span.first + timedelta(lag_days + 6), span.last)
        )
        .filter(f"baseline_7d >= {min_baseline} AND 2 * trips_7d < baseline_7d")
        .selectExpr("borough", "pickup_date AS alert_date", "trips_7d", "baseline_7d")
    )


def start_demand_drop_alerts(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    zones: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    span: DateSpan = LOADED_SPAN,
) -> RunningJob:
    """Start a streaming job that maintains the :func:`demand_drop_alerts` table.

    The state is one count per borough and day in ``span``, regardless of trip volume. Alerts are
    recomputed from it after each micro-batch, so late-arriving trips retract alerts that no longer
    apply. A trip keeps the borough its zone mapped to at ingestion time.
    """
    spark = raw.sparkSession
    table = Folder(raw.sparkSession, f"{folder}/table")
    table.create()
    boroughs_df = zones.selectExpr(
        "location_id AS pickup_location_id", "borough"
    ).dropna()
    enriched_df = join_lookup(
        clean_trips(raw, rules), boroughs_df, ["pickup_location_id"], "inner"
    )
    counts_df = count_daily_trips(enriched_df, span, ["borough"])

    def write_alerts(daily_df: DataFrame, batch_id: int) -> None:
        write_parquet(demand_drop_alerts(daily_df, span), table.path)

    writer = (
        stream_writer(counts_df, SMALL_STATE_CONF)
        .outputMode("complete")
        .foreachBatch(write_alerts)
    )
    query = start_query(writer, folder, every)
    return RunningJob(query, lambda: read_parquet(spark, table.path, _ALERT_SCHEMA))


def run_stream_demand_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream, alerting when a borough's demand falls below half its baseline."""
    start_job = partial(start_demand_drop_alerts, zones=read_zones(spark, data_dir))
    work_dir = new_work_folder(spark, "stream-alerts")
    return replay(
        read_raw(spark, data_dir),
        start_job,
        work_dir,
        [*RULE_FIELDS, "pickup_location_id"],
    )
