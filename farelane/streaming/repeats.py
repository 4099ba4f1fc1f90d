"""Streaming deduplication and reversal matching.

A duplicate or reversal can arrive any time after the original record, so no watermark could evict
entries from a state store, which would also need a lookup and a write for every record. Both jobs
keep their history in a Parquet table instead. Each micro-batch scans the affected pickup months and
shuffles only the candidate matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit

from farelane.functions.times import parse_pickup
from farelane.operators.key_filters import (
    bloom_filter_by_keys,
    split_duplicate_candidates,
)
from farelane.quality.repeats import count_charges_and_reversals
from farelane.schema import RIDE_KEYS, TRIP_FIELDS, TRIP_SCHEMA
from farelane.sources.dataset import read_raw
from farelane.sources.workspace import Materializer, new_work_folder, scratch_tables
from farelane.streaming.jobs import RunningJob, start_query, stream_writer
from farelane.streaming.replay import replay
from farelane.streaming.tables import (
    BatchLog,
    PartitionUpdate,
    StreamTable,
    month_period,
)


def start_deduplication(
    raw: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Deduplicate the stream, appending only the first occurrence of each trip record to a table.

    The output table also serves as the state: a record is new if no earlier batch wrote it.
    """
    spark = raw.sparkSession
    table = BatchLog(
        spark, f"{folder}/table", TRIP_SCHEMA, month_period(parse_pickup())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = table.read_periods(
            table.periods_of(batch_df), last_batch=batch_id - 1
        )
        incoming_df = batch_df.withColumn("is_new", lit(True))
        combined_df = history_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df
        )
        with scratch_tables(spark, folder) as materialize:
            unique_df, candidates_df = split_duplicate_candidates(
                combined_df, TRIP_FIELDS, materialize
            )
            deduped_df = candidates_df.groupBy(*TRIP_FIELDS).agg(
                bool_and("is_new").alias("is_new")
            )
            table.append(
                unique_df.unionByName(deduped_df).filter("is_new").drop("is_new"),
                batch_id,
            )

    writer = stream_writer(raw.select(*TRIP_FIELDS)).foreachBatch(process_batch)
    return RunningJob(start_query(writer, folder, every), table.read)


def start_reversal_ledger(
    raw: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain a ledger of rides with reversals, counting reversals not yet matched to a charge.

    The ``totals`` side table holds the state. Each micro-batch appends to it and recomputes the
    affected months.
    """
    spark = raw.sparkSession
    totals_df = raw.select(*RIDE_KEYS, "total_amount")
    totals_log = BatchLog(
        spark, f"{folder}/totals", totals_df.schema, month_period(parse_pickup())
    )
    table = StreamTable(
        spark, folder, _build_reversal_ledger(totals_df).schema, totals_log.period
    )

    def recompute_ledger(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> PartitionUpdate:
        totals_log.append(batch_df, batch_id)
        periods = totals_log.periods_of(batch_df)
        history_df = totals_log.read_periods(periods, last_batch=batch_id)
        match_keys = [*RIDE_KEYS, F.abs("total_amount")]
        candidates_df = bloom_filter_by_keys(
            history_df, history_df.filter("total_amount < 0"), match_keys, materialize
        )
        return _build_reversal_ledger(candidates_df), periods

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark, folder) as materialize:
            table.revise(
                batch_id, lambda: recompute_ledger(batch_df, batch_id, materialize)
            )

    writer = stream_writer(totals_df).foreachBatch(process_batch)
    return RunningJob(start_query(writer, folder, every), table.read)


def _build_reversal_ledger(totals_df: DataFrame) -> DataFrame:
    reversals_df = count_charges_and_reversals(totals_df).filter("reversals > 0")
    return reversals_df.withColumn(
        "open_reversals", expr("greatest(reversals - charges, 0)")
    )


def run_stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream, dropping duplicate records."""
    work_dir = new_work_folder(spark, "stream-distinct")
    return replay(read_raw(spark, data_dir), start_deduplication, work_dir)


def run_stream_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream, matching reversals to charges regardless of arrival order."""
    work_dir = new_work_folder(spark, "stream-reversals")
    columns = [*RIDE_KEYS, "total_amount"]
    return replay(read_raw(spark, data_dir), start_reversal_ledger, work_dir, columns)
