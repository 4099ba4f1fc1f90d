"""Upserts for monthly files that the publisher redelivers.

A delivery is all rows with the same ``source_file`` and ``delivered_at``. It is a full snapshot of
that file, so all data derived from the file is overwritten and other data is left unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from farelane.functions.amounts import finite_or_null
from farelane.functions.labels import file_key
from farelane.operators.cleaning import clean_trips
from farelane.operators.joins import join_lookup
from farelane.operators.trips import as_first_delivery
from farelane.schema import DELIVERY_KEYS, DELIVERY_SCHEMA
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.dataset import read_deliveries, read_raw
from farelane.sources.folders import Folder
from farelane.sources.parquet import (
    ROWS_SUBFOLDER,
    rebalance_by,
    read_parquet,
    replace_partitions,
    store,
    write_parquet,
)
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import checkpoint, new_work_folder

_LEDGER_SCHEMA = "source_file string, delivered_at timestamp_ntz, applied boolean"

_SUMMARY_KEYS = ("year", "month", "passenger_count")
_SUMMARY_MEANS = {
    "distance": "trip_distance",
    "tip": "tip_amount",
    "total": "total_amount",
}


@dataclass(frozen=True)
class FilePartitionedTable:
    """A table partitioned by source file, with a ledger of merged deliveries.

    ``derive`` transforms delivered rows into table rows and must preserve ``source_file``. The
    ledger acts as a write-ahead log: a delivery is recorded before its partition is overwritten,
    which blocks older deliveries, and again once it is applied. A merge that fails between the two
    entries is safe to retry.
    """

    spark: SparkSession
    path: str
    derive: Callable[[DataFrame], DataFrame]

    @property
    def rows_path(self) -> str:
        return f"{self.path}/{ROWS_SUBFOLDER}"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def load(self, raw_df: DataFrame) -> None:
        """Reset the ledger and run a full load from the originally delivered files."""
        write_parquet(
            create_small_dataframe(self.spark, [], _LEDGER_SCHEMA), self.ledger_path
        )
        write_parquet(
            self._rows(as_first_delivery(raw_df)), self.rows_path, ["file_key"]
        )

    def merge(self, deliveries: DataFrame) -> list[str]:
        """Apply each file's latest delivery if it is new; return the files that were replaced."""
        Folder(self.spark, self.rows_path).require_finished()
        pending = checkpoint(self._due(deliveries))
        # Collects only one row per redelivered file.
        file_keys = dict(
            pending.select("source_file", file_key("source_file")).collect()
        )
        if file_keys:
            self._note(pending, applied=False)
            updates = self._rows(
                join_lookup(deliveries, pending, DELIVERY_KEYS, "semi")
            )
            replace_partitions(updates, self.rows_path, "file_key", file_keys.values())
            self._note(pending, applied=True)
        return sorted(file_keys)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        Folder(self.spark, self.rows_path).require_finished()
        schema = self._rows(
            create_small_dataframe(self.spark, [], DELIVERY_SCHEMA)
        ).schema
        return read_parquet(self.spark, self.rows_path, schema).drop("file_key")

    def _rows(self, deliveries: DataFrame) -> DataFrame:
        keyed = self.derive(deliveries).withColumn("file_key", file_key("source_file"))
        return rebalance_by(keyed, "file_key")

    def _due(self, deliveries: DataFrame) -> DataFrame:
        latest = deliveries.groupBy("source_file").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        ledger = read_parquet(self.spark, self.ledger_path, _LEDGER_SCHEMA)
        is_stale_or_applied = expr("""
            sent.source_file = noted.source_file
            AND (sent.delivered_at < noted.delivered_at
                 OR sent.delivered_at = noted.delivered_at AND noted.applied)
            """)
        return latest.alias("sent").join(
            ledger.alias("noted"), is_stale_or_applied, "anti"
        )

    def _note(self, deliveries: DataFrame, applied: bool) -> None:
        deliveries.withColumn("applied", lit(applied)).write.parquet(
            self.ledger_path, "append"
        )


def open_clean_table(
    spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
) -> FilePartitionedTable:
    """Return the clean trips table, with ``source_file`` and ``delivered_at`` as lineage columns."""
    return FilePartitionedTable(
        spark, path, lambda rows: clean_trips(rows, rules, keep=DELIVERY_KEYS)
    )


class MonthlySummary:
    """Incremental summary of trip count and mean distance, tip and total by month and passenger count.

    Partial sums and counts are stored per source file. A delivery overwrites its file's partial
    aggregates, and the summary is recomputed from all partial aggregates. This avoids scanning
    other files' trips and accumulating rounding error.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.path = f"{path}/summary"
        self.rules = rules
        self.shares = FilePartitionedTable(spark, f"{path}/shares", self._file_shares)

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Run a full load from the originally delivered files and return the stored summary."""
        self.shares.load(raw_df)
        return self._publish()

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Apply new deliveries and return the refreshed summary."""
        self.shares.merge(deliveries)
        return self._publish()

    def _file_shares(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [count("*").alias("trip_count")]
        for name, column in _SUMMARY_MEANS.items():
            value = finite_or_null(column)
            agg_exprs += [
                F.sum(value).alias(f"{name}_sum"),
                count(value).alias(f"{name}_count"),
            ]
        trips = clean_trips(rows, self.rules, keep=["source_file"])
        return trips.groupBy("source_file", *_SUMMARY_KEYS).agg(*agg_exprs)

    def _publish(self) -> DataFrame:
        means = (
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in _SUMMARY_MEANS
        )
        grouped = self.shares.read().groupBy(*_SUMMARY_KEYS)
        return store(
            grouped.agg(F.sum("trip_count").alias("trip_count"), *means), self.path
        )


def run_upsert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean trips table, then upsert the redelivered files."""
    table = open_clean_table(spark, new_work_folder(spark, "clean-by-file"))
    table.load(read_raw(spark, data_dir))
    table.merge(read_deliveries(spark, data_dir))
    return table.read()


def run_refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, then refresh it incrementally from the redelivered files."""
    summary = MonthlySummary(spark, new_work_folder(spark, "monthly-summary"))
    summary.load(read_raw(spark, data_dir))
    return summary.merge(read_deliveries(spark, data_dir))
