"""Plain Parquet streaming sinks that update or append exactly once per batch."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, month, year
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet, replace_partitions, write_parquet

# Name of the partition column.
PERIOD_COLUMN = "period"

# The full replacement rows and the partitions they overwrite.
PartitionUpdate = tuple[DataFrame, list[int]]


@dataclass(frozen=True)
class StreamTable:
    """A table at ``<folder>/table``, partitioned by an integer ``period`` derived from each row.

    A batch overwrites only the partitions it changes. The new rows are staged in a write-ahead
    journal and published from there. If the job stops while publishing, the replayed batch
    republishes from its journal instead of recomputing from a partially updated table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    period: Column

    @property
    def journal(self) -> Folder:
        """The staging folder of the latest update. Its metadata is cleared by the next update."""
        return Folder(self.spark, f"{self.folder}/journal")

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first batch."""
        return self.read_partitioned().drop(PERIOD_COLUMN)

    def read_partitioned(self) -> DataFrame:
        """Read the current rows, including the partition column to allow partition pruning."""
        table_folder = Folder(self.spark, f"{self.folder}/table")
        table_folder.create()
        schema = StructType([*self.schema, StructField(PERIOD_COLUMN, IntegerType())])
        return read_parquet(self.spark, table_folder.path, schema)

    def read_periods(self, periods: list[int]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        return (
            self.read_partitioned()
            .filter(col(PERIOD_COLUMN).isin(periods))
            .drop(PERIOD_COLUMN)
        )

    def read_revised(self) -> DataFrame:
        """Read the rows written by the latest update, including the partition column."""
        df = read_parquet(self.spark, self.journal.path, self.schema)
        return df.withColumn(PERIOD_COLUMN, self.period)

    def revise(
        self, batch_id: int, compute_update: Callable[[], PartitionUpdate]
    ) -> None:
        """Apply a batch's update idempotently. A replayed batch reuses the journaled result."""
        journal = self.journal
        marker = f"_batch-{batch_id}"
        if not journal.exists(marker):
            df, periods = compute_update()
            if not periods:
                return
            write_parquet(df, journal.path)
            journal.write_note(marker, json.dumps(periods))
        df = self.read_revised()
        periods = json.loads(journal.first_line(marker))
        replace_partitions(
            df.hint("rebalance", PERIOD_COLUMN),
            f"{self.folder}/table",
            PERIOD_COLUMN,
            periods,
        )

    def upsert_by(self, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
        """Return a batch writer that upserts by key. A key must always map to the same period."""

        def upsert(updates_df: DataFrame, batch_id: int) -> None:
            def compute_update() -> PartitionUpdate:
                return (
                    _upsert_by_key(self.read_periods(periods), updates_df, keys),
                    periods,
                )

            updates_df.persist()
            try:
                # Evaluate replayed batches too, since doing so commits the query's state.
                periods = [
                    row[0]
                    for row in updates_df.select(self.period).distinct().collect()
                ]
                self.revise(batch_id, compute_update)
            finally:
                updates_df.unpersist()

        return upsert


@dataclass(frozen=True)
class BatchLog:
    """A table that appends one partition per batch. A replayed batch overwrites its partition.

    Each row is stored with a derived integer ``period``. Parquet statistics then let later batches
    skip the row groups of other periods, without needing a separate file per outlier period.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows to the batch's partition, overwriting any existing data."""
        write_parquet(
            df.withColumn(PERIOD_COLUMN, self.period), f"{self.path}/batch={batch_id}"
        )

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the sorted distinct periods in ``df``."""
        return sorted(row[0] for row in df.select(self.period).distinct().collect())

    def read(self) -> DataFrame:
        """Read the rows of all batches. The result is empty before the first batch."""
        return self._stored().select(*self.schema.names)

    def read_periods(self, periods: list[int], last_batch: int) -> DataFrame:
        """Read the given periods from the batches up to and including ``last_batch``."""
        predicate = col(PERIOD_COLUMN).isin(periods) & (col("batch") <= last_batch)
        return self._stored().filter(predicate).select(*self.schema.names)

    def _stored(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        metadata_fields = StructField(PERIOD_COLUMN, IntegerType()), StructField(
            "batch", LongType()
        )
        return read_parquet(
            self.spark, self.path, StructType([*self.schema, *metadata_fields])
        )


def month_period(timestamp: Column) -> Column:
    """Return a timestamp's month as a yyyyMM integer such as 201903, or 0 for null."""
    return coalesce(year(timestamp) * 100 + month(timestamp), lit(0))


def _upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert in one pass over the batch; an anti join and union would add an uncached second."""
    versions = existing_df.selectExpr("*", "1 AS _age").unionByName(
        updates_df.selectExpr("*", "0 AS _age")
    )
    value_columns = (name for name in existing_df.columns if name not in keys)
    return versions.groupBy(*keys).agg(
        *(min_by(name, "_age").alias(name) for name in value_columns)
    )
