"""SCD Type 2 history of trip records across file redeliveries, with point-in-time reads."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farelane.functions.labels import file_key
from farelane.operators.joins import join_lookup
from farelane.operators.key_filters import split_duplicate_candidates
from farelane.schema import DELIVERY_KEYS, RAW_SCHEMA, TRIP_FIELDS, TRIP_SCHEMA
from farelane.sources.dataset import read_deliveries, read_raw
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet, replace_partitions, write_parquet
from farelane.sources.publishing import replacing
from farelane.sources.workspace import Materializer, new_work_folder, scratch_tables

_RECORD_KEYS = ("source_file", *TRIP_FIELDS)
_HISTORY_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        *TRIP_SCHEMA,
        StructField("copies", LongType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("file_key", StringType()),
    ]
)
_PENDING, _APPLIED = "_files", "_applied"

# A record's duplicates are generated in chunks of this size to distribute them across tasks.
_COPIES_PER_CHUNK = 100_000

_TASKS_PER_FILE = 8


@dataclass(frozen=True)
class RecordHistory:
    """A history table with one row per record and range of file versions with unchanged ``copies``.

    A range covers ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
    The table is partitioned by source file. Each delivery also gets a marker row with 0 copies,
    because a no-op delivery would otherwise go unrecorded, yet matters if an older one arrives late.
    """

    spark: SparkSession
    path: str

    def load(self, raw_trips: DataFrame) -> None:
        """Overwrite the history with the initial version of each file."""
        unbounded = dict.fromkeys(
            ("valid_from", "valid_to"), lit(None).cast("timestamp_ntz")
        )
        with replacing(self.spark, self.path) as staging, scratch_tables(
            self.spark
        ) as materialize:
            counts = _count_copies(raw_trips.select(*_RECORD_KEYS), materialize)
            write_parquet(
                _repartition_by_file(counts.withColumns(unbounded)),
                f"{staging.path}/runs",
                ["file_key"],
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Merge new deliveries into the history, regardless of arrival order.

        Only the affected files' partitions are read and rewritten. The new partitions are written
        to a journal first, so the next update can complete an interrupted one by replaying it.
        """
        Folder(self.spark, self.path).require_finished()
        self._publish_journal()
        with scratch_tables(self.spark) as materialize:
            applied = (
                self._stored().filter("copies = 0").select("source_file", "valid_from")
            )
            new_deliveries = materialize(
                deliveries.select(*DELIVERY_KEYS).subtract(applied)
            )
            # Collects only one row per redelivered file.
            file_keys = [
                row[0]
                for row in new_deliveries.select(file_key("source_file"))
                .distinct()
                .collect()
            ]
            if not file_keys:
                return
            existing = self._stored().filter(col("file_key").isin(file_keys))
            markers = new_deliveries.selectExpr(
                "source_file", "0L AS copies", "delivered_at AS valid_from"
            )
            markers = existing.filter("copies = 0").unionByName(
                markers, allowMissingColumns=True
            )
            versions = materialize(_file_versions(markers))
            counts = _stored_counts(
                existing.filter("copies > 0"), versions
            ).unionByName(
                _delivered_counts(
                    join_lookup(deliveries, new_deliveries, DELIVERY_KEYS, "semi"),
                    versions,
                    materialize,
                )
            )
            updated = _merge_version_ranges(counts, versions).unionByName(
                markers.drop("file_key")
            )
            write_parquet(
                updated.withColumn("file_key", file_key("source_file")),
                self._journal.path,
            )
        self._journal.write_note(_PENDING, json.dumps(file_keys))
        self._publish_journal()

    def read(self) -> DataFrame:
        """Return the validity ranges of all records, excluding delivery markers."""
        Folder(self.spark, self.path).require_finished()
        return self._stored().filter("copies > 0").drop("file_key")

    def raw_trips_as_of(self, time: datetime) -> DataFrame:
        """Return a snapshot of the raw trips as of a wall-clock time, including duplicates."""
        as_of = lit(time.isoformat(" ")).cast("timestamp_ntz")
        started = col("valid_from") <= as_of
        expired = col("valid_to") <= as_of
        active = self.read().filter(
            coalesce(started, lit(True)) & ~coalesce(expired, lit(False))
        )
        chunks = active.filter("copies > 1").withColumn(
            "first", expr(f"explode(sequence(2, copies, {_COPIES_PER_CHUNK}))")
        )
        duplicates = chunks.repartition(
            self.spark.sparkContext.defaultParallelism
        ).withColumn(
            "copy",
            expr(
                f"explode(sequence(first, least(copies, first + {_COPIES_PER_CHUNK} - 1)))"
            ),
        )
        return active.select(RAW_SCHEMA.names).union(
            duplicates.select(RAW_SCHEMA.names)
        )

    @property
    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.path}/journal")

    def _stored(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/runs", _HISTORY_SCHEMA)

    def _publish_journal(self) -> None:
        journal = self._journal
        if journal.exists(_PENDING) and not journal.exists(_APPLIED):
            updates = _repartition_by_file(
                read_parquet(self.spark, journal.path, _HISTORY_SCHEMA)
            )
            file_keys = json.loads(journal.first_line(_PENDING))
            replace_partitions(updates, f"{self.path}/runs", "file_key", file_keys)
            journal.touch(_APPLIED)


def _count_copies(df: DataFrame, keep: Materializer) -> DataFrame:
    """Count each distinct row's occurrences as ``copies``, shuffling only duplicate candidates."""
    unique_rows, candidates = split_duplicate_candidates(df, df.columns, keep)
    candidate_counts = candidates.groupBy(*df.columns).agg(count("*").alias("copies"))
    return unique_rows.selectExpr("*", "1L AS copies").unionByName(candidate_counts)


def _repartition_by_file(df: DataFrame) -> DataFrame:
    """Rebalance rows by source file, letting AQE split large files across tasks.

    AQE cannot split a single map task's output for one key, so each file's rows are also salted.
    """
    salted = df.withColumn("_salt", pmod(F.hash("pickup_text"), lit(_TASKS_PER_FILE)))
    rebalanced = salted.hint("rebalance", "source_file", "_salt").drop("_salt")
    return rebalanced.withColumn("file_key", file_key("source_file"))


def _file_versions(markers: DataFrame) -> DataFrame:
    """Collect each file's sorted delivery ``times``, and those already applied as ``known``.

    Version 0 is the original file, and version n is the delivery at the n-th timestamp.
    """
    known_time = when(col("file_key").isNotNull(), col("valid_from"))
    return markers.groupBy("source_file").agg(
        sort_array(collect_list("valid_from")).alias("times"),
        collect_list(known_time).alias("known"),
    )


def _version_at(time: Column) -> Column:
    return array_position("times", time).cast("int")


def _stored_counts(ranges: DataFrame, versions: DataFrame) -> DataFrame:
    """Expand each validity range into one row per known ``version`` it covers."""
    known_versions = array_prepend(transform("known", _version_at), 0)
    first_version = coalesce(_version_at(col("valid_from")), lit(0))
    last_version = coalesce(_version_at(col("valid_to")) - 1, size("times"))
    joined = join_lookup(
        ranges, versions.withColumn("known", known_versions), ["source_file"]
    )
    exploded = joined.withColumn("version", explode("known"))
    return exploded.filter(col("version").between(first_version, last_version)).select(
        *_RECORD_KEYS, "version", "copies"
    )


def _delivered_counts(
    deliveries: DataFrame, versions: DataFrame, keep: Materializer
) -> DataFrame:
    joined = join_lookup(deliveries, versions, ["source_file"])
    version = _version_at(col("delivered_at")).alias("version")
    return _count_copies(joined.select(*_RECORD_KEYS, version), keep)


def _merge_version_ranges(counts: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge consecutive versions with equal ``copies`` into ranges (gaps and islands).

    Each window partition holds at most one row per version.
    """
    version_window = Window.partitionBy(*_RECORD_KEYS, "copies").orderBy("version")
    islands = counts.withColumn(
        "run", col("version") - row_number().over(version_window)
    )
    ranges = islands.groupBy(*_RECORD_KEYS, "copies", "run").agg(
        F.min("version").alias("first"), F.max("version").alias("last")
    )
    return join_lookup(ranges, versions, ["source_file"]).selectExpr(
        *_RECORD_KEYS,
        "copies",
        "get(times, first - 1) AS valid_from",
        "get(times, last) AS valid_to",
    )


def run_trip_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each trip record's validity history per file, across all deliveries."""
    history = RecordHistory(spark, new_work_folder(spark, "history"))
    history.load(read_raw(spark, data_dir))
    history.apply(read_deliveries(spark, data_dir))
    return history.read()
