"""Jobs that write clean trips: partitioned by month, enriched with zone names, or compacted."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelane.functions.labels import file_key
from farelane.operators.joins import join_lookup
from farelane.operators.years import sum_or_zero
from farelane.operators.zones import with_zone_names
from farelane.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ROUTE_KEYS
from farelane.session import run_in_parallel
from farelane.sources.dataset import read_trips, read_zones
from farelane.sources.folders import Folder, escape_glob
from farelane.sources.parquet import (
    TARGET_FILE_BYTES,
    planned_files,
    read_parquet,
    store,
    table_folder,
    write_by_month,
    write_parquet,
    write_with_fallback,
)
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import materialize, new_work_folder

_COMPACTION_REPORT_SCHEMA = """
    input_bytes bigint, planned_files int, files_written int,
    trip_count bigint, passenger_sum bigint, distance_sum double
"""


def write_month_partitions(trips: DataFrame, path: str) -> DataFrame:
    """Write clean trips partitioned by pickup month and return statistics for each partition.

    Partition pruning lets a period report on this table scan only the months it covers.
    """
    write_by_month(trips.select(*CLEAN_COLUMNS), path)
    stored = read_parquet(trips.sparkSession, path, CLEAN_SCHEMA)
    return stored.groupBy("year", "month").agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passenger_sum"),
        F.sum("trip_distance").alias("distance_sum"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )


def write_enriched_trips(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Write each trip's main measures with its pickup and dropoff zone names, and read them back."""
    measures = trips.select(
        "pickup_ts", *ROUTE_KEYS, "passenger_count", "trip_distance", "total_amount"
    )
    return store(with_zone_names(measures, zones, "pickup", "dropoff"), path)


def compact_trip_files(
    spark: SparkSession,
    source: str,
    target: str,
    workers: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Compact small trip files into fewer large ones and return a single-row report.

    The source is left unchanged for its owner to delete. The job fails unless source and target
    have the same row count and the same checksum over all columns. Monthly partitioning is
    preserved, with the planned files allocated by row count and at least one per month.
    """
    Folder(spark, source).require_apart_from(target)
    source_folder = table_folder(spark, source)
    source_folder.require_finished()
    schema = schema or spark.read.parquet(escape_glob(source_folder.path)).schema
    input_bytes = sum(file.size for file in source_folder.table_files(".parquet"))
    num_files = planned_files(input_bytes, workers, target_bytes)

    trips = read_parquet(spark, source_folder.path, schema)
    if any(entry.name.startswith("year=") for entry in source_folder.entries()):
        _write_sized_months(trips, target, num_files)
    else:
        write_with_fallback(trips, target, num_files)
    before, after = run_in_parallel(
        spark, _compute_control_totals, [trips, read_parquet(spark, target, schema)]
    )
    if (before.trips, before.checksum) != (after.trips, after.checksum):
        raise RuntimeError(f"the rows in {target} differ from those in {source}")

    files_written = len(Folder(spark, target).table_files(".parquet"))
    metrics = (
        input_bytes,
        num_files,
        files_written,
        after.trips,
        after.passengers,
        after.miles,
    )
    return create_small_dataframe(spark, [metrics], _COMPACTION_REPORT_SCHEMA)


def _write_sized_months(trips: DataFrame, path: str, num_files: int) -> None:
    month_cols = ["year", "month"]
    counts = materialize(trips.groupBy(month_cols).count())
    total_rows = counts.agg(F.sum("count")).first()[0]
    files_per_month = counts.select(
        *month_cols, ceil(col("count") * num_files / total_rows).alias("_files")
    )
    salt = pmod(xxhash64(spark_partition_id(), *trips.columns), "_files")
    repartitioned = join_lookup(trips, files_per_month, month_cols).repartition(
        num_files, *month_cols, salt
    )
    write_parquet(repartitioned.drop("_files"), path, month_cols)


def _compute_control_totals(trips: DataFrame) -> Row:
    # Truncate row hashes to 20 bits so their sum does not overflow a long for trillions of rows.
    row_hash = xxhash64(*trips.columns)
    return trips.agg(
        count("*").alias("trips"),
        struct(bit_xor(row_hash), F.sum(shiftright(row_hash, 44))).alias("checksum"),
        sum_or_zero("passenger_count").alias("passengers"),
        sum_or_zero("trip_distance").alias("miles"),
    ).first()


def run_write_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips partitioned by pickup month and list the partitions."""
    return write_month_partitions(
        read_trips(spark, data_dir), new_work_folder(spark, "by-month")
    )


def run_enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every clean trip with the borough, zone name and service zone of its pickup and dropoff."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return write_enriched_trips(trips, zones, new_work_folder(spark, "enriched"))


def run_compact_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips partitioned by source file, as monthly loads do, then compact them."""
    work_dir = new_work_folder(spark, "compaction")
    trips = read_trips(spark, data_dir, keep=["source_file"])
    keyed = trips.select(*CLEAN_COLUMNS, file_key("source_file").alias("file_key"))
    by_file = store(keyed, f"{work_dir}/by-file", partition_by=["file_key"])
    return compact_trip_files(
        spark, f"{work_dir}/by-file", f"{work_dir}/compact", schema=by_file.schema
    )
