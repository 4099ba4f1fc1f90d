"""Read and write Parquet tables."""

import logging
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from farelane.schema import CLEAN_SCHEMA
from farelane.session import with_session_conf
from farelane.sources.folders import Folder, escape_glob

log = logging.getLogger(__name__)

MIB = 2**20
TARGET_FILE_BYTES = 256 * MIB

ROWS_SUBFOLDER = "rows"

_TASKS_PER_PARTITION = 8

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer whose tasks write directly to one open file per partition.

    By default, a task buffers all its rows uncompressed to sort them by partition. Once it reaches
    the concurrent writer limit, it still sorts the remaining rows, spilling as needed.
    """
    return with_session_conf(df, _CONCURRENT_WRITERS_CONF).write.partitionBy(*columns)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Overwrite the entire table, removing all existing partitions.

    There is no shuffle, so each task writes a file to every partition it has rows for.
    """
    _overwrite(df, path, partition_by, "static", compression)


def write_by_month(trips: DataFrame, path: str) -> None:
    """Overwrite a table of clean trips, partitioned by pickup month.

    Late-arriving trips and bad timestamps give every task a few rows from many months, so the data
    is first rebalanced by month to avoid small files.
    """
    write_parquet(rebalance_by(trips, "year", "month"), path, ["year", "month"])


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance the data so that a write partitioned by ``columns`` yields few, well-sized files.

    Salting always spreads each partition across a few tasks, and adaptive query execution splits
    those further based on their size.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % _TASKS_PER_PARTITION)
    return salted_df.hint("rebalance", *columns, "_salt").drop("_salt")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema, which also works for an empty table with no files."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table and return a DataFrame that reads it back."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def read_clean_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read clean trips, unpartitioned or partitioned by month or file; raise if incomplete."""
    folder = table_folder(spark, path)
    # A streaming sink never gets a _SUCCESS marker, but its log lists only committed files.
    if not folder.exists("_spark_metadata"):
        folder.require_finished()
    return read_parquet(spark, folder.path, CLEAN_SCHEMA).select(*CLEAN_SCHEMA.names)


def table_folder(spark: SparkSession, path: str) -> Folder:
    """Return a table's data folder: its root, or :data:`ROWS_SUBFOLDER` if it has side tables."""
    folder = Folder(spark, path)
    return (
        Folder(spark, f"{folder.path}/{ROWS_SUBFOLDER}")
        if folder.exists(ROWS_SUBFOLDER)
        else folder
    )


def planned_files(
    input_bytes: int,
    workers: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 2,
) -> int:
    """Plan one file per ``target_bytes`` of input, rounded up to a multiple of ``workers``."""
    if workers < 1:
        raise ValueError(f"workers must be at least 1, got {workers}")
    num_files = max(min_files, input_bytes // target_bytes)
    return num_files + -num_files % workers


def write_sized_parquet(
    df: DataFrame,
    path: str,
    input_bytes: int,
    workers: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Overwrite the table with at most :func:`planned_files` files and return the limit used."""
    return write_with_fallback(
        df, path, planned_files(input_bytes, workers, target_bytes)
    )


def write_with_fallback(df: DataFrame, path: str, max_files: int) -> int:
    """Overwrite the table, coalescing to at most ``max_files`` files, and return the limit used.

    A failed write is retried once with half as many files, which halves the number of concurrent
    writers the storage must handle. A second failure is raised.
    """
    try:
        write_parquet(df.coalesce(max_files), path)
    except (Py4JJavaError, PySparkException, OSError):
        max_files = max(1, max_files // 2)
        log.warning(
            "writing %s failed; trying again with %d files",
            path,
            max_files,
            exc_info=True,
        )
        write_parquet(df.coalesce(max_files), path)
    return max_files


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite the listed partitions with ``df``, leaving other partitions untouched.

    The values must be valid in a folder name without escaping. Dynamic partition overwrite only
    replaces partitions that receive rows, so any that retain their old files are emptied afterwards.
    """
    table = Folder(df.sparkSession, path)
    partitions = [f"{column}={value}" for value in values]
    old_files = {name: table.data_files(".parquet", name) for name in partitions}
    _overwrite(df, path, [column], "dynamic")
    for name, files in old_files.items():
        if files and table.exists(f"{name}/{files[0].name}"):
            write_parquet(df.drop(column).limit(0), f"{path}/{name}")


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: str,
    compression: str = "snappy",
) -> None:
    writer = partitioned_writer(df, partition_by) if partition_by else df.write
    writer = writer.options(partitionOverwriteMode=scope, compression=compression)
    writer.parquet(path, mode="overwrite")
