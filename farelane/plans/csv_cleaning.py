"""Cleaning job: convert a folder of monthly CSV files to right-sized Parquet files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.cleaning import clean_trips, preview_parse
from farelane.session import worker_count
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.archive import restore_download_folder
from farelane.sources.csv_files import CSV_EXTENSIONS, Binding, read_trips_csv
from farelane.sources.folders import Folder
from farelane.sources.parquet import (
    read_clean_parquet,
    write_by_month,
    write_sized_parquet,
)
from farelane.sources.stored_files import list_files
from farelane.sources.workspace import new_work_folder

log = logging.getLogger(__name__)


def clean_csv_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    bind: Binding = "position",
    aliases: Mapping[str, str] | None = None,
    endings: tuple[str, ...] = CSV_EXTENSIONS,
    workers: int | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Clean the source CSV files, write them as a Parquet table, and return the written table.

    The job runs in a single pass with no shuffle. It first previews ten raw and parsed pickup
    times to surface timestamp format changes. The output file count depends on the input size and
    ``workers``, which defaults to the session's worker count. With ``by_month``, the table is
    partitioned by pickup month instead, which adds a shuffle here but enables partition pruning
    in every period report.
    """
    source_folder = Folder(spark, source)
    source_folder.require_apart_from(target)
    source_folder.refuse_half_written()

    raw_trips = read_trips_csv(spark, source, bind, aliases, endings)
    preview_parse(raw_trips, rules).show(truncate=60)
    trips = clean_trips(raw_trips, rules)
    if by_month:
        write_by_month(trips, target)
    else:
        source_files = list_files(source_folder).values()
        input_bytes = sum(
            file.size for file in source_files if file.name.endswith(endings)
        )
        max_files = write_sized_parquet(
            trips, target, input_bytes, workers or worker_count(spark)
        )
        log.info(
            "cleaned %d bytes of CSV into at most %d files in %s",
            input_bytes,
            max_files,
            target,
        )
    return read_clean_parquet(spark, target)


def run_clean_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the downloaded CSV files and write them as right-sized Parquet files."""
    work_dir = new_work_folder(spark, "cleaning")
    download_dir = restore_download_folder(spark, data_dir, work_dir)
    return clean_csv_to_parquet(spark, download_dir, f"{work_dir}/clean")


def run_read_trips_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded CSV files, mapping columns by position."""
    download_dir = restore_download_folder(
        spark, data_dir, new_work_folder(spark, "reading")
    )
    return read_trips_csv(spark, download_dir, bind="position")


def run_read_trips_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded trip files, mapping columns by each file's header."""
    download_dir = restore_download_folder(
        spark, data_dir, new_work_folder(spark, "reading")
    )
    return read_trips_csv(spark, download_dir, bind="name")
