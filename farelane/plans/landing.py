"""Ingestion job: copy the manifest's files from the download folder into the raw zone."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelane.functions.csv_text import is_blank
from farelane.sources.archive import read_manifest, restore_download_folder
from farelane.sources.byte_files import PART_BYTES, copy_files, compute_file_stats
from farelane.sources.folders import Folder
from farelane.sources.parquet import MIB
from farelane.sources.publishing import replacing
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.stored_files import StoredFile, list_files
from farelane.sources.text_files import read_lines
from farelane.sources.workspace import new_work_folder

log = logging.getLogger(__name__)


def land_raw_files(
    spark: SparkSession, source: str, manifest: Sequence[str], raw_zone: str
) -> DataFrame:
    """Replace the raw zone with the manifest's files and report via :func:`build_ingest_report`."""
    ingest_files(spark, source, manifest, raw_zone)
    return build_ingest_report(spark, source, manifest, raw_zone)


def land_compressed_files(
    spark: SparkSession, source: str, manifest: Sequence[str], raw_zone: str
) -> DataFrame:
    """Replace the raw zone with the manifest's files and report via :func:`build_content_report`."""
    ingest_files(spark, source, manifest, raw_zone)
    return build_content_report(spark, source, manifest, raw_zone)


def ingest_files(
    spark: SparkSession,
    source: str,
    manifest: Sequence[str],
    raw_zone: str,
    part_bytes: int = PART_BYTES,
) -> None:
    """Replace the raw zone with byte-for-byte copies of the manifest's files, of any name or type.

    Files are copied to a staging folder and verified before it replaces the raw zone, so an
    interrupted load leaves the previous one intact. Files that are missing or fail to copy are
    skipped without affecting the others. A previous load is never replaced by one with no files.
    """
    source_folder = Folder(spark, source)
    source_folder.require_apart_from(raw_zone)
    if not source_folder.exists():
        raise FileNotFoundError(f"the download folder {source} does not exist")
    files = list(_list_manifest_files(source_folder, manifest).values())
    with replacing(spark, raw_zone) as staging:
        failures = copy_files(spark, files, staging.uri, part_bytes)
        for name, reason in failures.items():
            log.warning("could not land %s: %s", name, reason)
        if len(failures) == len(files) and list_files(Folder(spark, raw_zone)):
            raise FileNotFoundError(
                f"{source} has none of the listed files whole; kept {raw_zone}"
            )


def build_ingest_report(
    spark: SparkSession, source: str, manifest: Sequence[str], raw_zone: str
) -> DataFrame:
    """Report each manifest file's status, source size and line count in the raw zone.

    The status is ``missing``, ``empty``, ``landed`` or ``failed``. The header and blank lines are
    not counted. For a corrupt compressed file, only lines that can be decompressed are counted.
    """
    statuses, landed_files = _compare_with_source(spark, source, manifest, raw_zone)
    lines = read_lines(spark, landed_files, ignoreCorruptFiles=True).filter(
        ~is_blank("line_text")
    )
    return statuses.join(
        lines.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        expr("if(landed_bytes = 0, 'empty', status)").alias("status"),
        col("source_bytes").alias("size_bytes"),
        F.round(col("source_bytes") / MIB, 1).alias("size_mib"),
        expr("if(status = 'missing', NULL, coalesce(count, 0))").alias("landed_lines"),
    )


def build_content_report(
    spark: SparkSession, source: str, manifest: Sequence[str], raw_zone: str
) -> DataFrame:
    """Report each manifest file's status, source and landed sizes, and content statistics.

    The statistics are the decompressed copy's byte count, line count and CRC-32. The status is
    ``landed``, ``missing`` or ``failed``; the last two have null metrics. The checksum is the one
    gzip stores, so it can be compared with a publisher's checksum.
    """
    statuses, landed_files = _compare_with_source(spark, source, manifest, raw_zone)
    statuses = statuses.withColumn(
        "source_bytes", expr("if(status = 'landed', source_bytes, NULL)")
    )
    return statuses.join(compute_file_stats(spark, landed_files), "file_name", "left")


def _compare_with_source(
    spark: SparkSession, source: str, manifest: Sequence[str], raw_zone: str
) -> tuple[DataFrame, list[StoredFile]]:
    """Return each manifest file's status and sizes, along with the list of landed files."""
    raw_folder = Folder(spark, raw_zone)
    raw_folder.require_finished()
    source_files = _list_manifest_files(Folder(spark, source), manifest)
    landed_files = _list_manifest_files(raw_folder, manifest)

    def build_status_row(name: str) -> tuple:
        if name not in source_files:
            return name, "missing", None, None
        if name not in landed_files:
            return name, "failed", source_files[name].size, None
        return name, "landed", source_files[name].size, landed_files[name].size

    schema = "file_name string, status string, source_bytes bigint, landed_bytes bigint"
    return create_small_dataframe(
        spark, map(build_status_row, dict.fromkeys(manifest)), schema
    ), [*landed_files.values()]


def _list_manifest_files(
    folder: Folder, manifest: Sequence[str]
) -> dict[str, StoredFile]:
    files = list_files(folder)
    return {name: files[name] for name in manifest if name in files}


def run_land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the manifest's files in a raw zone and return the ingest report."""
    work_dir = new_work_folder(spark, "landing")
    download_dir = restore_download_folder(spark, data_dir, work_dir)
    return land_raw_files(
        spark, download_dir, read_manifest(spark, data_dir), f"{work_dir}/raw"
    )
