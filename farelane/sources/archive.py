"""Restore the publisher's download folder from its archived file and line tables."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.sources.dataset import read_table
from farelane.sources.text_files import write_text_files

# Target output size per task: about 100 MB of trip records.
LINES_PER_PART = 1_000_000


def restore_files(
    files: DataFrame,
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int = LINES_PER_PART,
    compressed_files: Collection[str] = (),
) -> None:
    """Restore each archived file by writing its header, then its lines in ``line_id`` order.

    Files without a header are written empty. Lines are range-partitioned evenly, with at least
    one partition per task slot, so a single large file does not cause skew. Files named in
    ``compressed_files`` are gzipped.
    """
    # Safe to collect: one row per file.
    has_header_by_file = dict(
        files.selectExpr("file_name", "header_line IS NOT NULL").collect()
    )
    headers = files.selectExpr(
        "file_name", "bigint(NULL) AS position", "header_line AS line_text"
    )
    data_lines = lines.selectExpr("file_name", "line_id AS position", "line_text")
    content = headers.unionByName(data_lines).filter(
        col("file_name").isin(
            [name for name, has_header in has_header_by_file.items() if has_header]
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(lines.count() / lines_per_part), parallelism)
    partitioned_lines = content.repartitionByRange(
        num_partitions, "file_name", "position"
    )
    write_text_files(
        partitioned_lines, has_header_by_file, output_dir, compressed_files
    )


def restore_download_folder(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Restore a dataset's download folder under ``work_dir`` and return its path."""
    download_dir = f"{work_dir}/download"
    files = read_table(spark, data_dir, "source_files")
    restore_files(files, read_table(spark, data_dir, "source_lines"), download_dir)
    return download_dir


def read_manifest(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted file names in the dataset's load manifest."""
    return sorted(
        row.file_name for row in read_table(spark, data_dir, "load_manifest").collect()
    )
