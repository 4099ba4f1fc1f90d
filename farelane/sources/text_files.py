"""Read and write named text files line by line, splitting each file across tasks."""

import gzip
import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, sha1, when

from farelane.operators.cleaning import with_column_no_pushdown
from farelane.session import run_in_parallel
from farelane.sources.byte_files import copy_files
from farelane.sources.folders import (
    STAGING_PREFIX,
    FILE_STREAM_OPTIONS,
    Folder,
    WorkFolder,
    escape_glob,
)
from farelane.sources.shipping import ship_library
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.stored_files import (
    HEAD_PART,
    PART_GLOB,
    PARTS_COLUMN,
    StoredFile,
    list_files,
    can_store_as_plain_file,
    parse_parts_folder,
    list_ordered_parts,
    parts_folder,
)
from farelane.sources.workspace import new_work_folder

_LINES_SCHEMA = "file_name string, line_text string"

# Spark percent-encodes a row's source path, on top of the escaping in partition folder names.
_URL_DECODE = "url_decode(replace({}, '+', '%2B'))".format
_LEAF_NAME = "_metadata.file_name"
_SUBFOLDER = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
_PARTITION_VALUE = f"substr({_SUBFOLDER}, {len(PARTS_COLUMN) + 2})"
_IS_PLAIN_FILE = f"NOT startswith({_SUBFOLDER}, '{PARTS_COLUMN}=')"
_FILE_NAME = f"""
    CASE WHEN contains(_metadata.file_path, '%')
         THEN if({_IS_PLAIN_FILE}, {_URL_DECODE(_LEAF_NAME)}, {_URL_DECODE(_URL_DECODE(_PARTITION_VALUE))})
         ELSE if({_IS_PLAIN_FILE}, {_LEAF_NAME}, {_PARTITION_VALUE}) END
"""
_IN_FIRST_SPLIT = f"_metadata.file_block_start = 0 AND ({_LEAF_NAME} LIKE '{HEAD_PART}%' OR {_IS_PLAIN_FILE})"

# With more files than this, a scan's generated code becomes too large to compile efficiently.
_FILES_PER_SCAN = 32

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_PARTITION = 2**33


def prepare_readable_files(
    folder: Folder, name_filter: Callable[[str], bool]
) -> list[StoredFile]:
    """Return the files matching ``name_filter``, staging copies of any that Spark cannot read."""
    files = [file for name, file in list_files(folder).items() if name_filter(name)]
    if unreadable := [file for file in files if not file.is_readable]:
        staging = Folder(folder.spark, new_work_folder(folder.spark, "staged"))
        if failures := copy_files(folder.spark, unreadable, staging.uri):
            raise OSError(f"cannot read all files in {folder.path}: {failures}")
        staged_files = list_files(staging)
        return [staged_files.get(file.name, file) for file in files]
    return files


def read_headers(
    spark: SparkSession, files: Sequence[StoredFile]
) -> dict[str, str | None]:
    """Map each readable file's name to its header line, or to None if the file is empty."""

    def read_header(file: StoredFile) -> tuple[str, str | None]:
        folder = Folder(spark, file.folder)
        first_part = file.parts[0]
        return file.name, (
            folder.first_line(first_part.name) if first_part.size else None
        )

    return dict(run_in_parallel(spark, read_header, files))


def read_lines(
    spark: SparkSession, files: Sequence[StoredFile], **options: bool
) -> DataFrame:
    """Load readable files as ``file_name`` and ``line_text`` rows, skipping each file's header.

    The header is dropped by position, regardless of its content, so identical lines are kept.
    """

    def scan_files(chunk: Sequence[StoredFile]) -> DataFrame:
        paths = [escape_glob(file.path) for file in chunk]
        text_df = spark.read.options(recursiveFileLookup=True, **options).text(paths)
        lines_df = text_df.selectExpr(
            f"{_FILE_NAME} AS file_name",
            "value AS line_text",
            f"{_IN_FIRST_SPLIT} AS early",
        )
        file_index = array_position(
            lit([file.name for file in chunk]), col("file_name")
        )
        indexed_df = with_column_no_pushdown(
            lines_df, "opened", when(col("early"), file_index)
        )
        return indexed_df.filter(~_is_first_line(len(chunk))).select(
            "file_name", "line_text"
        )

    offsets = range(0, len(files), _FILES_PER_SCAN)
    scans = [scan_files(files[offset : offset + _FILES_PER_SCAN]) for offset in offsets]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else create_small_dataframe(spark, [], _LINES_SCHEMA)
    )


def stream_lines(
    spark: SparkSession, path: str, endings: tuple[str, ...], **options: str | int
) -> DataFrame:
    """Stream lines like :func:`read_lines`, from files under ``path`` with a suffix in ``endings``.

    A stream cannot read a plain file whose name starts with ``_`` or ``.`` or contains a colon, so
    this raises if the folder contains one. The landing step stores such files in a layout that
    streams can read.
    """
    files = list_files(Folder(spark, path))
    if unreadable := [
        name for name in files if name.endswith(endings) and not files[name].is_readable
    ]:
        raise ValueError(
            f"a stream cannot open {unreadable} in {path}; rename or land them first"
        )
    ship_library(spark)
    patterns = ",".join(
        [f"{HEAD_PART}*", PART_GLOB, *(f"*{suffix}" for suffix in endings)]
    )
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS, **options)
    text_df = reader.text(path, pathGlobFilter=f"{{{patterns}}}")
    lines_df = text_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    return lines_df.mapInArrow(
        lambda batches: _skip_header_lines(batches, endings), _LINES_SCHEMA
    )


def write_text_files(
    lines_df: DataFrame,
    file_names: Iterable[str],
    path: str,
    gzip_names: Collection[str] = (),
) -> None:
    """Write one file per name to a new folder, creating an empty file for names with no lines.

    ``lines_df`` has ``file_name``, ``line_text`` and ``position`` columns, and must be
    range-partitioned by name and position. Tasks write their part files in place; the driver
    renames only the first part of each file. Files listed in ``gzip_names`` are gzipped.
    """
    folder = Folder(lines_df.sparkSession, path)
    staging = WorkFolder(folder.spark, folder.path, STAGING_PREFIX)
    keyed_df = lines_df.withColumn(PARTS_COLUMN, sha1("file_name"))
    sorted_df = keyed_df.sortWithinPartitions(PARTS_COLUMN, "position")
    is_compressed = col("file_name").isin(list(gzip_names))
    for codec, condition in {"none": ~is_compressed, "gzip": is_compressed}.items():
        if codec == "none" or gzip_names:
            writer = sorted_df.filter(condition).select(PARTS_COLUMN, "line_text").write
            writer.partitionBy(PARTS_COLUMN).mode("append").text(
                staging.path, compression=codec
            )

    def commit_file(name: str) -> None:
        partition = f"{PARTS_COLUMN}={hashlib.sha1(name.encode()).hexdigest()}"
        extension = ".gz" if name in gzip_names else ""
        head_path = f"{partition}/{HEAD_PART}{extension}"
        parts = list_ordered_parts(staging, partition)
        if parts:
            staging.move(f"{partition}/{parts[0].name}", f"{staging.path}/{head_path}")
        else:
            staging.write_bytes(
                head_path, gzip.compress(b"", mtime=0) if extension else b""
            )
        if len(parts) <= 1 and can_store_as_plain_file(name, extension):
            staging.move(head_path, f"{folder.path}/{name}")
        else:
            staging.move(partition, f"{folder.path}/{parts_folder(name)}")

    run_in_parallel(folder.spark, commit_file, file_names)
    staging.remove()
    folder.mark_finished()


def _is_first_line(num_files: int) -> Column:
    """Flag each file's first line, using one row counter per file index in ``opened``.

    Text scans have no line numbers. Each ``monotonically_increasing_id()`` call counts only the
    rows that reach its CASE branch, and restarts in each partition.
    """
    branches = (
        f"WHEN {n} THEN monotonically_increasing_id()" for n in range(1, num_files + 1)
    )
    return expr(f"CASE opened {' '.join(branches)} END % {_ROWS_PER_PARTITION} <=> 0")


def _skip_header_lines(
    batches: Iterator[pa.RecordBatch], endings: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Drop headers, detected by a change of file or split because streams cannot number rows."""
    prev_split = None
    for batch in batches:
        path_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        split_offsets = batch["file_block_start"].to_numpy()
        boundaries = np.flatnonzero(np.diff(path_ids) | np.diff(split_offsets)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            split = batch["file_path"][start].as_py(), split_offsets[start]
            *_, subfolder, leaf_name = map(unquote, split[0].split("/"))
            multipart_name = parse_parts_folder(subfolder)
            has_header = split[1] == 0 and (
                not multipart_name or leaf_name.startswith(HEAD_PART)
            )
            lines = batch["value"][start + (has_header and split != prev_split) : end]
            prev_split = split
            if (name := multipart_name or leaf_name).endswith(endings):
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(lines)), "line_text": lines}
                )
