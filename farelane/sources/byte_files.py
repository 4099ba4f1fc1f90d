"""Distributed byte-for-byte file copies and file statistics.

Spark's readers and writers are record-oriented: they decompress files, strip byte order marks and
add line terminators. Tasks therefore use Arrow filesystems, which support mounted paths and
``hdfs://``, ``s3://``, ``gs://`` and ``abfs://`` URIs.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.session import run_in_parallel
from farelane.sources.folders import STAGING_PREFIX, WorkFolder
from farelane.sources.shipping import ship_library
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.stored_files import (
    HEAD_PART,
    StoredFile,
    compression_extension,
    can_store_as_plain_file,
    parts_folder,
)

PART_BYTES = 2**30

_PARTS_PER_TASK = 4
_CHUNK_BYTES = 2**22
_LINE_SEARCH_BYTES = 2**16
_CRC32_POLYNOMIAL = 0xEDB88320

_COPY_PLAN_SCHEMA = (
    "file_name string, source string, size long, start long, end long, target string"
)
_FILE_STATS_SCHEMA = (
    "file_name string, content_bytes long, line_count long, content_crc32 long"
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an unescaped, Spark-style URI."""
    scheme, separator, remainder = uri.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), (remainder or uri.removeprefix("file:")).rstrip(
            "/"
        )
    host, _, path = remainder.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}".rstrip("/")


def copy_files(
    spark: SparkSession,
    files: Sequence[StoredFile],
    target_dir: str,
    part_bytes: int = PART_BYTES,
) -> dict[str, str]:
    """Copy files to ``target_dir``, verify each by reading it back, and return errors by file name.

    Uncompressed files are split at line boundaries into parts of about ``part_bytes``, each copied
    by a single task. Compressed parts are not splittable, so they are copied whole. A file is
    committed to the target only after all its parts are verified.
    """
    staging = WorkFolder(spark, target_dir, STAGING_PREFIX)
    plans = {file.name: _plan_copies(file, staging.path, part_bytes) for file in files}
    copies = [copy for plan in plans.values() for copy in plan]
    part_results = _map_on_executors(
        spark,
        copies,
        _COPY_PLAN_SCHEMA,
        _copy_part,
        "file_name string, size long, error string",
    )
    # Safe to collect: one row per file.
    file_results = (
        part_results.groupBy("file_name").agg(F.sum("size"), F.min("error")).collect()
    )
    expected_sizes = {file.name: file.size for file in files}
    failures = {
        name: error or f"{size} bytes were copied, not {expected_sizes[name]}"
        for name, size, error in file_results
        if error or size != expected_sizes[name]
    }

    def commit_file(file: StoredFile) -> None:
        parts_dir = parts_folder(file.name)
        extension = compression_extension(file.parts[0].name)
        if len(plans[file.name]) == 1 and can_store_as_plain_file(file.name, extension):
            staging.move(
                f"{parts_dir}/{HEAD_PART}{extension}", f"{target_dir}/{file.name}"
            )
        else:
            staging.move(parts_dir, f"{target_dir}/{parts_dir}")

    run_in_parallel(
        spark, commit_file, [file for file in files if file.name not in failures]
    )
    staging.remove()
    return failures


def compute_file_stats(spark: SparkSession, files: Iterable[StoredFile]) -> DataFrame:
    """Compute ``content_bytes``, ``line_count`` (line feeds) and ``content_crc32`` for each file.

    Statistics describe the decompressed content. All three are null if decompression fails.
    """
    parts = [
        (file.name, part_index, f"{file.folder}/{part.name}")
        for file in files
        for part_index, part in enumerate(file.parts)
    ]
    input_schema = "file_name string, part long, path string"
    part_stats = _map_on_executors(
        spark,
        parts,
        input_schema,
        _compute_part_stats,
        f"{_FILE_STATS_SCHEMA}, part long",
    )
    return part_stats.groupBy("file_name").applyInArrow(
        _merge_part_stats, _FILE_STATS_SCHEMA
    )


def combine_crc32(crc1: int, crc2: int, len2: int) -> int:
    """Return the CRC-32 of two concatenated blocks, where the second is ``len2`` bytes long.

    Computes ``crc1 * x^(8 * len2) + crc2`` over GF(2), modulo the CRC-32 polynomial.
    """
    power = 1 << (31 - 8)
    while len2:
        if len2 & 1:
            crc1 = _gf2_multiply(crc1, power)
        power = _gf2_multiply(power, power)
        len2 = len2 >> 1
    return crc1 ^ crc2


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two GF(2) polynomials modulo the CRC-32 polynomial. The highest bit is x^0."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = right >> 1 ^ (_CRC32_POLYNOMIAL if right & 1 else 0)
    return product


def _map_on_executors(
    spark: SparkSession,
    rows: list[tuple],
    input_schema: str,
    func: Callable[[dict], dict],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each row, distributing the rows across all task slots."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [row | func(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(1, min(len(rows), parallelism), len(rows) // _PARTS_PER_TASK)
    return (
        create_small_dataframe(spark, rows, input_schema)
        .repartition(num_tasks)
        .mapInArrow(map_batches, output_schema)
    )


def _plan_copies(file: StoredFile, staging_dir: str, part_bytes: int) -> list[tuple]:
    copies = []
    for part in file.parts:
        extension = compression_extension(part.name)
        num_splits = 1 if extension else max(1, math.ceil(part.size / part_bytes))
        for start, end in pairwise(
            part.size * i // num_splits for i in range(num_splits + 1)
        ):
            part_name = f"part-{len(copies):05}" if copies else HEAD_PART
            target = f"{staging_dir}/{parts_folder(file.name)}/{part_name}{extension}"
            copies.append(
                (file.name, f"{file.folder}/{part.name}", part.size, start, end, target)
            )
    return copies


def _copy_part(copy: dict) -> dict:
    """Copy and verify one part. Each attempt uses its own hidden temp file, so retries are safe."""
    source_fs, source_path = resolve_filesystem(copy["source"])
    target_fs, target_path = resolve_filesystem(copy["target"])
    target_dir = target_path.rpartition("/")[0]
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
    try:
        target_fs.create_dir(target_dir)
        with source_fs.open_input_file(source_path) as source:
            if source.size() != copy["size"]:
                raise OSError("the file has changed since it was listed")
            start, end = (
                _find_next_line_start(source, copy[key]) for key in ("start", "end")
            )
            with target_fs.open_output_stream(temp_path, compression=None) as output:
                source_stats = _compute_stream_stats(
                    source.get_stream(start, end - start), output.write
                )
        with target_fs.open_input_stream(temp_path, compression=None) as temp_file:
            if _compute_stream_stats(temp_file) != source_stats:
                raise OSError("the copy differs from its source")
        target_fs.move(temp_path, target_path)
    except OSError as error:
        return {"size": 0, "error": str(error)}
    return {"size": source_stats["content_bytes"], "error": None}


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset in (0, file.size()):
        return offset
    for chunk_start in range(offset - 1, file.size(), _LINE_SEARCH_BYTES):
        if (
            newline_index := file.read_at(_LINE_SEARCH_BYTES, chunk_start).find(b"\n")
        ) >= 0:
            return chunk_start + newline_index + 1
    return file.size()


def _compute_stream_stats(
    stream: pa.NativeFile, on_chunk: Callable[[bytes], object] = len
) -> dict:
    size = line_count = checksum = 0
    while chunk := stream.read(_CHUNK_BYTES):
        on_chunk(chunk)
        size = size + len(chunk)
        line_count = line_count + chunk.count(b"\n")
        checksum = zlib.crc32(chunk, checksum)
    return {"content_bytes": size, "line_count": line_count, "content_crc32": checksum}


def _compute_part_stats(part: dict) -> dict:
    filesystem, path = resolve_filesystem(part["path"])
    with filesystem.open_input_stream(path, compression="detect") as stream:
        try:
            return _compute_stream_stats(stream)
        except OSError:
            if not compression_extension(path):
                raise
            return {}


def _merge_part_stats(parts: pa.Table) -> pa.Table:
    first_row = parts.slice(0, 1).drop_columns("part")
    totals = {"file_name": first_row["file_name"][0].as_py()}
    if not parts["content_bytes"].null_count:
        checksum = 0
        for part in parts.sort_by("part").to_pylist():
            checksum = combine_crc32(
                checksum, part["content_crc32"], part["content_bytes"]
            )
        totals |= {
            name: sum(parts[name].to_pylist())
            for name in ("content_bytes", "line_count")
        }
        totals["content_crc32"] = checksum
    return pa.Table.from_pylist([totals], first_row.schema)
