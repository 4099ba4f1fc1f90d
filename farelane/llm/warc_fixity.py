"""Fixity audit of replicated WARC archives using Merkle trees.

    trees = build_trees(spark, {"primary": "hdfs://...", "mirror": "s3://..."})
    files = compare_roots(trees)
    damage = locate_damage(trees)

Every record is hashed once. A leaf hashes the records that start in one byte range, an internal
node hashes its children in offset order, and each file has one root per replica. Replicas are
compared top-down, descending only into mismatched nodes. Only mismatched records are reread to
determine which copy is damaged.

Tasks read file sections through Arrow filesystems, so a large file is split across many tasks.
Folders can be local or mounted paths, or ``hdfs://``, ``s3://``, ``gs://`` and ``abfs://`` URIs.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.warc_records import Inspection, hash_records, inspect_record
from farelane.sources.byte_files import resolve_filesystem
from farelane.sources.shipping import ship_library
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import materialize

_RECORD_FIELDS = {
    "replica": pa.string(),
    "file": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "digest": pa.binary(),
}
_RECORD_SCHEMA = pa.schema(_RECORD_FIELDS)
_INSPECTION_SCHEMA = pa.schema(
    _RECORD_FIELDS | dict.fromkeys(Inspection._fields, pa.string())
)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for all files in all replicas, with one materialized table per level.

    ``levels[0]`` holds the records and ``levels[-1]`` the roots. Each has ``replica``, ``file``,
    ``offset`` and ``digest``. A node of ``levels[i + 1]`` spans ``spans[i]`` bytes from its offset.
    """

    replicas: dict[str, str]
    levels: list[DataFrame]
    spans: list[int]


def build_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fanout: int = 16,
    section_bytes: int = 2**26,
) -> MerkleTrees:
    """Build Merkle trees for all ``*.warc`` and ``*.warc.gz`` files under each replica's folder.

    Files are listed recursively and matched by relative path. A zero-byte file has one empty
    record. A missing folder raises an error. Only the file listings pass through the driver.
    """
    if len(replicas) < 2 or fanout < 2 or min(range_bytes, section_bytes) < 1:
        raise ValueError(
            "an audit needs two replicas, a fanout of at least 2 and positive sizes"
        )
    ship_library(spark)
    folders = dict(replicas)
    listing = [
        (name, *file)
        for name, folder in folders.items()
        for file in _list_archives(folder)
    ]
    sizes = [size for _, _, size in listing]
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(section_bytes))
    sections = create_small_dataframe(
        spark, listing, "replica string, file string, size long"
    )
    sections = sections.select("replica", "file", explode(starts).alias("start"))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(sum(sizes) / section_bytes)
    )
    records = sections.repartition(num_tasks).mapInArrow(
        lambda batches: _hash_sections(batches, folders, section_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )

    levels, spans = [materialize(records)], []
    while not spans or spans[-1] < max(sizes, default=0):
        spans.append(range_bytes * fanout ** len(spans))
        levels.append(materialize(_build_parent_level(levels[-1], spans[-1])))
    return MerkleTrees(folders, levels, spans)


def compare_roots(trees: MerkleTrees) -> DataFrame:
    """Return each ``file`` with its ``roots`` by replica and ``intact`` (all replicas match)."""
    roots = collect_list(struct("replica", lower(F.hex("digest"))))
    return (
        trees.levels[-1]
        .groupBy("file")
        .agg(
            map_from_entries(sort_array(roots)).alias("roots"),
            _replicas_match(trees).alias("intact"),
        )
    )


def locate_damage(trees: MerkleTrees) -> DataFrame:
    """Return one row per ``replica`` for each ``file`` and ``offset`` where the replicas differ.

    ``record_id`` and ``target_uri`` come from the best copy, and ``length`` from the row's own
    replica. ``status`` is one of:

    - ``intact``: the record is valid and matches a majority of the valid copies;
    - ``diverged``: it is valid but does not match a majority of the valid copies;
    - ``corrupt``: it fails its gzip checksum, declared length or block digest check;
    - ``stray_bytes``: it is valid but has trailing bytes that are not a record;
    - ``missing``: no record starts here, because it or the file is lost, or offsets have shifted.

    Identical replicas produce no rows, even if they all have the same corruption.
    """
    mismatches = _find_mismatched_nodes(trees.levels[-1], trees)
    for level, span in zip(trees.levels[-2::-1], trees.spans[::-1], strict=True):
        parents = mismatches.withColumnRenamed("offset", "parent")
        children = level.withColumn("parent", _parent_offset(span))
        mismatches = _find_mismatched_nodes(
            children.join(parents, ["file", "parent"], "semi"), trees
        )

    folders, keys = trees.replicas, ["file", "offset"]
    mismatched_records = trees.levels[0].join(mismatches, keys, "semi")
    inspected = mismatched_records.mapInArrow(
        lambda batches: _inspect_records(batches, folders),
        from_arrow_schema(_INSPECTION_SCHEMA),
    )
    expected = mismatches.withColumn("replica", explode(lit(list(folders))))
    copies = expected.join(inspected, [*keys, "replica"], "left")

    # Each window partition holds at most one row per replica.
    is_valid = col("condition") == "sound"
    record_window = Window.partitionBy(keys)
    votes = count_if(is_valid).over(Window.partitionBy(*keys, "digest"))
    has_majority = 2 * votes > count_if(is_valid).over(record_window)
    status = when(is_valid & has_majority, "intact").when(is_valid, "diverged")
    copies = copies.withColumn("status", coalesce(status, "condition", lit("missing")))
    best_copy = F.max(
        struct(col("status") == "intact", is_valid, "record_id", "target_uri")
    )
    report = copies.withColumn("best", best_copy.over(record_window))
    return report.select(
        *keys, "replica", "status", "length", "best.record_id", "best.target_uri"
    )


def _list_archives(folder: str) -> list[tuple[str, int]]:
    filesystem, path = resolve_filesystem(folder)
    return [
        (entry.path.removeprefix(f"{path}/"), entry.size)
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
    ]


def _parent_offset(span: int) -> Column:
    return col("offset") - col("offset") % span


def _build_parent_level(children: DataFrame, span: int) -> DataFrame:
    """Hash nodes into parents. Group size is bounded by the fanout or, for records, range size."""
    ordered = sort_array(collect_list(struct("offset", "digest")))
    parts = transform(
        ordered, lambda child: concat_ws(":", child.offset, F.hex(child.digest))
    )
    # Include the span in the hash so that nodes from different levels cannot be confused.
    digest = unhex(sha2(concat_ws(" ", lit(span), parts), 256)).alias("digest")
    return children.groupBy(
        "replica", "file", _parent_offset(span).alias("offset")
    ).agg(digest)


def _replicas_match(trees: MerkleTrees) -> Column:
    return (count("*") == len(trees.replicas)) & (F.min("digest") == F.max("digest"))


def _find_mismatched_nodes(nodes: DataFrame, trees: MerkleTrees) -> DataFrame:
    compared = nodes.groupBy("file", "offset").agg(
        _replicas_match(trees).alias("agree")
    )
    return materialize(compared.where("NOT agree").drop("agree"))


def _iter_rows_with_files(
    batches: Iterator[pa.RecordBatch], folders: Mapping[str, str]
) -> Iterator[tuple[dict, pa.NativeFile, bool]]:
    """Yield each row with an open handle to its file and whether the file is gzipped."""
    locations = {
        replica: resolve_filesystem(folder) for replica, folder in folders.items()
    }
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = locations[row["replica"]]
            with filesystem.open_input_file(f"{path}/{row['file']}") as file:
                yield row, file, row["file"].endswith(".gz")


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _hash_sections(
    batches: Iterator[pa.RecordBatch], folders: Mapping[str, str], section_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        row | {"offset": offset, "length": length, "digest": digest}
        for row, file, gzipped in _iter_rows_with_files(batches, folders)
        for offset, length, digest in hash_records(
            file, gzipped, row["start"], row["start"] + section_bytes
        )
    )
    return _to_record_batches(records, _RECORD_SCHEMA)


def _inspect_records(
    batches: Iterator[pa.RecordBatch], folders: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    inspected = (
        row | inspect_record(file, gzipped, row["offset"], row["length"])._asdict()
        for row, file, gzipped in _iter_rows_with_files(batches, folders)
    )
    return _to_record_batches(inspected, _INSPECTION_SCHEMA)
