"""Readers for folders of monthly CSV files.

The first line of a file is always treated as its header.
Malformed lines are kept. Extra fields are dropped, and missing, empty or unparseable fields become
null without affecting the rest of the row. Each row includes its source ``file_name``.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, lit, struct, substring_index
from pyspark.sql.types import StructType

from farelane.functions.csv_text import is_blank, parse_field
from farelane.operators.cleaning import with_column_no_pushdown
from farelane.schema import TRIP_FIELDS, TRIP_SCHEMA, ZONE_SCHEMA
from farelane.sources.folders import Folder
from farelane.sources.stored_files import COMPRESSION_EXTENSIONS, StoredFile
from farelane.sources.text_files import (
    read_headers,
    read_lines,
    prepare_readable_files,
    stream_lines,
)

Binding = Literal["position", "name"]

# The CSV column index of each schema field, or None if the file lacks that field.
Layout = Sequence[int | None]

# CSV file extensions, without and with the compressed variants.
CSV_EXTENSIONS = (".csv",)
ALL_CSV_EXTENSIONS = (
    ".csv",
    *(f".csv{extension}" for extension in COMPRESSION_EXTENSIONS),
)

# The parser fails on lines that exceed maxColumns, even in permissive mode. Lines are truncated
# before parsing, which only removes extra fields that would be dropped anyway.
_MAX_FIELDS = 100_000

_FIELD_PATTERN = re.compile('((?:"[^"]*"|[^,])*+),')


def read_trips_csv(
    spark: SparkSession,
    input_dir: str,
    bind: Binding = "position",
    aliases: Mapping[str, str] | None = None,
    endings: tuple[str, ...] = CSV_EXTENSIONS,
) -> DataFrame:
    """Read trips from all files in ``input_dir`` with an extension in ``endings``.

    With ``bind="position"``, headers are ignored, so a file with a different column order
    populates the wrong fields. With ``bind="name"``, columns are resolved from each file's header,
    and files without a ``pickup_text`` column, such as the zone lookup, are skipped. ``aliases``
    maps alternative header names to schema field names.
    """
    if bind not in ("position", "name"):
        raise ValueError(f"bind must be 'position' or 'name', got {bind!r}")
    files = prepare_readable_files(
        Folder(spark, input_dir), lambda name: name.endswith(endings)
    )
    files_by_layout = (
        _group_by_layout(spark, files, aliases or {})
        if bind == "name"
        else {None: files}
    )
    dfs = [
        read_csv_permissive(spark, layout_files, TRIP_SCHEMA, layout)
        for layout, layout_files in (files_by_layout or {None: []}).items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the publisher's zone lookup, deduplicated by ``location_id`` to prevent join fan-out.

    Rows with a null ID are dropped. For duplicate IDs, the last row in sort order is kept.
    """
    parent_dir, _, file_name = Folder(spark, path).uri.rpartition("/")
    if not (
        files := prepare_readable_files(Folder(spark, parent_dir), file_name.__eq__)
    ):
        raise FileNotFoundError(f"the zone list {path} does not exist")
    zones = read_csv_permissive(spark, files, ZONE_SCHEMA).filter(
        "location_id IS NOT NULL"
    )
    deduplicated = zones.groupBy("location_id").agg(
        F.max(struct(ZONE_SCHEMA.names)).alias("zone")
    )
    return deduplicated.select("zone.*")


def read_csv_permissive(
    spark: SparkSession,
    files: Sequence[StoredFile],
    schema: StructType,
    layout: Layout | None = None,
) -> DataFrame:
    """Read CSV files that share a layout (schema order by default), keeping malformed rows."""
    return _parse_lines(read_lines(spark, files), schema, layout)


def stream_trips_csv(
    spark: SparkSession,
    input_dir: str,
    endings: tuple[str, ...] = CSV_EXTENSIONS,
    **options: str | int,
) -> DataFrame:
    """Stream trips from CSV files in ``input_dir`` recursively, mapping columns by position."""
    return _parse_lines(stream_lines(spark, input_dir, endings, **options), TRIP_SCHEMA)


def _parse_lines(
    lines: DataFrame, schema: StructType, layout: Layout | None = None
) -> DataFrame:
    """Parse CSV lines into typed rows, skipping lines that are empty or contain only spaces."""
    names_by_position = dict(
        zip(layout or range(len(schema)), schema.names, strict=True)
    )
    num_columns = 1 + max(
        position for position in names_by_position if position is not None
    )
    column_names = [
        names_by_position.get(position, f"unused_{position}")
        for position in range(num_columns)
    ]
    fields_expr = from_csv(
        substring_index("line_text", ",", _MAX_FIELDS - 1),
        ", ".join(f"`{name}` string" for name in column_names),
        {"escape": '"', "maxColumns": str(_MAX_FIELDS)},
    )
    parsed_df = with_column_no_pushdown(
        lines.filter(~is_blank("line_text")), "fields", fields_expr
    )
    typed_columns = (
        (
            parse_field(field.name, field.dataType)
            if field.name in column_names
            else lit(None).cast(field.dataType)
        )
        for field in schema
    )
    typed_df = parsed_df.select("file_name", "fields.*").select(
        "file_name", *typed_columns
    )
    return typed_df.toDF("file_name", *schema.names)


def _group_by_layout(
    spark: SparkSession, files: Sequence[StoredFile], aliases: Mapping[str, str]
) -> dict[Layout, list[StoredFile]]:
    """Group trip files by the column layout in their headers."""
    fields_by_alias = {alias.lower(): field for alias, field in aliases.items()}
    files_by_layout = defaultdict(list)
    headers = read_headers(spark, files)
    for file in files:
        header_names = (
            name.strip(' "').lower()
            for name in _FIELD_PATTERN.findall(f"{headers[file.name]},")
        )
        columns = [fields_by_alias.get(column, column) for column in header_names]
        if "pickup_text" in columns:
            layout = tuple(
                columns.index(field) if field in columns else None
                for field in TRIP_FIELDS
            )
            files_by_layout[layout].append(file)
    return files_by_layout
