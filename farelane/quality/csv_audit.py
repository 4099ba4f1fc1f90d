"""Pre-load audit to detect CSV files whose fields would map to the wrong columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    endswith,
    exists,
    expr,
    isnull,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from farelane.functions.csv_text import field_count, parse_header, is_blank
from farelane.operators.cleaning import with_column_no_pushdown
from farelane.operators.joins import join_lookup
from farelane.schema import TRIP_FIELDS
from farelane.sources.csv_files import CSV_EXTENSIONS
from farelane.sources.dataset import TABLE_SCHEMAS, read_table
from farelane.sources.folders import Folder
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.text_files import read_headers, read_lines, prepare_readable_files

_LINE_CONDITIONS = {
    "line_count": "true",
    "blank_lines": "fields IS NULL",
    "short_lines": "fields < header_fields",
    "long_lines": "fields > header_fields",
    "repeated_headers": "line_text = header_line",
}


def audit_csv_files(
    files: DataFrame,
    lines: DataFrame,
    aliases: Mapping[str, str] | None = None,
    extensions: tuple[str, ...] = CSV_EXTENSIONS,
) -> DataFrame:
    """Validate each CSV file's header against the trip schema and count its malformed lines.

    ``files`` has ``file_name`` and ``header_line``; ``lines`` has the ``line_text`` of each line
    after the header. Reading by position is safe for the statuses ``match`` and ``extended``. A
    ``reordered`` or ``incomplete`` file must be read by column name. ``aliases`` maps alternative
    header names to canonical field names.
    """
    csv_files = files.filter(
        exists(lit(list(extensions)), lambda ext: endswith("file_name", ext))
    )
    headers = csv_files.filter("header_line IS NOT NULL").withColumn(
        "header_fields", field_count("header_line")
    )
    line_field_counts = with_column_no_pushdown(
        join_lookup(lines, headers, ["file_name"], "inner"),
        "fields",
        when(~is_blank("line_text"), field_count("line_text")),
    )
    counts = line_field_counts.groupBy("file_name").agg(
        *(
            expr(f"count_if({condition})").alias(name)
            for name, condition in _LINE_CONDITIONS.items()
        )
    )
    statuses = csv_files.select(
        "file_name", _header_status(aliases or {}).alias("header_status")
    )
    return statuses.join(counts, "file_name", "left").fillna(0)


def audit_csv_folder(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] | None = None,
    extensions: tuple[str, ...] = CSV_EXTENSIONS,
) -> DataFrame:
    """Run :func:`audit_csv_files` on the files in a folder."""
    readable_files = prepare_readable_files(
        Folder(spark, path), lambda name: name.endswith(extensions)
    )
    files = create_small_dataframe(
        spark,
        read_headers(spark, readable_files).items(),
        TABLE_SCHEMAS["source_files"],
    )
    return audit_csv_files(
        files, read_lines(spark, readable_files), aliases, extensions
    )


def _header_status(aliases: Mapping[str, str]) -> Column:
    alias_names = lit([alias.lower() for alias in aliases]).cast("array<string>")
    alias_map = map_from_arrays(
        alias_names, lit([*aliases.values()]).cast("array<string>")
    )
    names = transform(
        parse_header("header_line"), lambda name: coalesce(alias_map[name], name)
    )
    expected = lit(list(TRIP_FIELDS))
    return (
        when(isnull("header_line"), "empty")
        .when(names == expected, "match")
        .when(F.slice(names, 1, len(TRIP_FIELDS)) == expected, "extended")
        .when(size(array_except(expected, names)) == 0, "reordered")
        .otherwise("incomplete")
    )


def run_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and per-line field counts of each CSV file in the download folder."""
    files = read_table(spark, data_dir, "source_files")
    return audit_csv_files(files, read_table(spark, data_dir, "source_lines"))
