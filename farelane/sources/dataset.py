"""Readers for a dataset folder, which holds one ``<table>.parquet`` file or folder per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.cleaning import clean_trips
from farelane.schema import DELIVERY_SCHEMA, RAW_SCHEMA, ZONE_SCHEMA
from farelane.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    # Trip records from the initial delivery and from full-file redeliveries.
    "raw_trips": RAW_SCHEMA,
    "redelivered_trips": DELIVERY_SCHEMA,
    # The zone lookup, with one row per location ID.
    "city_zones": ZONE_SCHEMA,
    # The archived download folder and the manifest of files to load from it.
    "source_files": "file_name string, header_line string",
    "source_lines": "line_id bigint, file_name string, line_text string",
    "load_manifest": "file_name string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using its schema from :data:`TABLE_SCHEMAS`."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records."""
    return read_table(spark, data_dir, "raw_trips")


def read_trips(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the trip records and apply the default cleaning rules."""
    return clean_trips(read_raw(spark, data_dir), keep=keep)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip records from redelivered files."""
    return read_table(spark, data_dir, "redelivered_trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "city_zones")
