"""Data profiles of the raw files, used to detect drift across months and vendors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnan, lit, when
from pyspark.sql.types import FractionalType, IntegralType, StringType

from farelane.functions.times import parse_time
from farelane.operators.cleaning import with_column_no_pushdown
from farelane.schema import TRIP_SCHEMA
from farelane.settings import ISO_FORMAT, SPACE_FORMAT, US_FORMAT
from farelane.sources.dataset import read_raw, read_zones


def timestamp_format_census(raw: DataFrame) -> DataFrame:
    """Count each vendor's pickup and dropoff timestamps by format, with their min and max."""
    timestamp_strings = raw.selectExpr(
        "vendor_id",
        "stack(2, 'pickup', pickup_text, 'dropoff', dropoff_text) AS (field, text)",
    )
    parsed_time = parse_time("text", (SPACE_FORMAT, ISO_FORMAT, US_FORMAT))
    # Once a string has parsed successfully, a single character identifies its format.
    time_format = expr("""
        CASE WHEN text IS NULL THEN 'missing' WHEN time IS NULL THEN 'unreadable'
             WHEN contains(text, 'T') THEN 'iso' WHEN contains(text, '/') THEN 'us'
             ELSE 'space' END
        """)
    return (
        with_column_no_pushdown(timestamp_strings, "time", parsed_time)
        .groupBy("vendor_id", "field", time_format.alias("time_format"))
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and the numeric range per file and trip column.

    Integral, fractional and string columns are profiled separately to preserve their types. Each
    of the three scans reads only the columns it profiles.
    """
    type_classes = (IntegralType, FractionalType, StringType)
    return reduce(
        DataFrame.unionByName,
        (_profile_fields(raw, type_class) for type_class in type_classes),
    )


def _profile_fields(raw: DataFrame, type_class: type) -> DataFrame:
    columns = [
        field.name for field in TRIP_SCHEMA if isinstance(field.dataType, type_class)
    ]
    is_nan = isnan("value") if type_class is FractionalType else lit(False)
    non_nan_value = when(~is_nan, col("value"))
    numeric_value = (lit(None) if type_class is StringType else non_nan_value).cast(
        "double"
    )
    return (
        raw.unpivot("source_file", columns, "column_name", "value")
        .groupBy("source_file", "column_name", "value")
        .count()
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0))").alias("null_count"),
            F.sum(when(is_nan, col("count")).otherwise(0)).alias("nan_count"),
            count(non_nan_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def unknown_zone_ids(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff location IDs missing from the zone lookup, including null."""
    unpivot_expr = """
        stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id)
        AS (trip_end, location_id)
    """
    return (
        raw.selectExpr("source_file", unpivot_expr)
        .groupBy("trip_end", "location_id", "source_file")
        .count()
        .join(zones, "location_id", "anti")
        .groupBy("trip_end", "location_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
    )


def run_timestamp_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats each vendor sends and the number of unparseable values."""
    return timestamp_format_census(read_raw(spark, data_dir))


def run_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column in every source file."""
    return raw_column_profile(read_raw(spark, data_dir))


def run_unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location IDs missing from the zone lookup."""
    return unknown_zone_ids(read_raw(spark, data_dir), read_zones(spark, data_dir))
