"""Jobs that run the full cleaning pipeline, or a single rule to inspect its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from farelane.operators import cleaning
from farelane.operators.trips import filter_period
from farelane.sources.dataset import read_raw, read_trips


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw trips."""
    return cleaning.clean_trips(read_raw(spark, data_dir))


def run_parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add parsed timestamps and the pickup year and month to every raw trip."""
    return cleaning.add_calendar(cleaning.parse_times(read_raw(spark, data_dir)))


def run_preview_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten pickup strings from the whole table, raw and parsed."""
    return cleaning.preview_parse(
        read_raw(spark, data_dir), order_by=[xxhash64("pickup_text")]
    )


def run_require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw trips that have a parseable pickup timestamp and a total amount."""
    return cleaning.require_fields(cleaning.parse_times(read_raw(spark, data_dir)))


def run_filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw trips whose distance is within the valid range."""
    return cleaning.filter_distance(read_raw(spark, data_dir))


def run_filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw trips whose passenger count is within the valid range."""
    return cleaning.filter_passengers(read_raw(spark, data_dir))


def run_filter_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw trips that have a total amount and are not refunds."""
    return cleaning.filter_total(read_raw(spark, data_dir))


def run_fill_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing charges in the raw trips with 0."""
    return cleaning.fill_money(read_raw(spark, data_dir))


def run_fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing distances and passenger counts in the raw trips with the sentinel value -1."""
    return cleaning.fill_sentinel(read_raw(spark, data_dir))


def run_filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned trips to the comparison period."""
    return filter_period(read_trips(spark, data_dir))
