"""Detection of duplicate records and of refunds that reverse a charge.

Both use aggregations, so partial aggregation combines any number of duplicates within each task
before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from farelane.functions.amounts import is_finite
from farelane.operators.cleaning import add_calendar, parse_times, require_fields
from farelane.operators.joins import join_lookup
from farelane.operators.key_filters import split_duplicate_candidates
from farelane.operators.trips import distinct_source_files
from farelane.schema import RIDE_KEYS, TRIP_FIELDS
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.dataset import read_raw
from farelane.sources.parquet import store
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import new_work_folder


def dedupe_trips(raw: DataFrame) -> DataFrame:
    """Deduplicate trips, adding each record's number of ``copies`` and its ``first_file``.

    Most records are unique. They are identified by hash and bypass the aggregation, so no task
    has to hold them in a hash table.
    """
    unique_trips, candidates = split_duplicate_candidates(
        raw.filter("source_file IS NOT NULL"), TRIP_FIELDS
    )
    # Number the files: min() on a string forces a sort aggregate; an int allows a hash aggregate.
    numbered_files = enumerate(distinct_source_files(raw))
    file_lookup = create_small_dataframe(
        raw.sparkSession, numbered_files, "file_number int, source_file string"
    )
    grouped = join_lookup(candidates, file_lookup, ["source_file"], "inner").groupBy(
        *TRIP_FIELDS
    )
    record_counts = grouped.agg(
        count("*").alias("copies"), F.min("file_number").alias("file_number")
    )
    deduped_records = join_lookup(record_counts, file_lookup, ["file_number"], "inner")
    unique_records = unique_trips.selectExpr(
        *TRIP_FIELDS, "1L AS copies", "source_file AS first_file"
    )
    return unique_records.union(
        deduped_records.select(*TRIP_FIELDS, "copies", "source_file")
    )


def count_charges_and_reversals(raw: DataFrame) -> DataFrame:
    """Count positive and negative totals per ride and ``amount``, for batch or streaming input."""
    return (
        raw.filter(is_finite("total_amount") & (col("total_amount") != 0))
        .groupBy(*RIDE_KEYS, F.abs("total_amount").alias("amount"))
        .agg(
            expr("count_if(total_amount > 0)").alias("charges"),
            expr("count_if(total_amount < 0)").alias("reversals"),
        )
    )


def cancel_reversed_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly revenue before and after refunds. A refund cancels at most one charge.

    Cleaning drops the refund but keeps the original trip, so cleaned totals overstate revenue.
    """
    ride_counts = require_fields(
        parse_times(count_charges_and_reversals(raw), rules), ["pickup_ts"]
    )
    pair_counts = add_calendar(ride_counts).withColumn(
        "pairs", least("charges", "reversals")
    )
    return pair_counts.groupBy("year", "month").agg(
        F.sum("charges").alias("charges"),
        F.sum("reversals").alias("reversals"),
        F.sum("pairs").alias("cancelled_pairs"),
        expr("sum(reversals - pairs)").alias("unmatched_reversals"),
        expr("sum(amount * charges)").alias("gross_total"),
        expr("sum(amount * (charges - pairs))").alias("net_total"),
    )


def run_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates and write the trip records with their occurrence counts."""
    return store(
        dedupe_trips(read_raw(spark, data_dir)), new_work_folder(spark, "distinct")
    )


def run_cancel_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each month's refunds against the trips they reverse."""
    return cancel_reversed_trips(read_raw(spark, data_dir))
