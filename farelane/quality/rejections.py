"""Quarantine and reporting for rows rejected by the cleaning rules."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from farelane.operators.cleaning import clean_trips, rejection_conditions, parse_times
from farelane.operators.trips import filter_period
from farelane.schema import CHARGE_COLUMNS
from farelane.settings import DEFAULT_RULES, DEFAULT_PERIOD, CleaningRules, Period
from farelane.sources.dataset import read_raw
from farelane.sources.parquet import store
from farelane.sources.workspace import new_work_folder


def get_rejected_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows rejected by cleaning, unchanged, with all failed rules in ``reasons``."""
    reasons = concat_ws(
        ",",
        *(
            when(condition, name)
            for name, condition in rejection_conditions(rules).items()
        ),
    )
    flagged_trips = parse_times(raw, rules).select(
        *raw.columns, reasons.alias("reasons")
    )
    return flagged_trips.filter("reasons <> ''")


def quarantine_rejected_trips(
    raw: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the ``clean`` and ``quarantine`` tables in ``output_dir`` and return the latter.

    Raises ``RuntimeError`` if their combined row count does not match the input row count.
    """
    clean = store(clean_trips(raw, rules), f"{output_dir}/clean")
    quarantine = store(get_rejected_trips(raw, rules), f"{output_dir}/quarantine")
    input_count = raw.count()
    output_count = clean.select().union(quarantine.select()).count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} rows came in, but the tables in {output_dir} hold {output_count}"
        )
    return quarantine


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count each file's rows by the first rule they fail, or as kept if they pass all rules.

    The last two columns count kept rows with no dropoff time or with an imputed charge.
    """
    conditions = rejection_conditions(rules)
    outcomes = [*conditions, "kept_rows"]
    failed_rule_indices = (
        when(condition, index) for index, condition in enumerate(conditions.values())
    )
    is_valid = f"outcome = {len(conditions)}"
    any_charge_null = " OR ".join(f"{charge} IS NULL" for charge in CHARGE_COLUMNS)
    return (
        parse_times(raw, rules)
        .withColumn("outcome", coalesce(*failed_rule_indices, lit(len(conditions))))
        .groupBy("source_file")
        .agg(
            count("*").alias("raw_rows"),
            *(
                expr(f"count_if(outcome = {index}) {name}")
                for index, name in enumerate(outcomes)
            ),
            expr(f"count_if({is_valid} AND dropoff_ts IS NULL)").alias(
                "kept_without_dropoff"
            ),
            expr(f"count_if({is_valid} AND ({any_charge_null}))").alias(
                "kept_with_filled_amount"
            ),
        )
    )


def distance_limit_sensitivity(
    raw: DataFrame,
    limits: Sequence[int] = (10, 25, 50, 100, 500),
    rules: CleaningRules = DEFAULT_RULES,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute monthly trip counts and mean distance for each upper distance limit in one pass."""
    candidates = filter_period(
        clean_trips(raw, replace(rules, max_distance=math.inf)), period
    )

    def build_limit_stats(limit: int) -> Column:
        valid_distance = when(col("trip_distance") <= limit, col("trip_distance"))
        return struct(
            lit(limit).alias("limit_miles"),
            count(valid_distance).alias("kept_trips"),
            (count("*") - count(valid_distance)).alias("dropped_trips"),
            avg(valid_distance).alias("avg_distance"),
        )

    monthly_stats = candidates.groupBy("year", "month").agg(
        array(*map(build_limit_stats, limits)).alias("limits")
    )
    return monthly_stats.select("year", "month", inline("limits"))


def run_quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows and their rejection reasons to a quarantine table."""
    return quarantine_rejected_trips(
        read_raw(spark, data_dir), new_work_folder(spark, "sorted")
    )


def run_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rejected rows by cleaning rule, plus its kept and imputed rows."""
    return cleaning_funnel(read_raw(spark, data_dir))


def run_distance_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the monthly results to the upper distance limit."""
    return distance_limit_sensitivity(read_raw(spark, data_dir))
