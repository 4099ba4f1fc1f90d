"""Curation job: publish a table of settled trips and an audit table of all excluded rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number, struct, when

from farelane.functions.amounts import is_finite
from farelane.operators.cleaning import clean_trips, rejection_conditions, parse_times
from farelane.operators.joins import join_lookup
from farelane.operators.key_filters import split_duplicate_candidates
from farelane.operators.ranks import with_row_number
from farelane.operators.trips import as_first_delivery
from farelane.schema import DELIVERY_KEYS, RIDE_KEYS, TRIP_FIELDS
from farelane.settings import DEFAULT_RULES, CleaningRules
from farelane.sources.dataset import read_deliveries, read_raw
from farelane.sources.parquet import ROWS_SUBFOLDER, read_clean_parquet, store
from farelane.sources.publishing import replacing
from farelane.sources.workspace import Materializer, new_work_folder, scratch_tables

EXCLUDED_TABLE = "left_out"

_ROW_COLUMNS = (*TRIP_FIELDS, *DELIVERY_KEYS)
_CHARGE_KEYS = (*RIDE_KEYS, "total_amount")


def publish_settled_trips(
    raw_df: DataFrame,
    deliveries: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply redeliveries, deduplicate, cancel refunded trips and clean; return the published trips.

    The analysis job reads ``output_dir`` directly. The ``left_out`` audit table holds every excluded
    row with its file, delivery and ``reason``: ``superseded``, ``repeat``, ``cancelled`` or the
    first cleaning rule it fails. Identical rows are collapsed there and counted in ``row_count``.
    Both tables are overwritten together, and only if their row counts reconcile with the input.
    """
    spark = raw_df.sparkSession
    received = as_first_delivery(raw_df).unionByName(deliveries)
    with replacing(spark, output_dir) as staging, scratch_tables(spark) as materialize:
        latest = materialize(
            deliveries.groupBy("source_file").agg(F.max("delivered_at").alias("latest"))
        )
        unique_rows, candidates = _split_match_candidates(received, latest, materialize)
        flagged = materialize(_flag_canonical_records(candidates))
        refunds = materialize(_count_refunds(flagged.filter("is_record")))
        classified = _classify_records(
            flagged.filter("is_record").select(*_ROW_COLUMNS), refunds, rules
        )
        classified = classified.unionByName(
            _with_exclusion_reason(unique_rows, rules, superseded=~col("is_current"))
        )

        settled = store(
            clean_trips(classified.filter("reason IS NULL"), rules),
            f"{staging.path}/{ROWS_SUBFOLDER}",
        )
        rejected = classified.filter("reason IS NOT NULL").selectExpr(
            *_ROW_COLUMNS, "reason", "1L AS row_count"
        )
        excluded = store(
            rejected.unionByName(_surplus(flagged)), f"{staging.path}/{EXCLUDED_TABLE}"
        )
        output_count = settled.count() + (
            excluded.agg(F.sum("row_count")).first()[0] or 0
        )
        if output_count != (input_count := received.count()):
            raise RuntimeError(
                f"{input_count} rows came in, but the new tables account for {output_count}"
            )
    return read_clean_parquet(spark, output_dir)


def _split_match_candidates(
    received: DataFrame, latest: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Add ``is_current`` and split into unique rows and candidates for duplicate or refund matching.

    Nearly all rows are unique and can be classified row by row, without a shuffle.
    """
    rows = join_lookup(received, latest, ["source_file"])
    rows = rows.selectExpr(*_ROW_COLUMNS, "delivered_at <=> latest AS is_current")
    superseded_version = when(~col("is_current"), struct(*DELIVERY_KEYS))
    return split_duplicate_candidates(
        rows, [*RIDE_KEYS, F.abs("total_amount"), superseded_version], keep
    )


def _flag_canonical_records(candidates: DataFrame) -> DataFrame:
    """Count identical rows and set ``is_record`` on each record's row from its first current file.

    Duplicates are aggregated before the shuffle, so each window holds one row per file version.
    """
    rows = candidates.groupBy(*_ROW_COLUMNS, "is_current").agg(
        count("*").alias("row_count")
    )
    dedup_window = Window.partitionBy(*TRIP_FIELDS).orderBy(
        desc("is_current"), "source_file"
    )
    is_first = row_number().over(dedup_window) == 1
    return rows.withColumn("is_record", col("is_current") & is_first)


def _surplus(rows: DataFrame) -> DataFrame:
    reason_expr = "if(is_current, 'repeat', 'superseded') AS reason"
    redundant = rows.selectExpr(
        *_ROW_COLUMNS, reason_expr, "row_count - int(is_record) AS row_count"
    )
    return redundant.filter("row_count > 0")


def _count_refunds(records: DataFrame) -> DataFrame:
    """Count ``refunds`` per ride and refunded total."""
    refunds = records.filter(is_finite("total_amount") & (col("total_amount") < 0))
    by_charge = refunds.withColumn("total_amount", -col("total_amount")).groupBy(
        *_CHARGE_KEYS
    )
    return by_charge.agg(count("*").alias("refunds"))


def _classify_records(
    records: DataFrame, refunds: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Add each record's exclusion ``reason``, if any. Only records matching a refund need ranking."""
    joined = join_lookup(records, refunds, _CHARGE_KEYS)
    order_cols = [name for name in TRIP_FIELDS if name not in _CHARGE_KEYS]
    ranked = with_row_number(
        joined.filter("refunds IS NOT NULL"), _CHARGE_KEYS, order_cols
    )
    records = joined.filter("refunds IS NULL").unionByName(
        ranked, allowMissingColumns=True
    )
    return _with_exclusion_reason(
        records, rules, cancelled=col("rank") <= col("refunds")
    )


def _with_exclusion_reason(
    rows: DataFrame, rules: CleaningRules, **priority_conditions: Column
) -> DataFrame:
    """Add the first matching ``reason``, checking ``priority_conditions`` before the cleaning rules."""
    conditions = {**priority_conditions, **rejection_conditions(rules)}
    reason = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return parse_times(rows, rules).select(*_ROW_COLUMNS, reason.alias("reason"))


def run_publish_settled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips that remain after redeliveries, deduplication, refunds and cleaning."""
    raw_df = read_raw(spark, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    return publish_settled_trips(raw_df, deliveries, new_work_folder(spark, "settled"))
