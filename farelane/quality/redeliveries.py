"""Diffs between a redelivered file and its previous version.

Records are compared before cleaning. Both reports aggregate the two versions instead of joining
them, so partial aggregation combines any number of duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    expr,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import DoubleType

from farelane.functions.amounts import finite_or_null
from farelane.operators.joins import join_lookup
from farelane.operators.trips import as_first_delivery, distinct_source_files
from farelane.schema import DELIVERY_KEYS, RIDE_KEYS, TRIP_FIELDS, TRIP_SCHEMA
from farelane.sources.dataset import read_deliveries, read_raw
from farelane.sources.workspace import checkpoint

_CORRECTABLE_FIELDS = [name for name in TRIP_FIELDS if name not in RIDE_KEYS]


def redelivery_diff(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each delivery's unchanged, added and removed records against the previous version.

    All trip fields are compared, so a corrected row counts as one removal and one addition.
    """
    return (
        _old_and_new_versions(raw, deliveries)
        .groupBy(*DELIVERY_KEYS, *TRIP_FIELDS)
        .agg(expr("count_if(NOT is_new) AS before"), expr("count_if(is_new) AS after"))
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(least("before", "after")).alias("unchanged_rows"),
        )
        .selectExpr(
            "*",
            "rows_after - unchanged_rows AS added_rows",
            "rows_before - unchanged_rows AS removed_rows",
        )
    )


def redelivery_corrections(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count corrected rides and compute the net change per delivery and ``field``.

    A ride counts as corrected if exactly one of its records was removed and exactly one was added;
    with more, the match is ambiguous. ``net_change`` is computed for distances and amounts, over
    the rides whose old and new values are both finite.
    """
    count_delta = expr("sum(if(is_new, 1, -1))").alias("surplus")
    deltas = (
        _old_and_new_versions(raw, deliveries)
        .groupBy(*DELIVERY_KEYS, *TRIP_FIELDS)
        .agg(count_delta)
    )
    corrections = (
        deltas.filter("surplus <> 0")
        .groupBy(*DELIVERY_KEYS, *RIDE_KEYS)
        .agg(
            expr("count(*) = 2 AND min(surplus) = -1 AND max(surplus) = 1").alias(
                "one_for_one"
            ),
            min_by(struct(_CORRECTABLE_FIELDS), "surplus").alias("old"),
            max_by(struct(_CORRECTABLE_FIELDS), "surplus").alias("new"),
        )
        .filter("one_for_one")
    )
    return (
        corrections.select(
            *DELIVERY_KEYS, inline(array(*map(_field_change, _CORRECTABLE_FIELDS)))
        )
        .filter("differs")
        .groupBy(*DELIVERY_KEYS, "field")
        .agg(
            count("*").alias("corrected_rides"),
            F.sum(finite_or_null("change")).alias("net_change"),
        )
    )


def _field_change(name: str) -> Column:
    old_value = col(f"old.{name}")
    new_value = col(f"new.{name}")
    is_measure = TRIP_SCHEMA[name].dataType == DoubleType()
    return struct(
        lit(name).alias("field"),
        (~old_value.eqNullSafe(new_value)).alias("differs"),
        (new_value - old_value if is_measure else lit(None).cast("double")).alias(
            "change"
        ),
    )


def _old_and_new_versions(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's rows (``is_new``) and the previous version's under the same key.

    Files that were never redelivered are filtered out in the scan, which skips their row groups.
    """
    version_window = Window.partitionBy("source_file").orderBy(
        asc_nulls_first("delivered_at")
    )
    versions = checkpoint(
        deliveries.selectExpr(
            "source_file", "explode(array(NULL, delivered_at)) AS delivered_at"
        )
        .distinct()
        .withColumn("replaced_at", lead("delivered_at").over(version_window))
    )
    original_rows = raw.filter(col("source_file").isin(distinct_source_files(versions)))
    versioned_rows = join_lookup(
        as_first_delivery(original_rows).unionByName(deliveries),
        versions,
        DELIVERY_KEYS,
        "inner",
    )
    unpivot_expr = (
        "stack(2, delivered_at, true, replaced_at, false) AS (delivered_at, is_new)"
    )
    return versioned_rows.selectExpr("source_file", *TRIP_FIELDS, unpivot_expr).filter(
        "delivered_at IS NOT NULL"
    )


def run_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each redelivered file differs from its previous version."""
    return redelivery_diff(read_raw(spark, data_dir), read_deliveries(spark, data_dir))


def run_redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corrected fields and their net change for each redelivered file."""
    return redelivery_corrections(
        read_raw(spark, data_dir), read_deliveries(spark, data_dir)
    )
