"""Exact ranks and quantiles that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, try_divide

from farelane.operators.joins import join_null_safe
from farelane.sources.workspace import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add a running total ``<count>_so_far`` and a group total ``<count>_total`` per count column.

    Rows are range-partitioned. Each partition is summed independently and then offset by the
    preceding partitions, so a large group is distributed across as many tasks as it needs.
    Partition boundaries are sampled, and the checkpoint keeps them stable if an executor is lost.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    for name in count_cols:
        preceding_sum = F.sum(name).over(group_window.orderBy("_slice")) - col(name)
        offsets = offsets.withColumns(
            {
                f"{name}_so_far": preceding_sum,
                f"{name}_total": F.sum(name).over(group_window),
            }
        )

    partition_window = _cumulative_window([*keys, "_slice"], order_by)
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in count_cols
    }
    joined = join_null_safe(partitioned, offsets.drop(*count_cols), [*keys, "_slice"])
    return joined.withColumns(running_totals).drop("_slice")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, and ``group_size``."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    renames = {"_row_so_far": "rank", "_row_total": "group_size"}
    return numbered.drop("_row").withColumnsRenamed(renames)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram where ``n`` is each value's frequency in its group (0 for null values)."""
    return df.groupBy(*keys, value_col).agg(count(value_col).alias("n"), *extra_aggs)


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    few_values: bool = False,
) -> DataFrame:
    """Compute ``extra_aggs``, followed by the named quantiles, for each group of a histogram.

    The p-quantile of n values is the ceil(p * n)-th smallest (nearest rank, no interpolation). Set
    ``few_values`` if the cardinality has a known bound, as with durations in whole seconds. Each
    group's histogram then fits in a single task, so range partitioning is skipped.
    """
    if few_values:
        running_total = F.sum("n").over(_cumulative_window(keys, [value_col]))
        group_total = F.sum("n").over(Window.partitionBy(*keys))
        ranked = histogram.withColumns(
            {"n_so_far": running_total, "n_total": group_total}
        )
    else:
        ranked = with_running_totals(histogram, keys, [value_col], ["n"])

    def build_quantile_expr(probability: float) -> Column:
        numerator, denominator = (
            Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
        )
        return expr(
            f"min(if(n_so_far * {denominator} >= n_total * {numerator}, `{value_col}`, NULL))"
        )

    quantile_aggs = (
        build_quantile_expr(p).alias(name) for name, p in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return an aggregated row's count divided by its group total, or null if the total is 0."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
