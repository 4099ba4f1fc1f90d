"""Bootstrap confidence intervals. Resamples depend only on the seed and data, not partitioning."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from farelane.functions.amounts import is_finite
from farelane.operators.ranks import value_counts
from farelane.operators.trips import filter_period
from farelane.operators.years import rename_year_columns, agg_per_year
from farelane.reports.charts import BAR_KEYS
from farelane.reports.monthly import passenger_months
from farelane.settings import DEFAULT_PERIOD, Period
from farelane.sources.dataset import read_trips


def bootstrap_mean_ci(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    resamples: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``size``, mean (``estimate``) and percentile CI for the mean.

    Each group is collected into one array, so this suits a few aggregated values, such as the
    months of a year. Single-value groups get no interval. For trips use :func:`resampled_sums`.
    """
    grouped_df = df.groupBy(*keys).agg(
        sort_array(collect_list(value_col)).alias("values")
    )
    values, size = col("values"), F.size("values")

    def array_mean(array: Column) -> Column:
        return try_divide(aggregate(array, lit(0.0), lambda acc, x: acc + x), size)

    def sample_value(_: Column, index: Column) -> Column:
        sample_hash = xxhash64(lit(seed), *keys, "resample", index)
        return get(values, pmod(sample_hash, size).cast("int"))

    return (
        grouped_df.withColumn("resample", expr(f"explode(sequence(1, {resamples}))"))
        .withColumn(
            "drawn", when(size > 1, array_mean(transform(values, sample_value)))
        )
        .groupBy(*keys)
        .agg(
            F.max(size).alias("size"),
            F.max(array_mean(values)).alias("estimate"),
            *_percentile_ci_bounds(confidence_level),
        )
    )


def passenger_bar_intervals(
    monthly_df: DataFrame, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute 95% CIs for the yearly tip, total and trip-count bars from their monthly values."""
    unpivot_expr = """
        stack(3, 'trips', double(trip_count), 'tip', avg_tip, 'total', avg_total) AS (metric, value)
    """
    metrics_df = monthly_df.selectExpr(*BAR_KEYS, unpivot_expr).filter(
        "NOT isnan(value)"
    )
    intervals_df = bootstrap_mean_ci(
        metrics_df, ["metric", *BAR_KEYS], "value", resamples, seed=seed
    )
    return intervals_df.withColumnRenamed("size", "months")


def resampled_sums(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return partial ``n`` and ``total`` per group and ``resample``; 0 is the original data.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight, so a value that occurs n times
    gets a Poisson(n) weight. Weights are therefore sampled on the histogram, and the cost scales
    with the number of distinct values rather than the row count. Each Arrow batch emits partial
    aggregates for the groups it contains, which the caller must sum.
    """
    keys = list(keys)
    histogram_df = (
        value_counts(df, keys, value_col)
        .withColumns(
            {"group": xxhash64(*keys), "lot": xxhash64(lit(seed), *keys, value_col)}
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "lot")
    )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids, counts, values = (
                batch[name].to_numpy() for name in ("group", "n", value_col)
            )
            row_seeds = batch["lot"].to_numpy().view(np.uint64)
            for group_id in np.unique(group_ids):
                row_indices = np.flatnonzero(group_ids == group_id)
                n = np.zeros(resamples + 1, np.int64)
                total = np.zeros(resamples + 1)
                for i in row_indices:
                    weights = np.random.default_rng(row_seeds[i]).poisson(
                        counts[i], resamples + 1
                    )
                    weights[0] = counts[i]
                    n += weights
                    total += weights * values[i]
                key_batch = batch.select(keys).take(
                    np.full(resamples + 1, row_indices[0])
                )
                yield pa.record_batch(
                    [*key_batch.columns, np.arange(resamples + 1), n, total],
                    names=[*keys, "resample", "n", "total"],
                )

    schema = df.selectExpr(*keys, "0L AS resample", "0L AS n", "0D AS total").schema
    return histogram_df.mapInArrow(resample_batches, schema.toNullable())


def bootstrap_tip_change(
    trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return each month's mean tip in both years, with a 95% CI for the change between them."""
    valid_tips_df = filter_period(trips, period).filter(is_finite("tip_amount"))
    means_df = (
        resampled_sums(valid_tips_df, ["year", "month"], "tip_amount", resamples, seed)
        .groupBy("month", "resample")
        .agg(
            *agg_per_year(period, "trips", F.sum, "n"),
            *agg_per_year(period, "tips", F.sum, "total"),
        )
        .withColumn("mean_tip_before", try_divide("tips_before", "trips_before"))
        .withColumn("mean_tip_after", try_divide("tips_after", "trips_after"))
        .withColumn(
            "drawn", expr("if(resample > 0, mean_tip_after - mean_tip_before, NULL)")
        )
    )
    observed_aggs = (
        min_by(name, "resample").alias(name)
        for name in ("trips_before", "trips_after", "mean_tip_before", "mean_tip_after")
    )
    monthly_df = means_df.groupBy("month").agg(
        *observed_aggs, *_percentile_ci_bounds(0.95)
    )
    return rename_year_columns(
        monthly_df.filter("trips_before > 0 AND trips_after > 0"), period
    )


def _percentile_ci_bounds(confidence_level: float) -> list[Column]:
    """Build aggregates for the percentile CI bounds of the bootstrap statistics in ``drawn``."""
    quantiles = {
        "ci_low": (1 - confidence_level) / 2,
        "ci_high": (1 + confidence_level) / 2,
    }
    return [
        expr(f"percentile_disc({quantile:.9f}) WITHIN GROUP (ORDER BY drawn)").alias(
            name
        )
        for name, quantile in quantiles.items()
    ]


def run_passenger_bar_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the yearly tip, total and trip-count bars."""
    return passenger_bar_intervals(passenger_months(read_trips(spark, data_dir)))


def run_bootstrap_tip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each month's change in mean tip."""
    return bootstrap_tip_change(read_trips(spark, data_dir))
