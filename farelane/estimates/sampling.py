"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from farelane.operators.joins import join_lookup
from farelane.operators.ranks import with_row_number
from farelane.operators.trips import filter_dates
from farelane.schema import ROUTE_KEYS
from farelane.settings import LOADED_SPAN, DateSpan
from farelane.sources.dataset import read_trips
from farelane.sources.workspace import checkpoint


def stratified_trip_sample(
    trips: DataFrame,
    span: DateSpan = LOADED_SPAN,
    downsample_factor: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``downsample_factor`` trips per month, with inverse-probability weights."""
    month_keys = ["year", "month"]
    trip_cols = [
        "pickup_ts",
        *ROUTE_KEYS,
        "passenger_count",
        "trip_distance",
        "total_amount",
    ]
    sample_df = sample_strata(
        filter_dates(trips, span).select(*month_keys, *trip_cols),
        month_keys,
        downsample_factor,
        seed,
    )
    return sample_df.selectExpr(
        *month_keys, "stratum_rows AS month_trips", "weight", *trip_cols
    )


def sample_strata(
    df: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) of each stratum's n rows, without replacement.

    Each row gets a pseudorandom sort key (``ticket``), hashed from the seed, its values and its
    duplicate index. The lowest keys are selected, so row order and task retries do not affect the
    sample. As in Meng's scalable simple random sampling, keys above a threshold are pruned before
    ranking. The margin is eight standard deviations, and the job fails if too few rows remain.
    """
    sizes_df = checkpoint(
        df.groupBy(*strata)
        .agg(count("*").alias("stratum_rows"))
        .withColumn(
            "wanted",
            expr(f"(stratum_rows + {downsample_factor - 1}) DIV {downsample_factor}"),
        )
    )
    sort_key = xxhash64(lit(seed), *df.columns, "copy") / 2.0**64 + 0.5
    keyed_df = number_duplicates(df).withColumn("ticket", sort_key)
    candidates_df = join_lookup(keyed_df, sizes_df, strata).filter(
        "ticket * stratum_rows <= wanted + 8 * sqrt(wanted) + 64"
    )
    sample_size_expr = "if(group_size >= wanted, wanted, raise_error('too few candidates; try another seed'))"
    return (
        with_row_number(candidates_df, strata, ["ticket", *df.columns])
        .filter(f"rank <= {sample_size_expr}")
        .select(
            *df.columns, "stratum_rows", expr("stratum_rows / wanted").alias("weight")
        )
    )


def number_duplicates(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Add ``copy``, a 1-based index within each group of duplicate rows.

    Duplicates are aggregated before the shuffle and exploded after it. To limit skew, a row with
    more than ``chunk`` copies is split into chunks, which are repartitioned before exploding.
    """
    counts_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    unskewed_df = counts_df.filter(col("copies") <= chunk).withColumn(
        "first", lit(1).cast("bigint")
    )
    skewed_df = (
        counts_df.filter(col("copies") > chunk)
        .withColumn("first", expr(f"explode(sequence(1L, copies, {chunk}L))"))
        .repartition("first", *df.columns)
    )
    duplicate_index = expr(
        f"explode(sequence(first, least(copies, first + {chunk - 1})))"
    )
    return unskewed_df.unionByName(skewed_df).select(
        *df.columns, duplicate_index.alias("copy")
    )


def run_stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of every month's clean trips."""
    return stratified_trip_sample(read_trips(spark, data_dir))
