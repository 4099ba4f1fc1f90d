"""Helpers for skewed data, where a single key may account for most rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, explode, lit, pmod, xxhash64

from farelane.operators.joins import join_lookup
from farelane.sources.workspace import Materializer

_SALT_BUCKETS = 1024


def with_group_min(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` for each non-null ``key_col``.

    Uses a salted join instead of a window function to spread each group across many tasks. The
    input is read twice.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(value_col), lit(_SALT_BUCKETS)))
    min_df = salted_df.groupBy(key_col).agg(
        F.min(value_col).alias(output_col), collect_set("salt").alias("salt")
    )
    salted_min_df = min_df.withColumn("salt", explode("salt"))
    return salted_df.join(salted_min_df, [key_col, "salt"]).drop("salt")


def split_groups(
    df: DataFrame,
    key_col: str,
    member_col: str,
    weight: Column,
    target_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Add ``part``, hashing each group by ``member_col`` into parts of about ``target_weight``."""
    part_counts_df = materialize(
        df.groupBy(key_col).agg(ceil(F.sum(weight) / target_weight).alias("parts"))
    )
    joined_df = join_lookup(df, part_counts_df, [key_col], "inner")
    return joined_df.withColumn("part", pmod(xxhash64(member_col), "parts")).drop(
        "parts"
    )
