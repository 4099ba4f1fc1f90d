"""Balance shards by byte size, using range boundaries from a size-weighted sample of keys.

A document's key is a hash of its text followed by a hash of its ID, which randomizes document order
while keeping identical texts adjacent. The key space is partitioned into many more ranges than
shards, and consecutive ranges are assigned to each shard based on their exact sizes. Tasks process
ranges, so no single task has to handle an entire shard.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from farelane.llm.columns import pack_rows, unpack_rows
from farelane.sources.shipping import ship_library
from farelane.sources.workspace import scratch_tables

RECORD_OVERHEAD_BYTES = 8

# The low bits of a key hold the ID hash, which distinguishes documents with identical text.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1

_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class ShardPlan:
    """The lower bound, assigned shard and first slot of each range, in key order."""

    lowest_key: np.ndarray
    shard: np.ndarray
    first_slot: np.ndarray


def record_size() -> Column:
    """Return a document's size in bytes, including record overhead. Null text counts as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.05,
    max_range_bytes: int = 2**30,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot``, a contiguous zero-based index per shard.

    A shard boundary deviates from its ideal position by at most ``tolerance`` times the target
    shard size or by the largest record, whichever is greater. Identical texts stay in one shard
    when that bound allows it; larger groups are split. Null IDs and texts are treated like any
    other value, and duplicate rows get adjacent slots. With fewer documents than shards, some
    shards stay empty.
    """
    plan = plan_shards(docs, n_shards, tolerance, max_range_bytes, seed)
    keyed_df = pack_rows(docs, key=_key(seed))
    assigned_df = _assign_ranges(
        keyed_df, plan.lowest_key, shard=plan.shard, first_slot=plan.first_slot
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "row.doc_id")
    )
    shard_cols = {
        "shard": col("shard").cast("int"),
        "slot": col("first_slot") + row_number - 1,
    }
    return unpack_rows(assigned_df.withColumns(shard_cols), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot in each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.05,
    max_range_bytes: int = 2**30,
    seed: int = 0,
) -> ShardPlan:
    """Split oversized ranges until none remain, then assign the ranges to shards.

    Only samples and aggregates are collected to the driver: a few dozen values per range, where a
    range holds up to 1/64 of a shard, capped at ``max_range_bytes``.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be at least 1, got {n_shards}")
    ship_library(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as materialize:
        keys_df = materialize(
            docs.select(_key(seed).alias("key"), record_size().alias("size"))
        )
        splitters = np.zeros(1, np.int64)
        ranges = _compute_range_stats(keys_df, splitters)
        if ranges.empty:
            return ShardPlan(splitters, splitters, splitters)

        target_shard_bytes = ranges.bytes.sum() / n_shards
        range_limit = min(target_shard_bytes / _RANGES_PER_SHARD, max_range_bytes)
        group_limit = min(
            2 * max(tolerance * target_shard_bytes, ranges.largest.max()),
            max_range_bytes,
        )
        while True:
            limit = np.where(ranges.one_text, group_limit, range_limit)
            oversized = ranges[(ranges.bytes > limit) & (ranges.low < ranges.high)]
            if oversized.empty:
                break
            splitters = np.union1d(
                splitters, _sample_splitters(keys_df, oversized, range_limit / 2)
            )
            ranges = _compute_range_stats(keys_df, splitters)

    midpoints = ranges.bytes.cumsum() - ranges.bytes / 2
    shard_ids = np.minimum(midpoints // target_shard_bytes, n_shards - 1).astype(
        np.int64
    )
    first_slot = ranges.records.groupby(shard_ids).cumsum() - ranges.records
    return ShardPlan(ranges.low.to_numpy(), shard_ids.to_numpy(), first_slot.to_numpy())


def _key(seed: int) -> Column:
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 2).bitwiseAND(~_ID_MASK)
    return text_hash + xxhash64(lit(seed), "doc_id").bitwiseAND(_ID_MASK)


def _assign_ranges(
    df: DataFrame, lower_bounds: np.ndarray, **range_values: np.ndarray
) -> DataFrame:
    """Add the index of the ``range`` containing each ``key``, plus its ``range_values`` columns."""
    field_names = ["range", *range_values]

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def lookup_ranges(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(lower_bounds[1:], keys.to_numpy(), "right")
        values = [range_ids, *(column[range_ids] for column in range_values.values())]
        return pa.StructArray.from_arrays(values, field_names)

    return df.withColumn("found", lookup_ranges("key")).select(*df.columns, "found.*")


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Return exact statistics for each non-empty range, in key order."""
    stats_df = (
        _assign_ranges(keys_df, splitters)
        .groupBy("range")
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .withColumn(
            "one_text", shiftright("low", _ID_BITS) == shiftright("high", _ID_BITS)
        )
    )
    return stats_df.toArrow().sort_by("range").to_pandas()


def _sample_splitters(
    keys_df: DataFrame, oversized: pd.DataFrame, range_bytes: float
) -> np.ndarray:
    """Choose split points for oversized ranges at the quantiles of a size-weighted sample."""
    bytes_per_sample = range_bytes / _SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64("key"), 11) / 2.0**53
    sampled_df = keys_df.where(uniform_hash * bytes_per_sample < col("size"))
    high = oversized.high.to_numpy()
    is_single_text = oversized.one_text.to_numpy()
    low = oversized.low.to_numpy()
    in_range_df = _assign_ranges(sampled_df, low, low=low, high=high).where(
        "key BETWEEN low AND high"
    )
    estimated_bytes = F.sum(greatest("size", lit(bytes_per_sample))).alias("bytes")
    sample = (
        in_range_df.groupBy("range", "key")
        .agg(estimated_bytes)
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )

    cumulative_bytes = sample.bytes.groupby(sample.range).cumsum()
    quantiles = sample[
        cumulative_bytes // range_bytes
        > (cumulative_bytes - sample.bytes) // range_bytes
    ]
    # Also split at each range's maximum key to guarantee progress regardless of the sample.
    split_keys = np.concatenate([quantiles.key, high])
    in_single_text = np.concatenate([is_single_text[quantiles.range], is_single_text])
    # Isolate each heavy-hitter text in its own range so adjacent keys need no further pass.
    bytes_by_text = sample.bytes.groupby(sample.key & ~_ID_MASK).sum()
    heavy_hitters = bytes_by_text.index[bytes_by_text > range_bytes / 2].to_numpy(
        np.int64
    )
    text_starts = split_keys[~in_single_text] & ~_ID_MASK
    return np.concatenate(
        [
            split_keys[in_single_text],
            text_starts,
            heavy_hitters,
            heavy_hitters + _ID_MASK + 1,
        ]
    )
