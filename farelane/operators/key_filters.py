"""Bloom filters that prefilter wide rows by key, so that only candidate matches are shuffled.

Each target key's hash sets three bits in a broadcast table of bounded size. A row whose bits are
not all set cannot match. The remaining rows may be false positives, so callers still compare them
in full: a saturated filter or hash collisions affect performance, but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from farelane.sources.workspace import Materializer, materialize

# Maximum number of 64-bit words in the Bloom filter, stored one per row.
_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str], keep: Materializer = materialize
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and duplicate candidates to be grouped.

    Key equality follows ``groupBy`` semantics. As in a grouping, -0.0 is normalized to 0.0 in the
    unique rows. The input is scanned several times, so it must not change between scans.
    """
    duplicate_hashes = df.groupBy(_hash(keys)).count().filter("count > 1")
    flagged = _flag_bloom_matches(df, keys, duplicate_hashes, keep)
    normalized = {
        name: expr(f"`{name}` + 0D") for name, dtype in df.dtypes if dtype == "double"
    }
    unique_rows = flagged.filter("NOT _marked").drop("_marked").withColumns(normalized)
    return unique_rows, flagged.filter("_marked").drop("_marked")


def bloom_filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[Column | str],
    keep: Materializer = materialize,
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus all rows of any false-positive keys."""
    return (
        _flag_bloom_matches(df, keys, keys_df.select(_hash(keys)), keep)
        .filter("_marked")
        .drop("_marked")
    )


def _hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys).alias("_hash")


def _flag_bloom_matches(
    df: DataFrame, keys: Sequence[Column | str], hashes: DataFrame, keep: Materializer
) -> DataFrame:
    word_index = pmod("_hash", lit(_WORDS)).alias("_word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = keep(
        hashes.groupBy(word_index).agg(expr(f"bit_or({mask})").alias("_bits"))
    )
    hashed = df.select("*", _hash(keys)).select("*", word_index)
    return hashed.join(broadcast(bloom_filter), "_word", "left").selectExpr(
        *(f"`{name}`" for name in df.columns), f"(({mask}) & ~_bits) <=> 0 AS _marked"
    )
