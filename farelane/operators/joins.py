"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, spark_partition_id

from farelane.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has more than 1 / _MAX_HOT_KEYS of all rows, which bounds the hot key count.
_MAX_HOT_KEYS = 10_000

# Maximum number of tasks that one key's rows are spread across in a streaming join.
_SALT_BUCKETS = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality (inner, left, semi or anti)."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a stored or checkpointed lookup table with one row per key.

    The lookup is broadcast if its estimated size is small enough. Otherwise only its hot key
    entries are broadcast, and the remaining, evenly distributed rows use a shuffle join. Hot keys
    cannot be detected up front in a stream, so it is salted and the lookup is replicated per salt.
    """
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return (_join_salted if rows.isStreaming else _skew_join)(rows, lookup, keys, how)


def _skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_counts = checkpoint(rows.groupBy(*keys).count())
    total = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = broadcast(
        key_counts.filter(col("count") > total / _MAX_HOT_KEYS).select(*keys)
    )
    hot_lookup = broadcast(join_null_safe(lookup, hot_keys, keys, "semi"))
    hot_joined = join_null_safe(
        join_null_safe(rows, hot_keys, keys, "semi"), hot_lookup, keys, how
    )
    cold_joined = join_null_safe(
        join_null_safe(rows, hot_keys, keys, "anti"), lookup, keys, how
    )
    return hot_joined.unionByName(cold_joined)


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salted = rows.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(lit(list(range(_SALT_BUCKETS))))
    )
    return join_null_safe(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate hash table size: 8 bytes per field or element, row overhead, string/binary data."""
    size_exprs = [str(8 * (len(df.columns) + 4))]
    size_exprs += [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    size_exprs += [f"8 * coalesce(array_size(`{name}`), 0)" for name in array_cols]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
