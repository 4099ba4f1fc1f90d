"""Mix sources to target weights by upsampling and downsampling their documents.

    totals = source_sizes(docs)
    plan = plan_mix(assign_weights_by_name(totals, {"web": 1, "books": 3}), total_share=1.0)
    mixed = mix_sources(docs, plan)

A null source is treated like any other source. Sources stay in a DataFrame throughout, so they can
have high cardinality, such as one per web host.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from farelane.llm.columns import pack_rows, unpack_rows
from farelane.operators.joins import join_lookup
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum document sizes per ``source`` into ``source_size``, using word counts by default."""
    total_size = coalesce(F.sum(word_count() if size is None else size), lit(0))
    return materialize(docs.groupBy("source").agg(total_size.alias("source_size")))


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float], default_weight: float = 0.0
) -> DataFrame:
    """Add each source's ``weight`` from ``weights``, falling back to ``default_weight``."""
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = create_small_dataframe(
        sources.sparkSession, rows, "source string, weight double"
    )
    return join_lookup(sources.drop("weight"), weights_df, ["source"]).fillna(
        default_weight, "weight"
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by cycling through ``weights``, with sources in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    partitioned = sources.select("source", "source_size").repartitionByRange(sort_order)
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    # This global window only processes one row per partition.
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("start"))
    )
    row_index = (
        col("start")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = lit([float(value) for value in weights])[
        (row_index % len(weights)).cast("int")
    ]
    return partitioned.join(offsets, "range").select(
        "source", "source_size", weight.alias("weight")
    )


def plan_mix(
    sources: DataFrame, total_share: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``.

    A budget of ``total_share`` times the total ``source_size`` is allocated by ``weight``. Each
    target is capped at ``max_rate`` times the source's size. The excess is redistributed to the
    other sources by weight, so the mix falls short only if all of them are capped. A source with
    no size or no positive weight gets a target and rate of 0.
    """
    if not (0 <= total_share < math.inf and 0 < max_rate < math.inf):
        raise ValueError(
            "total_share must not be negative, max_rate positive, and both finite"
        )
    sources = materialize(sources.select("source", "source_size", "weight"))
    capacity = col("source_size") * float(max_rate)
    weight = greatest("weight", lit(0.0))

    # Water-filling: the size per unit of weight only rises, until no more sources reach their cap.
    size_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_size_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    target = least(capacity, weight * size_per_weight)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": least(rate, lit(float(max_rate)))}
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document ``floor(rate)`` times, and once more with probability ``rate % 1``.

    Copies are numbered from 0 in ``copy``. Sampling uses a hash of the seed, source and ``doc_id``,
    so it is deterministic across reruns and task retries, and a source's rows with the same id
    (including null) are sampled together. Empty and null texts are sampled like any other. Sources
    missing from the plan are dropped.
    """
    rows = pack_rows(docs, source=col("source"))
    with_rates = join_lookup(rows, plan.select("source", "rate"), ["source"], "inner")
    sample_hash = xxhash64(lit(seed), "source", col("row.doc_id").cast("long"))
    uniform_sample = shiftrightunsigned(sample_hash, 11) / 2.0**53
    num_copies = floor("rate").cast("int") + (uniform_sample < col("rate") % 1).cast(
        "int"
    )
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    return unpack_rows(with_rates.withColumn("copy", explode(copy_indices)), "copy")
