"""Build each document's word shingle set, ordered by ascending document frequency in the corpus.

A shingle is a 56-bit hash. Its token prefixes that hash with a quantized document frequency level,
so sorting tokens numerically gives a global order. For a pair of 10,000-word documents, the
probability of a hash collision is about 3 in a billion.

Frequency lookups are batched. Each batch of documents pre-aggregates its shingle counts and
requests the global totals from the hash buckets, so even a shingle that appears in every document
costs only one entry per batch.
"""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from farelane.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_starts,
)
from farelane.llm.prefix_index import prefix_length
from farelane.llm.texts import text_bytes
from farelane.sources.shipping import ship_library

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "fingerprint": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, batch_bytes: int
) -> DataFrame:
    """Return one row per non-null ``doc_id``, with its ordered shingle set and the set's ``size``.

    Shingles unique to one document sort first and cannot match, so they are counted but not stored.
    If they fill the entire prefix, the document has no candidate matches and the remaining columns
    are null. Otherwise:

    - ``shared``: number of shingles that also occur in other documents.
    - ``tokens``: the sorted tokens of those shingles.
    - ``prefix``: the shared tokens that fall within the prefix.
    - ``fingerprint``: a hash of the full set.
    - ``anchor``: the minimum shared hash, which similar sets are likely to have in common.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    texts_df = texts_df.where("doc_id IS NOT NULL")
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    n_batches = math.ceil(total_bytes / batch_bytes)
    # Both passes over the batches reuse this shuffle.
    batched = texts_df.withColumn("batch", pmod(xxhash64("doc_id"), lit(n_batches)))
    batched = batched.repartition("batch").groupBy("batch")

    requests_df = batched.applyInArrow(
        lambda batch: _build_frequency_requests(batch, width, buckets=n_batches),
        "batch long, bucket long, keys binary, counts binary",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _resolve_frequency_requests, "batch long, bucket long, levels binary"
    )
    return batched.cogroup(responses_df.groupBy("batch")).applyInArrow(
        lambda batch, responses: _order_shingles_by_frequency(
            batch, responses, width, threshold
        ),
        from_arrow_schema(_SET_SCHEMA),
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter texts are hashed whole."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort((shingles >> (64 - _HASH_BITS)).view(np.int64))
    return shingles[run_starts(shingles)]


def _shingle_sets(batch: pa.Table, width: int) -> dict[int, np.ndarray]:
    sets_by_doc_id = defaultdict(list)
    for doc_id, text in zip(
        batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        sets_by_doc_id[doc_id].append(shingle_hashes(text, width))
    return {
        doc_id: sets[0] if len(sets) == 1 else np.unique(np.concatenate(sets))
        for doc_id, sets in sets_by_doc_id.items()
    }


def _build_frequency_requests(batch: pa.Table, width: int, buckets: int) -> pa.Table:
    """Count a batch's shingles, bucketed by the high hash bits and keyed by the low 32 bits.

    Shingles that collide on both bucket and key are counted together. This moves them later in the
    order consistently for all documents, so no matches are lost.
    """
    all_hashes = np.concatenate(list(_shingle_sets(batch, width).values()))
    hashes, counts = np.unique(all_hashes, return_counts=True)
    bucket_ids = ((hashes >> 32) * buckets) >> (_HASH_BITS - 32)
    starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            "batch": np.full(len(starts), batch["batch"][0].as_py()),
            "bucket": bucket_ids[starts],
            "keys": to_binary_array(hashes.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _resolve_frequency_requests(questions: pa.Table) -> pa.Table:
    """Return each key's global frequency level in request order. Level 0 means one document."""
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    counts, _ = from_binary_array(questions["counts"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, counts)))
    levels = to_binary_array(np.minimum(levels, 127).astype(np.uint8)[inverse], offsets)
    return pa.table(
        {"batch": questions["batch"], "bucket": questions["bucket"], "levels": levels}
    )


def _order_shingles_by_frequency(
    batch: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    shingle_sets = _shingle_sets(batch, width)
    _, inverse = np.unique(
        np.concatenate(list(shingle_sets.values())), return_inverse=True
    )
    levels = from_binary_array(responses.sort_by("bucket")["levels"], np.uint8)[0][
        inverse
    ]
    starts = lengths_to_offsets([len(hashes) for hashes in shingle_sets.values()])[:-1]
    rows = []
    for (doc_id, hashes), start in zip(shingle_sets.items(), starts, strict=True):
        doc_levels = levels[start : start + len(hashes)]
        shared_indices = np.flatnonzero(doc_levels)
        row = {"doc_id": doc_id, "size": len(hashes)}
        if (
            len(shared_indices)
            and (
                prefix_len := prefix_length(len(hashes), len(shared_indices), threshold)
            )
            > 0
        ):
            tokens = np.sort(
                doc_levels[shared_indices].astype(np.int64) << _HASH_BITS
                | hashes[shared_indices]
            )
            row |= {
                "shared": len(shared_indices),
                "fingerprint": xxh3_128_digest(hashes.tobytes()),
                "anchor": hashes[shared_indices[0]],
                "prefix": tokens[:prefix_len],
                "tokens": tokens.tobytes(),
            }
        rows.append(row)
    return pa.Table.from_pylist(rows, _SET_SCHEMA)
