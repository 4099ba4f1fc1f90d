"""Helpers for passing document text to Python workers in bounded-size chunks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Small enough that the arrays derived from one chunk fit in the CPU cache.
_CHUNK_BYTES = 2**20


def text_bytes() -> Column:
    """Cast ``text`` to UTF-8 bytes (empty for null) so even malformed text can reach Python."""
    return coalesce(col("text").cast("binary"), lit(b""))


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most 1 MiB excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text without converting the whole batch to Python objects at once."""
    for chunk in text_chunks(texts):
        yield from chunk.to_pylist()
