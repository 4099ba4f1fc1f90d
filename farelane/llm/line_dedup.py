"""Line-level deduplication across documents, using an index that supports inserts and deletes.

    index = LineIndex.empty(spark, min_docs=10).insert(january).insert(february)
    cleaned = index.drop_repeated_lines(february)
    index = index.delete(withdrawn)

A line's key is the 128-bit hash of the line with surrounding ASCII whitespace stripped and A-Z
lowercased. An exact table tracks each key's document frequency. Sharded cuckoo filters hold the
keys whose count has reached ``min_docs``: a key is added when inserts bring it to that threshold,
and removed when deletes bring it below. The filters rule out almost all lines, and the rest are
verified against the table, so false positives never drop a line. Deleting documents gives exactly
the same results as never inserting them. An update writes only the changed counts and the keys at
or above the threshold, without rewriting the long tail of rare keys.

A null or empty text counts as one empty line, and blank lines are never dropped. Every row counts
as a document, including duplicate rows and rows with a null id.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from farelane.llm.columns import pack_rows, unpack_rows
from farelane.llm.cuckoo import CuckooFilter, FilterFullError
from farelane.llm.reference_counts import ReferenceCounts
from farelane.llm.skew import split_groups
from farelane.llm.texts import iter_texts, text_bytes, text_chunks
from farelane.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from farelane.sources.folders import Folder
from farelane.sources.parquet import read_parquet
from farelane.sources.shipping import ship_library
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import Materializer, materialize, scratch_tables

# A key's hash is split in two: `high` selects the shard, and `low` is stored in its filter.
_KEY_COLUMNS = ["high", "low"]
_COUNT_SCHEMAS = {
    "documents": "document string, copies long",
    "keys": "high long, low long, docs long",
}
_TABLE_SCHEMAS = {
    "repeated": "high long, low long",
    "filters": "shard long, content binary",
}
_LINE_SCHEMA = "document string, line int, high long, low long"
_SETTINGS_FILE = "settings.json"
_VERSION_PREFIX = "version-"
_CLEANED_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)

_KEYS_IN_MEMORY = 500_000
_PROBES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Updates return a new version and leave this one usable."""

    min_docs: int
    keys_per_shard: int
    shards: int
    documents: ReferenceCounts
    keys: ReferenceCounts
    repeated: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int, keys_per_shard: int = 250_000
    ) -> "LineIndex":
        """Create an empty index that drops lines found in at least ``min_docs`` documents."""
        if min_docs < 1:
            raise ValueError(f"min_docs must be at least 1, got {min_docs}")
        tables = {
            name: create_small_dataframe(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        counts = {
            name: ReferenceCounts.empty(spark, schema)
            for name, schema in _COUNT_SCHEMAS.items()
        }
        return cls(min_docs, keys_per_shard, shards=1, **counts, **tables)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "LineIndex":
        """Load a version written by :meth:`save`, by default the latest completed one."""
        root = Folder(spark, path)
        if version is None:
            completed_versions = (
                n
                for n in _list_versions(root)
                if _version_folder(root, n).finished_at()
            )
            version = max(completed_versions, default=1)
        folder = _version_folder(root, version)
        folder.require_finished()
        fields = json.loads(folder.first_line(_SETTINGS_FILE))
        for name, schema in _COUNT_SCHEMAS.items():
            fields[name] = ReferenceCounts.load(spark, schema, root.path, fields[name])
        for name, schema in _TABLE_SCHEMAS.items():
            fields[name] = read_parquet(spark, f"{folder.path}/{name}", schema)
        return cls(**fields)

    def save(self, path: str) -> int:
        """Save a new version under ``path`` for later runs to resume from, and return its number.

        Counts loaded from the same folder are referenced rather than rewritten, so its versions
        depend on each other. Saving to a new folder creates a self-contained copy.
        """
        root = Folder(self.filters.sparkSession, path)
        version = max(_list_versions(root), default=0) + 1
        folder = _version_folder(root, version)
        fields = {
            name: getattr(self, name)
            for name in ("min_docs", "keys_per_shard", "shards")
        }
        for name in _COUNT_SCHEMAS:
            fields[name] = getattr(self, name).save(
                root.path, f"{_VERSION_PREFIX}{version}/{name}"
            )
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder.path}/{name}")
        folder.write_note(_SETTINGS_FILE, json.dumps(fields))
        folder.mark_finished()
        return version

    @property
    def counts(self) -> DataFrame:
        """The hash of each key found in any document, with its document frequency in ``docs``."""
        return self.keys.totals()

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents incrementally, without rereading previously indexed texts."""
        return self._update(docs, +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index. Raise if any was not inserted with this id and text."""
        return self._update(docs, -1)

    def drop_repeated_lines(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove repeated lines from ``text``, and add ``n_lines`` and ``n_dropped``.

        The remaining lines are unchanged and joined by line feeds. A null text stays null. The
        documents need not be in the index.
        """
        ship_library(docs.sparkSession)
        texts = docs.select(
            _document_key().alias("document"), text_bytes().alias("text")
        )
        with scratch_tables(docs.sparkSession) as materialize_temp:
            candidates = materialize_temp(
                self._suspect_lines(texts, max_broadcast_bytes, materialize_temp)
            )
            confirmed = join_lookup(
                candidates, self.repeated, _KEY_COLUMNS, "semi", max_broadcast_bytes
            )
            by_document = confirmed.groupBy("document").agg(
                collect_set("line").alias("lines")
            )
            lines_to_drop = materialize(by_document)

        rows = pack_rows(docs, document=_document_key()).join(
            lines_to_drop, "document", "left"
        )
        remove_lines_udf = arrow_udf(_remove_lines, from_arrow_type(_CLEANED_TYPE))
        cleaned = rows.withColumn(
            "new", remove_lines_udf(col("row.text").cast("binary"), "lines")
        )
        cleaned = cleaned.select("row", "new.*").withColumn(
            "text", col("text").cast("string")
        )
        updated_rows = cleaned.withColumn(
            "row", col("row").withField("text", col("text"))
        )
        return unpack_rows(updated_rows, "n_lines", "n_dropped")

    def _update(self, docs: DataFrame, sign: int) -> "LineIndex":
        ship_library(docs.sparkSession)
        doc_counts, doc_changes = self.documents.add(
            docs.select(_document_key(), lit(sign))
        )
        if sign < 0 and not doc_changes.where("after < 0").isEmpty():
            raise ValueError("cannot delete documents that the index does not hold")

        partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
            _count_keys, _COUNT_SCHEMAS["keys"]
        )
        key_counts, key_changes = self.keys.add(
            partial_counts.withColumn("docs", col("docs") * sign)
        )
        was_repeated = col("before") >= self.min_docs
        is_repeated = col("after") >= self.min_docs
        transitions = key_changes.where(was_repeated != is_repeated).select(
            *_KEY_COLUMNS, was_repeated.alias("was"), is_repeated.alias("stays")
        )
        key_states = materialize(
            self.repeated.join(transitions, _KEY_COLUMNS, "full").fillna(True)
        )

        repeated = key_states.where("stays").select(*_KEY_COLUMNS)
        updated_index = replace(
            self, documents=doc_counts, keys=key_counts, repeated=repeated
        )
        return updated_index._with_updated_filters(key_states)

    def _with_updated_filters(self, key_states: DataFrame) -> "LineIndex":
        """Update the filters with keys that crossed the threshold, doubling shards as needed."""
        num_shards = self.shards
        min_shards = self.repeated.count() / self.keys_per_shard
        while num_shards < min_shards:
            num_shards *= 2
        keys = key_states.select(
            pmod("high", lit(num_shards)).alias("shard"), "low", "was", "stays"
        )
        old_filters = (
            self.filters if num_shards == self.shards else self.filters.limit(0)
        )
        by_shard = keys.groupBy("shard").cogroup(old_filters.groupBy("shard"))
        filters = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(self, shards=num_shards, filters=filters)

    def _suspect_lines(
        self, texts: DataFrame, max_broadcast_bytes: int, materialize_temp: Materializer
    ) -> DataFrame:
        """Return the lines that match their shard's filter, which may include false positives.

        The filters are broadcast if their measured size is within the limit. Otherwise the lines are
        shuffled by shard, with salting so that a line found in every document does not cause skew.
        """
        num_shards = self.shards
        if (
            self.filters.agg(F.sum(length("content"))).first()[0] or 0
        ) <= max_broadcast_bytes:
            filters = {
                row.shard: CuckooFilter(row.content) for row in self.filters.collect()
            }
            filters_bc = texts.sparkSession.sparkContext.broadcast(filters)
            return texts.mapInArrow(
                lambda batches: (
                    _probe_filters(batch, filters_bc.value, num_shards)
                    for batch in _explode_line_keys(batches)
                ),
                _LINE_SCHEMA,
            )

        def probe_group(lines: pa.Table, filter_rows: pa.Table) -> pa.Table:
            shard_filters = {
                row["shard"]: CuckooFilter(row["content"])
                for row in filter_rows.to_pylist()
            }
            return _probe_filters(
                lines.drop_columns(["shard", "part"]), shard_filters, num_shards
            )

        lines = materialize_temp(texts.mapInArrow(_explode_line_keys, _LINE_SCHEMA))
        lines = lines.withColumn("shard", pmod("high", lit(num_shards)))
        lines = split_groups(
            lines, "shard", "document", lit(1), _PROBES_PER_TASK, materialize_temp
        )
        replicated_filters = self.filters.join(
            materialize_temp(lines.select("shard", "part").distinct()), "shard"
        )
        cogrouped = lines.groupBy("shard", "part").cogroup(
            replicated_filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(probe_group, _LINE_SCHEMA)


def drop_repeated_lines(docs: DataFrame, min_docs: int) -> DataFrame:
    """Drop every line that appears in at least ``min_docs`` of the given documents."""
    return (
        LineIndex.empty(docs.sparkSession, min_docs)
        .insert(docs)
        .drop_repeated_lines(docs)
    )


def _list_versions(root: Folder) -> list[int]:
    names = (entry.name for entry in root.entries() if entry.is_folder)
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    ]


def _version_folder(root: Folder, version: int) -> Folder:
    return Folder(root.spark, f"{root.path}/{_VERSION_PREFIX}{version}")


def _document_key() -> Column:
    """Build a document key from the id and a text hash, since ids may repeat and texts change."""
    return concat_ws(":", "doc_id", F.hex(xxhash64("text")))


def _hash_lines(text: bytes) -> dict[int, bytes]:
    """Map the line number of each non-blank line to the hash of its normalized text."""
    normalized_lines = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return {
        line_number: xxh3_128_digest(line)
        for line_number, line in normalized_lines
        if line
    }


def _split_keys(keys: Iterable[bytes]) -> dict[str, np.ndarray]:
    high, low = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T
    return {"high": high, "low": low}


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = {**_split_keys(counts), "docs": pa.array(counts.values(), pa.int64())}
        counts.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for text in iter_texts(batch["text"]):
            counts.update(set(_hash_lines(text).values()))
            if len(counts) >= _KEYS_IN_MEMORY:
                yield flush_counts()
    yield flush_counts()


def _explode_line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for chunk in text_chunks(batch["text"]):
            keys_by_doc = [_hash_lines(text) for text in chunk.to_pylist()]
            row_indices = np.repeat(
                offset + np.arange(len(keys_by_doc)),
                [len(keys) for keys in keys_by_doc],
            )
            offset += len(keys_by_doc)
            line_numbers = pa.array(
                [line_number for keys in keys_by_doc for line_number in keys],
                pa.int32(),
            )
            locations = {
                "document": batch["document"].take(row_indices),
                "line": line_numbers,
            }
            yield pa.record_batch(
                locations
                | _split_keys(key for keys in keys_by_doc for key in keys.values())
            )


def _probe_filters(
    lines: pa.RecordBatch | pa.Table, filters: dict[int, CuckooFilter], num_shards: int
):
    shard_ids = lines["high"].to_numpy() % num_shards
    low = lines["low"].to_numpy()
    is_candidate = np.zeros(len(lines), bool)
    for shard_id, shard_filter in filters.items():
        in_shard = shard_ids == shard_id
        is_candidate[in_shard] = shard_filter.contains(low[in_shard])
    return lines.filter(is_candidate)


def _update_filter(shard: tuple, keys: pa.Table, old: pa.Table) -> pa.Table:
    """Update a shard's filter in place, or build it from the exact keys if it is missing or full."""
    low, was_repeated, is_repeated = (
        keys[name].to_numpy() for name in ("low", "was", "stays")
    )

    def update_or_rebuild() -> CuckooFilter:
        if len(old):
            with suppress(FilterFullError):
                shard_filter = CuckooFilter(old["content"][0].as_py())
                shard_filter.delete(low[was_repeated & ~is_repeated])
                shard_filter.insert(low[is_repeated & ~was_repeated])
                return shard_filter
        return CuckooFilter.holding(low[is_repeated])

    return pa.table({"shard": list(shard), "content": [update_or_rebuild().to_bytes()]})


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    def clean_text(text: bytes | None, lines_to_drop: set[int]) -> tuple:
        lines = (text or b"").split(b"\n")
        if lines_to_drop:
            text = b"\n".join(
                [
                    line
                    for line_number, line in enumerate(lines)
                    if line_number not in lines_to_drop
                ]
            )
        return text, len(lines), len(lines_to_drop)

    rows = zip(texts, numbers.to_pylist(), strict=True)
    return pa.array(
        [
            clean_text(text.as_py(), set(line_numbers or ()))
            for text, line_numbers in rows
        ],
        _CLEANED_TYPE,
    )
