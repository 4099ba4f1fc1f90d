"""An exact reference count table whose updates write only the changed keys.

Like an LSM tree, the table is stored as a few layers of signed deltas, and a key's count is the
sum across layers. Layers of similar size are compacted, so both the number of layers and the
write amplification grow logarithmically with table size.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelane.sources.parquet import read_parquet
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import materialize


class Layer(NamedTuple):
    """A materialized layer of ``size`` rows, one per key, with its source ``path`` if loaded."""

    rows: DataFrame
    size: int
    path: str = ""


@dataclass(frozen=True)
class ReferenceCounts:
    """An immutable table snapshot. The last column is the count; the others form a non-null key."""

    no_rows: DataFrame
    layers: tuple[Layer, ...]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        schema: str,
        base_dir: str,
        layer_sizes: Mapping[str, int],
    ) -> "ReferenceCounts":
        """Load the table from the layer manifest returned by :meth:`save`."""
        size_by_path = {
            f"{base_dir}/{name}": size for name, size in layer_sizes.items()
        }
        layers = (
            Layer(read_parquet(spark, path, schema), size_by_path[path], path)
            for path in size_by_path
        )
        return replace(cls.empty(spark, schema), layers=tuple(layers))

    @classmethod
    def empty(cls, spark: SparkSession, schema: str) -> "ReferenceCounts":
        """Create an empty table, in which every key has a count of 0."""
        return cls(create_small_dataframe(spark, [], schema), ())

    def save(self, base_dir: str, subdir: str) -> dict[str, int]:
        """Write any layers not loaded from ``base_dir`` to a new ``subdir``.

        Return a manifest that maps every layer's relative path to its row count.
        """
        layer_sizes = {}
        for index, layer in enumerate(self.layers):
            path = layer.path
            if not path.startswith(f"{base_dir}/"):
                path = f"{base_dir}/{subdir}/layer-{index}"
                layer.rows.write.parquet(path)
            layer_sizes[path.removeprefix(f"{base_dir}/")] = layer.size
        return layer_sizes

    def totals(self) -> DataFrame:
        """Return the total count per key, omitting keys whose count is 0."""
        return self._summed(self._entries(self.layers))

    def add(self, deltas: DataFrame) -> tuple["ReferenceCounts", DataFrame]:
        """Return the updated snapshot and each changed key's ``before`` and ``after`` counts."""
        *key_cols, count_col = self.no_rows.columns
        delta_layer = self._store(self.no_rows.union(deltas))
        changes_df = delta_layer.rows.selectExpr(
            *key_cols, "0L AS before", f"{count_col} AS after"
        )
        if self.layers:
            existing_df = self._entries(self.layers).join(
                delta_layer.rows, key_cols, "semi"
            )
            combined_df = changes_df.union(
                existing_df.selectExpr(
                    *key_cols, f"{count_col} AS before", f"{count_col} AS after"
                )
            )
            changes_df = (
                combined_df.groupBy(*key_cols)
                .sum("before", "after")
                .toDF(*combined_df.columns)
            )

        older_layers = list(self.layers)
        to_compact = [delta_layer]
        while older_layers and older_layers[-1].size <= 2 * sum(
            layer.size for layer in to_compact
        ):
            to_compact.append(older_layers.pop())
        top_layer = (
            self._store(self._entries(to_compact))
            if len(to_compact) > 1
            else delta_layer
        )
        return replace(self, layers=(*older_layers, top_layer)), changes_df

    def _entries(self, layers: Iterable[Layer]) -> DataFrame:
        return reduce(lambda acc, layer: acc.union(layer.rows), layers, self.no_rows)

    def _summed(self, deltas: DataFrame) -> DataFrame:
        *key_cols, count_col = self.no_rows.columns
        return (
            deltas.groupBy(*key_cols)
            .agg(F.sum(count_col).alias(count_col))
            .filter(col(count_col) != 0)
        )

    def _store(self, deltas: DataFrame) -> Layer:
        layer_df = materialize(self._summed(deltas))
        return Layer(layer_df, layer_df.count())
