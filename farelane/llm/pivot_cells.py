"""Pivot-based partitioning and per-tile neighbor search for a range join on unit vectors.

Throughout, r is the Euclidean distance that corresponds to the cosine threshold.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.arrays import to_list_array, lengths_to_offsets
from farelane.llm.components import min_reachable_nodes

# Bounds are widened by more than any rounding error, so they never prune a true match.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-9

_STRIP_ROWS = 128


def route(vectors: pa.Array, pivots: list[np.ndarray], threshold: float) -> pa.Array:
    """Return each vector's home cell (nearest pivot), followed by the cells it is replicated to."""
    dims = pc.list_value_length(vectors).to_numpy()
    cell_ids = np.arange(len(pivots))
    radius = _radius(threshold)
    rows, cells = [], []
    for dim in np.unique(dims):
        centers = np.stack([_resize_pivot(pivot, dim) for pivot in pivots])
        same_dim_rows = np.flatnonzero(dims == dim)
        for batch in np.array_split(
            same_dim_rows, math.ceil(len(same_dim_rows) / _STRIP_ROWS)
        ):
            distances = _distances(
                normalize_rows(_to_matrix(vectors.take(batch))), centers
            )
            home_cell = distances.argmin(axis=1, keepdims=True)
            min_distance = distances.min(axis=1, keepdims=True)
            # A neighbor within r is closer to its own pivot than to our home pivot, so by the
            # triangle inequality its pivot is at most 2r farther from us than the home pivot is.
            replicate = distances <= min_distance + 2 * radius
            # The segment to the neighbor must also cross the hyperplane bisecting the two pivots.
            pivot_separation = _distances(centers[home_cell[:, 0]], centers)
            replicate &= (
                distances**2 - min_distance**2
                <= 2 * radius * pivot_separation + _DISTANCE_TOLERANCE
            )
            # Replicate in only one direction per cell pair, alternating by parity to balance load.
            replicate &= np.where(
                (home_cell + cell_ids) % 2 == 0,
                cell_ids < home_cell,
                cell_ids > home_cell,
            )
            replica_rows, replica_cells = np.nonzero(replicate)
            rows += [batch, batch[replica_rows]]
            cells += [home_cell[:, 0], replica_cells]
    rows = np.concatenate(rows)
    cells = np.concatenate(cells).astype(np.int32)
    return to_list_array(
        cells[np.argsort(rows, kind="stable")], lengths_to_offsets(np.bincount(rows))
    )


def join_tile(
    key: tuple, rows: pa.Table, pivots: list[np.ndarray], threshold: float
) -> pa.Table:
    """Return the neighbor count and a component representative for each point matched in the tile."""
    dim, cell, left, right = (part.as_py() for part in key)
    tile = _Tile(rows, _resize_pivot(pivots[cell], dim), threshold)
    (left_core, left_outer), (right_core, right_outer) = tile.block(left), tile.block(
        right
    )
    tile.link_all(left_core, right_core)
    tile.compare(left_core, right_outer)
    tile.compare(left_outer, right_outer)
    if left != right:
        tile.compare(left_outer, right_core)
    representative_ids = rows["id"].take(tile.label)
    columns = {
        "point": rows["point"],
        "id": rows["id"],
        "links": tile.links,
        "connected": representative_ids,
    }
    return pa.table(columns).filter(tile.links > 0)


class _Tile:
    """The points of two blocks, each with a running neighbor count (``links``) and component ``label``."""

    def __init__(self, rows: pa.Table, pivot: np.ndarray, threshold: float):
        self._threshold = threshold
        self._radius = _radius(threshold)
        self._blocks = rows["block"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._raw = _to_matrix(rows["vector"].combine_chunks())
        self._unit = normalize_rows(self._raw)
        self._depth = np.linalg.norm(self._unit - pivot, axis=1)
        self.links = np.zeros(len(rows), np.int64)
        self.label = np.arange(len(rows))

    def block(self, block_id: int) -> list[np.ndarray]:
        """Sort a block's points by pivot distance and split them into core (within r/2) and outer."""
        points = np.flatnonzero(self._blocks == block_id)
        points = points[np.argsort(self._depth[points], kind="stable")]
        core_size = np.searchsorted(
            self._depth[points], self._radius / 2 - _DISTANCE_TOLERANCE
        )
        return np.split(points, [core_size])

    def link_all(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count and connect core points without comparing them: all match by the triangle inequality."""
        if np.array_equal(left, right):
            self.links[left] += self._copies[left].sum() - self._copies[left]
        else:
            self.links[left] += self._copies[right].sum()
            self.links[right] += self._copies[left].sum()
        if len(left) and len(right):
            self._connect(
                np.concatenate([left, right]), np.full(len(left) + len(right), left[0])
            )

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Find matches between two sorted arrays of points, or within one if it is passed twice."""
        is_self_join = np.array_equal(left, right)
        right_vectors = self._unit[right]
        right_distances = self._depth[right]
        for start in range(0, len(left), _STRIP_ROWS):
            batch = left[start : start + _STRIP_ROWS]
            # Neighbors differ by at most r in their distance to the pivot.
            low = (
                start
                if is_self_join
                else np.searchsorted(
                    right_distances, self._depth[batch[0]] - self._radius
                )
            )
            high = np.searchsorted(
                right_distances, self._depth[batch[-1]] + self._radius
            )
            cosines = (self._unit[batch] @ right_vectors[low:high].T).ravel()
            candidates = np.flatnonzero(cosines >= self._threshold - _COSINE_TOLERANCE)
            row, column = np.divmod(candidates, max(1, high - low))
            is_new = (column > row) | (not is_self_join)
            self._link_close(
                batch[row[is_new]],
                right[low + column[is_new]],
                cosines[candidates[is_new]],
            )

    def _link_close(
        self, left: np.ndarray, right: np.ndarray, cosines: np.ndarray
    ) -> None:
        for pair in np.flatnonzero(cosines < self._threshold + _COSINE_TOLERANCE):
            cosines[pair] = _cosine(self._raw[left[pair]], self._raw[right[pair]])
        left = left[cosines >= self._threshold]
        right = right[cosines >= self._threshold]
        np.add.at(self.links, left, self._copies[right])
        np.add.at(self.links, right, self._copies[left])
        self._connect(left, right)

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        labels = self.label
        self.label = min_reachable_nodes(len(labels), labels[left], labels[right])[
            labels
        ]


def _radius(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale rows to float64 values near 1 by a power of two, which is exact and keeps squares finite."""
    rows = rows.astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=-1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows as float64, avoiding overflow and underflow at extreme magnitudes."""
    rows = _rescale_rows(rows)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosine(left: np.ndarray, right: np.ndarray) -> float:
    """Compute cosine similarity with correctly rounded sums, so ties do not depend on tile shape."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )


def _resize_pivot(pivot: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad a pivot. Any point is a valid pivot, so one set serves all dimensions."""
    return pivot[:dim] if len(pivot) >= dim else np.pad(pivot, (0, dim - len(pivot)))


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squared_distances = (
        (rows**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * rows @ centers.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
