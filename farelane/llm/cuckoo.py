"""A cuckoo filter (Fan et al., 2014) for compact approximate set membership with deletion."""

import random

import numpy as np

_SLOTS = 4
_EMPTY = 0
_MAX_EVICTIONS = 500


class FilterFullError(RuntimeError):
    """An insert found no free slot. The filter has lost a key and must be rebuilt larger."""


class CuckooFilter:
    """Stores 64-bit hashes as 16-bit fingerprints, with a false positive rate of about 1 in 10,000.

    Each fingerprint has two candidate buckets. Either can be computed from the other and the
    fingerprint alone, so a fingerprint can be relocated without its original key.
    """

    def __init__(self, content: bytes):
        self._buckets = np.frombuffer(bytearray(content), np.uint16).reshape(-1, _SLOTS)
        self._mask = len(self._buckets) - 1

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``keys`` with capacity for at least 50% more."""
        num_buckets = 1 << (2 * len(keys) // _SLOTS).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS * num_buckets))
            try:
                cuckoo_filter.insert(keys)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be present. There are no false negatives."""
        fingerprints, first, second = self._places(keys)
        query = fingerprints[:, None]
        return ((self._buckets[first] == query) | (self._buckets[second] == query)).any(
            axis=1
        )

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys that are not yet present, evicting fingerprints to alternate buckets."""
        rng = random.Random(len(keys))
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._places(keys)
        ).tolist():
            if self._swap(alt_bucket, _EMPTY, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._swap(bucket, _EMPTY, fingerprint):
                    break
                slot = bucket, rng.randrange(_SLOTS)
                self._buckets[slot], fingerprint = fingerprint, int(self._buckets[slot])
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be present. Deleting an absent key may remove a colliding one."""
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._places(keys)
        ).tolist():
            if not any(
                self._swap(b, fingerprint, _EMPTY) for b in (bucket, alt_bucket)
            ):
                raise KeyError("the filter does not hold this key")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = np.maximum((keys >> 48) & 0xFFFF, 1)
        buckets = keys & self._mask
        return fingerprints, buckets, self._other_bucket(buckets, fingerprints)

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 7)) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
