"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set of hashes that supports deletion."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit hash in one of two buckets.

    Lookups have no false negatives and a false positive rate of about 0.01%.
    """

    def __init__(self, stored: bytes):
        self._table = np.frombuffer(stored, "<u2").reshape(-1, _SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from ``hashes`` with a load factor of at most 2/3."""
        n_buckets = 1 << (3 * len(hashes) // (2 * _SLOTS)).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _SLOTS * n_buckets))).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._homes(hashes)
        return self._has(buckets, fingerprints) | self._has(
            self._alternatives(buckets, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes that are not already members.

        Returns False if the filter is full, in which case it has lost entries and must be rebuilt.
        """
        buckets, fingerprints = self._homes(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per bucket per round. Evicted fingerprints retry in their alternate bucket.
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS, size=len(first_idx)),
            )
            evicted = self._table[targets, slots]
            self._table[targets, slots] = fingerprints[first_idx]
            alt_buckets = self._alternatives(targets, evicted)[evicted != 0]
            buckets = np.concatenate([np.delete(buckets, first_idx), alt_buckets])
            fingerprints = np.concatenate(
                [np.delete(fingerprints, first_idx), evicted[evicted != 0]]
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting a non-member could remove a member with the same fingerprint."""
        buckets, fingerprints = self._homes(hashes)
        while len(fingerprints):
            buckets = np.where(
                self._has(buckets, fingerprints),
                buckets,
                self._alternatives(buckets, fingerprints),
            )
            if not self._has(buckets, fingerprints).all():
                raise KeyError("only members can be deleted")
            targets, first_idx = np.unique(buckets, return_index=True)
            self._table[
                targets,
                (self._table[targets] == fingerprints[first_idx, None]).argmax(axis=1),
            ] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _homes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & len(self._table) - 1, np.maximum(
            hashes >> 48 & 0xFFFF, 1
        ).astype(np.uint16)

    def _alternatives(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (buckets ^ fingerprints.astype(np.int64) * 0x5BD1E995) & len(
            self._table
        ) - 1

    def _has(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._table[buckets] == fingerprints[:, None]).any(axis=1)
