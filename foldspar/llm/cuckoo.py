"""A cuckoo filter over digests (Fan et al., 2014) with two bytes per key, no false negatives and deletion support."""

from array import array
from collections.abc import Collection

_SLOTS_PER_ROW = 4
_MIN_ROWS = 16
_MAX_EVICTIONS = 500
_EMPTY = 0


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets (rows). The false positive rate is about 1 in 10,000.

    Keys must be uniformly distributed and at least ten bytes long, such as cryptographic digests.
    """

    def __init__(self, slots: bytes = bytes(2 * _SLOTS_PER_ROW * _MIN_ROWS)):
        self._slots = array("H", slots)
        self.rows = len(self._slots) // _SLOTS_PER_ROW

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: bytes) -> bool:
        fingerprint, buckets = self._locate(key)
        return self._find(fingerprint, buckets) is not None

    def add(self, key: bytes) -> bool:
        """Insert a key not yet present. Return False on overflow, which drops a key; rebuild with :meth:`resized`."""
        fingerprint, buckets = self._locate(key)
        for eviction in range(_MAX_EVICTIONS):
            free_slot = self._find(_EMPTY, buckets)
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            # Choose the slot to evict deterministically, so that a retried task builds the same filter.
            victim_slot = (
                buckets[0] * _SLOTS_PER_ROW + (fingerprint + eviction) % _SLOTS_PER_ROW
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            buckets = (self._other_row(buckets[0], fingerprint),)
        return False

    def remove(self, key: bytes) -> None:
        """Delete a key known to be present. Deleting an absent key could remove another with the same fingerprint."""
        self._slots[self._find(*self._locate(key))] = _EMPTY

    def resized(self, keys: Collection[bytes]) -> "CuckooFilter":
        """Build a larger filter from ``keys``. The keys are required because fingerprints alone cannot be rehashed."""
        new_filter = CuckooFilter(bytes(2 * len(self.to_bytes())))
        return (
            new_filter if all(map(new_filter.add, keys)) else new_filter.resized(keys)
        )

    def _locate(self, key: bytes) -> tuple[int, tuple[int, ...]]:
        """Derive the fingerprint and buckets from the trailing bytes, since a filter's keys may share a prefix."""
        fingerprint = int.from_bytes(key[-2:]) or 1
        bucket = int.from_bytes(key[-10:-2]) % self.rows
        return fingerprint, (bucket, self._other_row(bucket, fingerprint))

    def _other_row(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32) % self.rows

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * _SLOTS_PER_ROW
            if fingerprint in self._slots[start : start + _SLOTS_PER_ROW]:
                return self._slots.index(fingerprint, start)
        return None
