"""A cuckoo filter over 16-byte keys: approximate membership that supports deletion.

Every key has a 16-bit fingerprint and two candidate buckets of four slots. A key that was added is
always found; one that was not is found with a probability of about 1 in 8,000.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def filter_size(n_keys: int) -> int:
    """Buckets (a power of two) for `n_keys` at a load of at most about 80 %."""
    buckets = 1
    while buckets * SLOTS * 4 < n_keys * 5:
        buckets *= 2
    return buckets


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and both bucket numbers of an (n, 2) array of unsigned 64-bit key halves."""
    prints = ((keys[:, 0] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)).astype(np.uint64)
    first = keys[:, 1] & np.uint64(buckets - 1)
    return prints, first, _other(first, prints, buckets)


def _other(bucket: np.ndarray, prints: np.ndarray, buckets: int) -> np.ndarray:
    return (bucket ^ (prints * _MIX >> np.uint64(32))) & np.uint64(buckets - 1)


def as_halves(keys: list[bytes]) -> np.ndarray:
    """16-byte keys as an (n, 2) array of unsigned 64-bit halves."""
    return np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)


class CuckooFilter:
    """Add, discard and look up keys; `table` holds the fingerprints, zero for a free slot."""

    def __init__(self, buckets: int, table: bytes | None = None):
        self.buckets = buckets
        self.table = (
            np.zeros((buckets, SLOTS), dtype=np.uint16)
            if table is None
            else np.frombuffer(table, dtype=np.uint16).reshape(buckets, SLOTS).copy()
        )

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter of the given distinct keys, with room for twice as many more."""
        buckets = filter_size(3 * len(keys))
        while True:
            made = cls(buckets)
            if made.add(keys):
                return made
            buckets *= 2

    def add(self, keys: list[bytes]) -> bool:
        """Add keys; False if one found no room, after which the filter must be rebuilt larger."""
        if not keys:
            return True
        rng = np.random.default_rng(0)
        prints, first, second = _places(as_halves(keys), self.buckets)
        return all(self._place(int(p), int(a), int(b), rng) for p, a, b in zip(prints, first, second))

    def _place(self, fingerprint: int, first: int, second: int, rng: np.random.Generator) -> bool:
        for bucket in (first, second):
            row = self.table[bucket]
            for slot in range(SLOTS):
                if not row[slot]:
                    row[slot] = fingerprint
                    return True
        bucket = second
        for _ in range(500):
            slot = int(rng.integers(SLOTS))
            fingerprint, self.table[bucket, slot] = int(self.table[bucket, slot]), fingerprint
            bucket = int(_other(np.array([bucket], np.uint64), np.array([fingerprint], np.uint64), self.buckets)[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = fingerprint
                return True
        return False

    def discard(self, keys: list[bytes]) -> None:
        """Remove one fingerprint of each key; only keys that were added may be given."""
        if not keys:
            return
        for fingerprint, first, second in zip(*_places(as_halves(keys), self.buckets)):
            for bucket in (int(first), int(second)):
                found = np.flatnonzero(self.table[bucket] == fingerprint)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """Whether each key may have been added."""
        if not keys:
            return np.zeros(0, dtype=bool)
        prints, first, second = _places(as_halves(keys), self.buckets)
        wanted = prints.astype(np.uint16)[:, None]
        return (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)
