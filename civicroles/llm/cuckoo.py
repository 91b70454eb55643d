"""Cuckoo filter: approximate set membership with deletion (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit hash in one of two buckets.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, table: bytes):
        self._table = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, leaving spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))).add(
            hashes
        ):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._table)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        return (
            np.hstack(
                [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
            )
            == fingerprints[:, None]
        ).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add hashes. Return False if the filter overflowed, in which case it lost an entry and must be rebuilt."""
        rng = np.random.default_rng(0)
        for fingerprint, bucket in zip(*self._locate(hashes)):
            for _ in range(MAX_KICKS):
                if self._replace(bucket, 0, fingerprint) or self._replace(
                    self._other(bucket, fingerprint), 0, fingerprint
                ):
                    break
                slot = rng.integers(SLOTS_PER_BUCKET)
                self._table[bucket, slot], fingerprint = fingerprint, np.uint64(
                    self._table[bucket, slot]
                )
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously added hashes."""
        for fingerprint, bucket in zip(*self._locate(hashes)):
            if not (
                self._replace(bucket, fingerprint, 0)
                or self._replace(self._other(bucket, fingerprint), fingerprint, 0)
            ):
                raise KeyError("a hash that was never added cannot be removed")

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints and their primary buckets. A fingerprint is never 0, which marks an empty slot."""
        return (hashes >> 48) % 0xFFFF + 1, hashes % len(self._table)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (fingerprint * 0x5BD1E995 % len(self._table))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = np.flatnonzero(self._table[bucket] == old)[:1]
        self._table[bucket, slots] = new
        return len(slots) > 0
