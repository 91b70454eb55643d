"""A compressed set of positions supporting rank and select (Lemire et al., "Roaring Bitmaps", 2016).

Positions are partitioned into chunks of 65,536. Each non-empty chunk is stored in the most compact of
three container types. Queries combine cumulative cardinalities with a lookup in a single container.
"""

from dataclasses import dataclass

import numpy as np

CHUNK_SIZE = 2**16
_WORD_BITS = 64


@dataclass(frozen=True)
class ArrayContainer:
    """A sparse chunk stored as a sorted array of members."""

    members: np.ndarray

    def __len__(self) -> int:
        return len(self.members)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


@dataclass(frozen=True)
class BitmapContainer:
    """A dense chunk stored as one bit per position."""

    words: np.ndarray

    def __len__(self) -> int:
        return int(np.bitwise_count(self.words).sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices, bit_offsets = np.divmod(positions, _WORD_BITS)
        lower_bits_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return _prefix_sums(np.bitwise_count(self.words))[
            word_indices
        ] + np.bitwise_count(self.words[word_indices] & lower_bits_mask)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices, local_ranks = _locate(
            _prefix_sums(np.bitwise_count(self.words)), ranks
        )
        bits = np.unpackbits(
            self.words[word_indices, None].view(np.uint8), axis=1, bitorder="little"
        )
        return word_indices * _WORD_BITS + (
            bits.cumsum(axis=1, dtype=np.int64) > local_ranks[:, None]
        ).argmax(axis=1)


@dataclass(frozen=True)
class RunContainer:
    """A run-length encoded chunk stored as the first and last member of each run."""

    firsts: np.ndarray
    lasts: np.ndarray

    def __len__(self) -> int:
        return int(self._lengths().sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lengths = self._lengths()
        run_indices = np.maximum(
            np.searchsorted(self.firsts, positions, "right") - 1, 0
        )
        return _prefix_sums(lengths)[run_indices] + np.clip(
            positions - self.firsts[run_indices], 0, lengths[run_indices]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_indices, local_ranks = _locate(_prefix_sums(self._lengths()), ranks)
        return self.firsts[run_indices] + local_ranks

    def _lengths(self) -> np.ndarray:
        return self.lasts.astype(np.int64) - self.firsts + 1


Container = ArrayContainer | BitmapContainer | RunContainer


@dataclass(frozen=True)
class RoaringSet:
    """A Roaring bitmap: the ids of non-empty ``chunks``, their containers, and the cumulative cardinality ``before`` each."""

    chunks: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> "RoaringSet":
        """Build a set from the positions where a boolean mask is true."""
        chunk_masks = {
            start // CHUNK_SIZE: mask[start : start + CHUNK_SIZE]
            for start in range(0, len(mask), CHUNK_SIZE)
        }
        containers = {
            chunk_id: _smallest_container(chunk_mask)
            for chunk_id, chunk_mask in chunk_masks.items()
            if chunk_mask.any()
        }
        return cls(
            np.array(list(containers), np.int64),
            list(containers.values()),
            _prefix_sums([*map(len, containers.values())]),
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each position."""
        chunk_ids, local_positions = np.divmod(positions, CHUNK_SIZE)
        ranks = self.before[np.searchsorted(self.chunks, chunk_ids)]
        for chunk_id, container in zip(self.chunks, self.containers):
            ranks[chunk_ids == chunk_id] += container.rank(
                local_positions[chunk_ids == chunk_id]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        container_indices, local_ranks = _locate(self.before, ranks)
        members = self.chunks[container_indices] * CHUNK_SIZE
        for index in np.unique(container_indices):
            members[container_indices == index] += self.containers[index].select(
                local_ranks[container_indices == index]
            )
        return members


def _smallest_container(mask: np.ndarray) -> Container:
    run_boundaries = np.diff(mask, prepend=False, append=False)
    array_bytes = 2 * np.count_nonzero(mask)
    run_bytes = 2 * np.count_nonzero(run_boundaries)
    bitmap_bytes = CHUNK_SIZE // 8
    if array_bytes <= min(run_bytes, bitmap_bytes):
        return ArrayContainer(np.flatnonzero(mask).astype(np.uint16))
    if run_bytes < bitmap_bytes:
        starts, ends = np.flatnonzero(run_boundaries).reshape(-1, 2).T
        return RunContainer(starts.astype(np.uint16), (ends - 1).astype(np.uint16))
    return BitmapContainer(
        np.packbits(np.pad(mask, (0, CHUNK_SIZE - len(mask))), bitorder="little").view(
            "<u8"
        )
    )


def _prefix_sums(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _locate(
    prefix_sums: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the segment containing each rank, and the local rank within that segment."""
    segment_indices = np.searchsorted(prefix_sums, ranks, "right") - 1
    return segment_indices, ranks - prefix_sums[segment_indices]
