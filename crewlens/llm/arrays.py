"""NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_reduce(
    combine, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Combine every `width` consecutive items by doubling, where each value covers `covered`."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def gram_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A hash of every `width` consecutive items, which depends on their order."""
    return mix64(
        sliding_reduce(lambda left, right: mix64(left) + right, hashes, width, covered)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For consecutive lists of the given sizes, the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each list in a flat array; 0 for an empty list."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as sorted ranges that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in one of the half-open ranges."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_ranges(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive portions that exceed `limit` by at most their last item."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist())


class SortedHashIndex(NamedTuple):
    """Sorted 64-bit hashes with a directory of their top bits, for look-ups in about one probe."""

    keys: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        bits = len(keys).bit_length() + 1
        sizes = np.bincount((keys >> (64 - bits)).view(np.int64), minlength=1 << bits)
        stopper = np.array([np.iinfo(np.uint64).max], np.uint64)
        directory = np.zeros(len(sizes), np.int32)
        np.cumsum(sizes[:-1], dtype=np.int32, out=directory[1:])
        return cls(np.concatenate([keys, stopper]), directory)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The first position of each hash, or -1 if it is absent."""
        slots = wanted >> (65 - len(self.directory).bit_length())
        positions = self.directory[slots.view(np.int64)].astype(np.int64)
        met = self.keys[positions]
        behind = np.flatnonzero(met < wanted)
        while len(behind):
            positions[behind] += 1
            met[behind] = self.keys[positions[behind]]
            behind = behind[met[behind] < wanted[behind]]
        positions[(met != wanted) | (positions == len(self.keys) - 1)] = -1
        return positions
