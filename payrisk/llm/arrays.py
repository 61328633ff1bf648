"""NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise 64-bit hash across integer arrays of equal length."""
    hashes = np.uint64(GOLDEN_RATIO_64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading zero, so `values[a:b]` sums to `sums[b] - sums[a]`."""
    return np.concatenate(([0], np.cumsum(values)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of `starts` and `counts`."""
    offsets = prefix_sums(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split a sequence into slices under `max_weight`, not counting each slice's last element."""
    starts = run_starts(prefix_sums(weights)[:-1] // max_weight).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


class SortedHashIndex:
    """An index over sorted, distinct, uniformly distributed hashes, bucketed by leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._directory = prefix_sums(bucket_sizes)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `keys`, or -1 if it is not found."""
        indices = self._directory[(keys >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < keys[pending]]
        is_found = (self._hashes[indices] == keys) & (indices < len(self._hashes) - 1)
        return np.where(is_found, indices, -1)


class InvertedIndex:
    """Maps each value in an unsigned integer array to all indices where it occurs."""

    def __init__(self, values: np.ndarray):
        hashes = mix64(values)
        self._order = np.argsort(hashes, kind="stable")
        self._starts = run_starts(hashes[self._order])
        self._counts = np.diff(self._starts, append=len(values))
        self._distinct = SortedHashIndex(hashes[self._order[self._starts]])

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `keys` and the indexed array."""
        run_ids = self._distinct.find(mix64(keys))
        key_indices = np.flatnonzero(run_ids >= 0)
        starts = self._starts[run_ids[key_indices]]
        counts = self._counts[run_ids[key_indices]]
        return (
            np.repeat(key_indices, counts),
            self._order[concat_ranges(starts, counts)],
        )
