"""NumPy utilities for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# Any large odd number works; it must be odd to have an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` for each start and length."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from their predecessor. The first element is always True."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin wherever `is_run_start` is True."""
    (starts,) = is_run_start.nonzero()
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(is_run_start)
    return starts, ends - starts


def find_bounded_runs(
    is_run_start: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `find_runs`, but split each run into chunks of at most `max_length` elements."""
    starts, lengths = find_runs(is_run_start)
    chunk_counts = -(-lengths // max_length)
    offsets = max_length * ranges(np.zeros_like(chunk_counts), chunk_counts)
    return starts.repeat(chunk_counts) + offsets, np.minimum(
        lengths.repeat(chunk_counts) - offsets, max_length
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer to break linearity, so sums of hashes no longer reflect sums of their inputs."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return mixed ^ (mixed >> 29)


class SliceHasher:
    """64-bit polynomial rolling hash of array slices, in constant time per slice. Equal slices get equal hashes."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def of_slices(
        self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        prefix_sums = self._prefix_sums(values)
        return (prefix_sums[stops] - prefix_sums[starts]) * self._powers[stops]

    def of_windows(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of `window_size` values."""
        prefix_sums = self._prefix_sums(values)
        return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * self._powers[
            window_size : len(prefix_sums)
        ]

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(values):
            capacity = len(values) * 5 // 4 + 1
            self._powers = np.full(capacity, HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                capacity, pow(HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._inverse_powers[: len(values)], out=prefix_sums[1:])
        return prefix_sums
