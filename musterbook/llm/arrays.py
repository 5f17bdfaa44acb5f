"""Vectorized hashing and range arithmetic for code that runs inside Spark tasks.

Ragged data is stored as a flat array plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. The result is sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning each element's zero-based code and each code's count."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, np.bincount(codes)


def is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    codes, counts = factorize_values(
        hashes + groups.astype(np.uint64) * GOLDEN_RATIO_64
    )
    return counts[codes] > 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row of unsigned 64-bit integers."""
    positions = expand_ranges(1, lengths).view(np.uint64)
    return row_sums(
        mix64(values + positions * GOLDEN_RATIO_64), lengths_to_offsets(lengths)
    )


def rolling_hashes(values: np.ndarray, window_size: int, stride: int = 1) -> np.ndarray:
    """Hash the ``window_size`` values that start at each position, spaced ``stride`` apart."""
    num_windows = max(len(values) - (window_size - 1) * stride, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(0, window_size * stride, stride):
        hashes += values[shift : shift + num_windows]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share the same minimizer."""

    starts: np.ndarray
    windows: np.ndarray
    chosen: np.ndarray
    bounds: np.ndarray


def winnow(
    hashes: np.ndarray, window_size: int, starts: np.ndarray, window_counts: np.ndarray
) -> MinimizerRuns:
    """Select the position of the minimum hash in each sliding window, taking the leftmost on ties.

    Row ``i`` has ``window_counts[i]`` windows, starting at ``starts[i]``. Selection depends only on
    a window's contents, so identical windows get the same minimizer regardless of position.
    """
    window_mins = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_size += step

    stops = starts + np.maximum(window_counts, 0)
    is_boundary = np.zeros(stops.max(initial=len(window_mins)) + 1, bool)
    is_boundary[1 : len(window_mins)] = window_mins[1:] != window_mins[:-1]
    is_boundary[starts] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, starts)
    run_counts = np.searchsorted(boundaries, stops) - first_runs
    run_ids = expand_ranges(first_runs, run_counts)
    min_positions = (window_mins[boundaries[run_ids]] & _LOW_32_MASK).view(np.int64)
    return MinimizerRuns(
        boundaries[run_ids],
        boundaries[run_ids + 1] - boundaries[run_ids],
        min_positions,
        lengths_to_offsets(run_counts),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays.

    uint64 hashes are reinterpreted as int64 because Spark integers are signed.
    """
    columns = [
        values.view(np.int64) if getattr(values, "dtype", None) == np.uint64 else values
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unnest(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into row indices and one array per field. Null counts as empty."""
    row_indices = offsets_to_row_indices(
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    )
    return row_indices, *(field.to_numpy() for field in column.flatten().flatten())
