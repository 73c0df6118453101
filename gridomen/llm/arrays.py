"""NumPy helpers for ragged arrays, stored as many short sequences concatenated into one flat array."""

import numpy as np
import pandas as pd

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    bits = values.astype(np.int64, copy=False).view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def first_occurrence_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of each hash within its group."""
    return (
        ~pd.Series(hashes + group_ids * GOLDEN_GAMMA, copy=False)
        .duplicated()
        .to_numpy()
    )


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum in log(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def spans_with_min_coverage(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, ...]:
    """Return the sorted maximal half-open spans covered by at least ``min_coverage`` input spans."""
    events = np.sort(np.concatenate((2 * starts, 2 * ends + 1)))
    last_at_position = run_bounds(events >> 1)[1:] - 1
    is_covered = np.cumsum(1 - 2 * (events & 1))[last_at_position] >= min_coverage
    boundaries = (events >> 1)[last_at_position][np.diff(is_covered, prepend=False)]
    return boundaries[0::2], boundaries[1::2]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Faster when value and index pack into 63 bits."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    packed = values.astype(np.int64, copy=False) << index_bits | np.arange(len(values))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers, with the first column as primary sort key."""
    order = stable_argsort(columns[-1])
    for column in columns[-2::-1]:
        order = order[stable_argsort(column[order])]
    return order
