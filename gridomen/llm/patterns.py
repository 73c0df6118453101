"""Build a sequence packing plan from a length histogram. Plan size depends on capacity, not corpus size.

Enumerates patterns of a few lengths that fill a sequence, then solves a non-negative least squares
(NNLS) problem for the repeat counts that best match the histogram. See Krell et al. (2021),
"Efficient Sequence Packing without Cross-contamination". The integer part of each repeat count is
allocated first, and the remaining chunks are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

LENGTH_CLASSES = 96
PATTERN_DEPTH = 4

Plan = list[tuple[tuple[int, ...], int]]


def build_packing_plan(histogram: np.ndarray) -> Plan:
    """Return (chunk lengths in a sequence, sequence count) pairs that cover every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length n, and its last index is the sequence capacity.
    """
    remaining = histogram.astype(np.int64)
    return best_fit_decreasing(remaining, fit_patterns(remaining))


def fit_patterns(remaining: np.ndarray) -> Plan:
    """Fit length-class patterns, floor their repeat counts, and subtract their chunks from ``remaining`` in place.

    Lengths are bucketed into classes because there are too many exact-length patterns to enumerate.
    Residuals are weighted by length, because long leftover chunks are the hardest to pack.
    """
    capacity = len(remaining) - 1
    num_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = (2 * np.arange(capacity + 1) * num_classes + capacity) // (
        2 * capacity
    )
    class_counts = np.bincount(length_to_class, remaining)
    patterns = list(
        _integer_partitions(
            num_classes, PATTERN_DEPTH, np.flatnonzero(class_counts[1:])[::-1] + 1
        )
    )
    packing_matrix = np.zeros((num_classes + 1, len(patterns)))
    for pattern_idx, pattern in enumerate(patterns):
        for class_id in pattern:
            packing_matrix[class_id, pattern_idx] += 1
    weights = np.arange(num_classes + 1) / num_classes
    repeats = np.floor(
        nonnegative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
        + 1e-6
    )
    class_lengths = [
        np.flatnonzero(length_to_class == class_id)
        for class_id in range(num_classes + 1)
    ]
    plan = []
    for pattern_idx in np.flatnonzero(repeats):
        pending = int(repeats[pattern_idx])
        while pending and (
            lengths := _choose_exact_lengths(
                [class_lengths[c] for c in patterns[pattern_idx]], remaining
            )
        ):
            count = min(
                pending,
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
            np.subtract.at(remaining, lengths, count)
            plan.append((tuple(lengths), int(count)))
            pending -= count
    return plan


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises |matrix x - target|, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    tolerance = 1e-9 * np.abs(target).max(initial=1)
    for _ in range(30 * len(target)):
        free = np.flatnonzero(solution)
        neg_gradient = (target - matrix[:, free] @ solution[free]) @ matrix
        neg_gradient[free] = 0
        if neg_gradient.max(initial=0) <= tolerance:
            break
        free = np.append(free, neg_gradient.argmax())
        while (candidate := np.linalg.lstsq(matrix[:, free], target)[0]).min(
            initial=1
        ) <= 0:
            blocking = np.flatnonzero(candidate <= 0)
            step_sizes = solution[free[blocking]] / np.maximum(
                solution[free[blocking]] - candidate[blocking], 1e-300
            )
            solution[free] = np.maximum(
                solution[free] + step_sizes.min() * (candidate - solution[free]), 0
            )
            solution[free[blocking[step_sizes.argmin()]]] = 0
            free = free[solution[free] > 0]
        solution[free] = candidate
    return solution


def best_fit_decreasing(remaining: np.ndarray, plan: Plan) -> Plan:
    """Assign each chunk in ``remaining``, longest first, to the fullest sequence it fits in.

    Identical sequences are processed as a group, so run time does not grow with the counts.
    """
    capacity = len(remaining) - 1
    sequences_by_space = defaultdict(list)
    free_spaces = []

    def add_sequences(lengths: tuple[int, ...], count: int) -> None:
        free_space = capacity - sum(lengths)
        if count and lengths:
            if not sequences_by_space[free_space]:
                insort(free_spaces, free_space)
            sequences_by_space[free_space].append((lengths, count))

    for lengths, count in plan:
        add_sequences(lengths, count)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_chunks = int(remaining[length])
        while num_chunks:
            free_space, lengths, count = capacity, (), num_chunks
            if (idx := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces[idx]
                lengths, count = sequences_by_space[free_space].pop()
                if not sequences_by_space[free_space]:
                    free_spaces.pop(idx)
            chunks_per_sequence = min(free_space // length, num_chunks)
            num_filled = min(count, num_chunks // chunks_per_sequence)
            add_sequences(lengths, count - num_filled)
            add_sequences(lengths + (length,) * chunks_per_sequence, num_filled)
            num_chunks -= num_filled * chunks_per_sequence
    return [
        entry for free_space in free_spaces for entry in sequences_by_space[free_space]
    ]


def _integer_partitions(
    total: int, max_parts: int, parts: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_parts`` of ``parts`` (descending), with repetition."""
    for idx, part in enumerate(parts.tolist()):
        if part == total:
            yield (part,)
        elif part < total <= part * max_parts:
            for rest in _integer_partitions(total - part, max_parts - 1, parts[idx:]):
                yield (part, *rest)


def _choose_exact_lengths(slots: list[np.ndarray], remaining: np.ndarray) -> list[int]:
    """Choose one available length per slot, maximising the total without exceeding the capacity."""
    capacity = len(remaining) - 1
    choices = {0: []}
    for slot in slots:
        available = sorted(
            slot[remaining[slot] > 0].tolist(), key=lambda length: -remaining[length]
        )
        extended = {}
        for total, chosen in choices.items():
            for length in available:
                if (
                    total + length <= capacity
                    and total + length not in extended
                    and remaining[length] > chosen.count(length)
                ):
                    extended[total + length] = [*chosen, length]
            if (
                capacity in extended
                and slot is slots[-1]
                and len(chosen) == len(slots) - 1
            ):
                break
        choices = extended
    return choices[max(choices)] if choices else []
