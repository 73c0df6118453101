"""Compact windows: Cartesian tree nodes that each represent many subsequences.

The root of a sequence's Cartesian tree is its leftmost minimum, and the values on either side
form its subtrees. A node at ``centre`` whose subtree spans ``left`` to ``right`` is the minimum of
exactly those subsequences that lie in the span and contain the centre. See Peng, Wang and Deng
(2023), "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation".
"""

from typing import NamedTuple

import numpy as np

from gridomen.llm.arrays import sliding_extreme


class Windows(NamedTuple):
    """Tree nodes sorted by position. ``left`` is inclusive and ``right`` is exclusive."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of start positions for each node's subsequences of length ``width``."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def compact_windows(values: np.ndarray, width: int) -> Windows:
    """Return the nodes that span at least ``width`` values, about two nodes per ``width`` values.

    ``values`` holds sequences of positive integers with a zero before, between and after them.
    Only the top of each tree is built: its nodes are the sliding-window minima, and each span is
    bounded by the nearest smaller neighbours among those nodes.
    """
    padding = np.zeros(width - 1, values.dtype)
    minima = sliding_extreme(
        np.minimum, np.concatenate((padding, values, padding)), width
    )
    is_window_min = sliding_extreme(np.maximum, minima, width) == values
    is_window_min[1:-1] &= (values[:-2] | values[1:-1] | values[2:]) != 0
    nodes = np.flatnonzero(is_window_min)
    node_values = values[nodes]
    nonzero_indices = np.flatnonzero(node_values)
    left = nodes[_nearest(node_values, nonzero_indices, -1, np.greater)] + 1
    right = nodes[_nearest(node_values, nonzero_indices, 1, np.greater_equal)]
    has_min_width = right - left >= width
    return Windows(
        left[has_min_width], nodes[nonzero_indices[has_min_width]], right[has_min_width]
    )


def _nearest(
    node_values: np.ndarray, indices: np.ndarray, step: int, is_descendant: np.ufunc
) -> np.ndarray:
    """Find the nearest non-descendant of each node in ``indices``, in the direction given by ``step``."""
    neighbours = np.arange(step, len(node_values) + step)
    pending = indices
    pending_values = node_values.take(indices)
    candidates = indices + step
    while len(
        unresolved := is_descendant(
            node_values.take(candidates), pending_values
        ).nonzero()[0]
    ):
        pending = pending.take(unresolved)
        pending_values = pending_values.take(unresolved)
        neighbours[pending] = candidates = neighbours.take(candidates.take(unresolved))
    return neighbours.take(indices)
