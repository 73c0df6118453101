"""A run-length Burrows-Wheeler transform (BWT) index of one shard of text.

The BWT of repetitive text has few runs of equal symbols, so the index stores only those runs and
the suffix array samples at their boundaries. See Gagie, Navarro and Prezza (2018), "Optimal-Time Text
Indexing in BWT-runs Bounded Space", and Kärkkäinen, Manzini and Puglisi (2009), "Permuted
Longest-Common-Prefix Array", for why match lengths inside runs follow from those at the boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridomen.llm.arrays import lengths_to_offsets, run_bounds, stable_argsort

END, SEPARATOR, FIRST_BYTE = 0, 1, 2

_SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of concatenated strings, each followed by a separator.

    ``heads`` and ``tails`` are the text positions of the first and last suffix of each run.
    ``matches`` holds the longest common prefix (LCP) length of each head and the previous run's
    tail. ``bounds`` holds the offset of each string, followed by the offset of the end marker.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    matches: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> "RunLengthIndex":
        """Build the index from a full suffix array, retaining only the runs and their samples."""
        offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        text = (
            np.frombuffer(b" ".join([*strings, b" "]), np.uint8).astype(np.int64)
            + FIRST_BYTE
        )
        text[offsets[1:] - 1] = SEPARATOR
        text[-1] = END
        suffix_array, ranks_by_level = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = run_bounds(bwt)
        heads = suffix_array[run_offsets[:-1]]
        tails = suffix_array[run_offsets[1:] - 1]
        lcp = np.zeros(len(heads), np.int64)
        for level, ranks in reversed(list(enumerate(ranks_by_level))):
            lcp[1:] += (
                ranks[heads[1:] + lcp[1:]] == ranks[tails[:-1] + lcp[1:]]
            ) << level
        return cls(
            bwt[run_offsets[:-1]], np.diff(run_offsets), heads, tails, lcp, offsets
        )

    def matching_statistics(self, step: int = 1 << 16) -> Iterator[np.ndarray]:
        """Yield, for each text position in order, the length of its longest match starting elsewhere.

        The longest match is with the previous or next suffix in sorted order. Inside a run it is one
        shorter than at the previous position, so it is derived from the nearest preceding sample.
        Matches do not cross string boundaries. Lengths are yielded in arrays of up to ``step`` values.
        """
        prev_match_ends = _sort_match_ends(self.heads, self.heads + self.matches)
        next_match_ends = _sort_match_ends(
            self.tails, self.tails + np.append(self.matches[1:], 0)
        )
        string_ends = self.bounds[:-1], self.bounds[1:] - 1
        for start in range(0, self.bounds[-1], step):
            stop = min(start + step, self.bounds[-1])
            prev_ends, next_ends, limit = (
                _forward_fill(*samples, start, stop)
                for samples in (prev_match_ends, next_match_ends, string_ends)
            )
            yield np.minimum(np.maximum(prev_ends, next_ends), limit) - np.arange(
                start, stop
            )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. Also return ranks for substrings of length 1, 2, 4, etc."""

    def pack_rank_pairs(level_ranks: np.ndarray, length: int, bits: int) -> np.ndarray:
        pairs = level_ranks.astype(np.int64) << bits
        pairs[:-length] |= level_ranks[length:]
        return pairs

    ranks_by_level, bits = [
        text,
        pack_rank_pairs(text, 1, _SYMBOL_BITS),
    ], 2 * _SYMBOL_BITS
    while True:
        pairs = pack_rank_pairs(
            ranks_by_level[-1], 1 << (len(ranks_by_level) - 1), bits
        )
        suffix_array = stable_argsort(pairs)
        pairs = pairs[suffix_array]
        ranks = np.zeros(len(text), np.int32)
        np.cumsum(pairs[1:] != pairs[:-1], out=ranks[1:])
        if ranks[-1] == len(text) - 1:
            return suffix_array, ranks_by_level
        ranks_by_level.append(np.empty_like(ranks))
        ranks_by_level[-1][suffix_array] = ranks
        bits = int(ranks[-1]).bit_length()


def _sort_match_ends(
    positions: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = stable_argsort(positions)
    return positions[order], ends[order]


def _forward_fill(
    positions: np.ndarray, values: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the value of the last sample at or before each position in ``[start, stop)``."""
    first, last = np.searchsorted(positions, [start + 1, stop])
    edges = np.concatenate(([start], positions[first:last], [stop]))
    return np.repeat(values[first - 1 : last], np.diff(edges))
