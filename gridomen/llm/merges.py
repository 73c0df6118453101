"""Vectorised byte-pair encoding (BPE) using speculative tokenisation with an exact fallback.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023, "Formalizing BPE Tokenization"). Candidate tokens
can therefore be generated by greedy longest match and then validated pairwise.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from gridomen.errors import InputError
from gridomen.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

LONG_WORD_LENGTH = 64

_NO_TOKEN = -1


class MergeTable:
    """BPE merge rules of a vocabulary, as rows of (left, right, merged) token ids ordered by rank.

    A word is a sequence of symbols: its bytes, with 256 added to the last to mark the end of the word.
    ``alphabet`` maps symbols to token ids. Words are passed concatenated, with their ``bounds`` or
    ``lengths``. Intermediate results have one element per symbol, with each token stored at the
    position of its first symbol and -1 elsewhere.
    """

    def __init__(self, alphabet: np.ndarray, merges: np.ndarray, size: int) -> None:
        left, right, self._merged = merges.T
        self._alphabet = alphabet
        self._never = len(merges)
        self._pairs = pd.Index(left << 32 | right)
        self._born, self._left, self._right = np.full((3, size), -1)
        self._born[self._merged] = np.arange(len(merges))
        self._left[self._merged], self._right[self._merged] = left, right
        is_ordered = np.maximum(self._born[left], self._born[right]) < np.arange(
            len(merges)
        )
        if not is_ordered.all() or len(np.unique(self._merged)) < len(merges):
            raise InputError(
                "each token must come from one merge, of tokens that exist by then"
            )
        self._edges, self._spelt = self._trie(merges)

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words, returning the concatenated token ids and the word offsets into them."""
        base_tokens = self._alphabet[symbols]
        tokens = self.speculate(base_tokens, bounds)
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        word_ids = segment_ids(np.diff(bounds))[positions]
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(
            tokens[positions[pair_idx]], tokens[positions[pair_idx + 1]]
        )
        failed_words = pd.unique(word_ids[pair_idx[~is_compatible]])
        lengths = np.diff(bounds)[failed_words]
        short_word_positions = concat_ranges(
            bounds[failed_words[lengths <= LONG_WORD_LENGTH]],
            lengths[lengths <= LONG_WORD_LENGTH],
        )
        tokens[short_word_positions] = self.merge(
            base_tokens[short_word_positions], lengths[lengths <= LONG_WORD_LENGTH]
        )
        for word_id in failed_words[lengths > LONG_WORD_LENGTH]:
            span = slice(bounds[word_id], bounds[word_id + 1])
            tokens[span] = self._merge_long(base_tokens[span])
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        return tokens[positions], np.searchsorted(positions, bounds)

    def speculate(self, base_tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Generate candidate tokens by greedy longest match.

        Long words are split into segments to bound the number of iterations.
        """
        segment_counts = -(-np.diff(bounds) // LONG_WORD_LENGTH)
        start = np.repeat(
            bounds[:-1], segment_counts
        ) + LONG_WORD_LENGTH * concat_ranges(0, segment_counts)
        end = np.append(start[1:], bounds[-1])
        tokens = np.full(len(base_tokens), _NO_TOKEN)
        while len(start):
            longest_match = base_tokens[start]
            match_end = start + 1
            active_idx = np.flatnonzero(match_end < end)
            node = longest_match[active_idx]
            cursor = match_end[active_idx]
            while len(active_idx):
                edge = self._edges.get_indexer(node << 32 | base_tokens[cursor])
                cursor += 1
                edge_tokens = self._spelt[edge]
                match_idx = np.flatnonzero(edge_tokens != _NO_TOKEN)
                (
                    longest_match[active_idx[match_idx]],
                    match_end[active_idx[match_idx]],
                ) = (edge_tokens[match_idx], cursor[match_idx])
                remaining_idx = np.flatnonzero((edge >= 0) & (cursor < end[active_idx]))
                active_idx = active_idx[remaining_idx]
                node = edge[remaining_idx] + len(self._born)
                cursor = cursor[remaining_idx]
            tokens[start] = longest_match
            start = match_end[match_end < end]
            end = end[match_end < end]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary is not crossed by any merge of rank below ``rank_limit``.

        The merges that produced the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not have a merge rule that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx, limit = np.arange(len(left)), (
            np.full(len(left), self._never) if rank_limit is None else rank_limit
        )
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank, right_rank = self._born[left], self._born[right]
            remaining_idx = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pair_idx, left, right, left_rank, right_rank = (
                a[remaining_idx] for a in (pair_idx, left, right, left_rank, right_rank)
            )
            undo_left = left_rank > right_rank
            # When ranks are tied, the leftmost merge is applied first.
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left, right = np.where(undo_left, self._right[left], left), np.where(
                undo_left, right, self._left[right]
            )
        return is_compatible

    def merge(self, base_tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply exact BPE, merging the leftmost lowest-rank pair of every word in each iteration."""
        result = base_tokens.copy()
        tokens = base_tokens.copy()
        positions = np.arange(len(base_tokens))
        ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), self._never)[
            : len(tokens)
        ]
        ranks[lengths_to_offsets(lengths)[1:] - 1] = self._never
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 < self._never
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[merge_idx] = result[positions[merge_idx]] = self._merged[
                ranks[merge_idx]
            ]
            result[positions[merge_idx + 1]] = _NO_TOKEN
            ranks[merge_idx] = self._never
            has_right_idx = merge_idx[merge_idx + 2 < bounds[1:][can_merge]]
            has_left_idx = merge_idx[merge_idx > bounds[:-1][can_merge]]
            ranks[has_right_idx] = self._ranks(
                tokens[has_right_idx], tokens[has_right_idx + 2]
            )
            ranks[has_left_idx - 1] = self._ranks(
                tokens[has_left_idx - 1], tokens[has_left_idx]
            )
            remaining = np.repeat(can_merge, lengths)
            remaining[merge_idx + 1] = False
            remaining = np.flatnonzero(remaining)
            tokens = tokens[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            lengths = lengths[can_merge] - 1
        return result

    def _merge_long(self, base_tokens: np.ndarray) -> list[int]:
        """Apply exact BPE to one word using a heap, in O(n log n) time versus O(n^2) for ``merge``."""
        tokens = base_tokens.tolist()
        count = len(base_tokens)
        next_idx = list(range(1, count + 1))
        prev_idx = list(range(-1, count))

        def get_pair_rank(left_idx: int) -> int:
            if (
                left_idx < 0
                or next_idx[left_idx] == count
                or tokens[left_idx] == _NO_TOKEN
            ):
                return self._never
            return self._rank_of.get(
                tokens[left_idx] << 32 | tokens[next_idx[left_idx]], self._never
            )

        heap = sorted((get_pair_rank(left_idx), left_idx) for left_idx in range(count))
        while heap[0][0] < self._never:
            queued_rank, left_idx = heapq.heappop(heap)
            if get_pair_rank(left_idx) == queued_rank:
                right_idx = next_idx[left_idx]
                tokens[left_idx], tokens[right_idx] = (
                    int(self._merged[queued_rank]),
                    _NO_TOKEN,
                )
                next_idx[left_idx] = next_idx[right_idx]
                prev_idx[next_idx[left_idx]] = left_idx
                for changed_idx in prev_idx[left_idx], left_idx:
                    heapq.heappush(heap, (get_pair_rank(changed_idx), changed_idx))
        return tokens

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), range(self._never)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.minimum(ranks.view(np.uint64), self._never).view(np.int64)

    def _trie(self, merges: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves. Return its edges and the token each completes, or -1."""
        is_compatible = self.compatible(
            merges[:, 0], merges[:, 1], np.arange(len(merges))
        )
        expansions = {
            base_token: [base_token] for base_token in self._alphabet.tolist()
        }
        edges, token_by_edge = {}, {}
        for left, right, merged in merges[is_compatible].tolist():
            if left in expansions and right in expansions:
                node, *suffix = expansions[merged] = (
                    expansions[left] + expansions[right]
                )
                for base_token in suffix:
                    node = edges.setdefault(node << 32 | base_token, len(edges)) + len(
                        self._born
                    )
                token_by_edge[node - len(self._born)] = merged
        tokens = np.full(len(edges) + 1, _NO_TOKEN)
        tokens[list(token_by_edge)] = list(token_by_edge.values())
        return pd.Index(list(edges), dtype=np.int64), tokens
