"""Split a batch of texts into words and word shingles, represented as 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from gridomen.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


class TextBuffer:
    """UTF-8 texts concatenated into one byte array, with a space before each and padding after the last.

    ``eight_bytes`` is a strided view of the same memory, with a 64-bit integer at every byte offset.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        values = texts.to_pylist()
        joined = b" ".join([b"", *values, b" " * 8])
        self.data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self.eight_bytes = np.ndarray(
            len(self.data) - 7, "<i8", self.data, strides=(1,)
        )


class WordSpans:
    """Byte spans of words delimited by ASCII whitespace. ``fold_case`` lower-cases A to Z only."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self.texts = TextBuffer(texts, fold_case)
        data = self.texts.data
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, np.append(self.texts.starts, len(data))
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = self.texts.eight_bytes
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(tails + offsets * GOLDEN_GAMMA), lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle and the shingle count of each text.

        A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
        """
        padding = width - 1
        padded = np.zeros(len(self.hashes) + padding * len(self.counts), np.int64)
        padded[np.arange(len(self.hashes)) + padding * segment_ids(self.counts)] = (
            self.hashes
        )
        rolling_hashes = padded[: len(padded) - padding].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        text_starts = self.bounds[:-1] + padding * np.arange(len(shingle_counts))
        return (
            mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)]),
            shingle_counts,
        )
