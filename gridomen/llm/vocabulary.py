"""A table-backed language model vocabulary and the encoding of texts as token ids."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
)

from gridomen.execution import fits_broadcast, create_local_df
from gridomen.llm.arrays import lengths_to_offsets, concat_ranges, run_bounds
from gridomen.llm.parcels import Route, group_batches_by_key
from gridomen.llm.runtime import Batches, Store, map_batches, iter_slices
from gridomen.llm.words import WordSpans

JOIN_PASSES = 8
PASS_BYTES = 64 << 20

_SLICE_BYTES = 4 << 20
_ROW_NUMBER_BITS = 33

# Out-of-vocabulary (OOV) words are encoded by shape: a length bucket plus the classes of the first
# byte and the last two bytes. A byte in none of the classes below is treated as a symbol.
_BYTE_CLASSES = (
    range(0x61, 0x7B),
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    range(0x80, 0x100),
    b".",
    b",",
    b"!?:;",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class), 7)
        for byte in range(256)
    ]
)
_LENGTH_TO_BUCKET = np.array([0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 3])
START, END = 1, 2
_MAX_REPEATS = 12
_FIRST_SHAPE_ID = END + _MAX_REPEATS + 1
FIRST_WORD_ID = _FIRST_SHAPE_ID + 8 * 8 * 8 * 4


class WordEncoder:
    """Maps words to token ids. Words in ``entries`` have their own id; OOV words get a word shape id.

    A word that repeats the previous word is encoded by its position in the run. Otherwise, a text
    consisting of one repeated common word would have the lowest perplexity.
    """

    def __init__(self, entries: pa.Table) -> None:
        self.entries = entries
        self._words = pd.Index(entries["word"].to_numpy())
        self._numbers = np.append(entries["token"].to_numpy(), 0)

    def of(self, words: WordSpans) -> np.ndarray:
        """Return the token id of each word."""
        tokens = self._numbers[self._words.get_indexer(words.hashes)]
        oov_idx = np.flatnonzero(tokens < FIRST_WORD_ID)
        starts = words.starts[oov_idx]
        ends = words.ends[oov_idx]
        shapes = _LENGTH_TO_BUCKET[
            np.minimum(ends - starts, len(_LENGTH_TO_BUCKET) - 1)
        ]
        for positions in starts, np.maximum(starts, ends - 2), ends - 1:
            shapes = 8 * shapes + _BYTE_TO_CLASS[words.texts.data[positions]]
        tokens[oov_idx] = _FIRST_SHAPE_ID + shapes
        repeat_idx = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        repeat_idx = repeat_idx[~np.isin(repeat_idx, words.bounds)]
        run_lengths = np.diff(run_bounds(repeat_idx - np.arange(len(repeat_idx))))
        tokens[repeat_idx] = END + np.minimum(
            concat_ranges(1, run_lengths), _MAX_REPEATS
        )
        return tokens

    def sequence(self, texts: pa.Array, order: int) -> np.ndarray:
        """Encode and concatenate the texts, padding each with ``order - 1`` START tokens and a trailing END."""
        words = WordSpans(texts)
        text_starts = words.bounds[:-1] + order * np.arange(len(texts)) + order - 1
        padded = np.full(len(words.starts) + order * len(texts), START)
        padded[concat_ranges(text_starts, words.counts)] = self.of(words)
        padded[text_starts + words.counts] = END
        return padded

    @cached_property
    def index(self) -> pd.Index:
        """Index of all reserved (non-word) token ids, followed by the ids in ``entries``."""
        return pd.Index(np.append(np.arange(FIRST_WORD_ID), self._numbers[:-1]))


@dataclass(frozen=True)
class Vocabulary:
    """A materialised ``table`` mapping each ``word`` hash to a ``token`` id. All ids are below ``size``."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, texts: DataFrame, min_count: int, store: Store) -> "Vocabulary":
        """Build a vocabulary of the words that occur at least ``min_count`` times.

        Frequent words get small token ids, which compress well.
        """

        def count_words(batches: Batches) -> Batches:
            for batch in _slice_batches(batches):
                yield pa.record_batch(
                    [*np.unique(WordSpans(batch["text"]).hashes, return_counts=True)],
                    ["word", "count"],
                )

        partial_counts = map_batches(
            texts.select("text"), count_words, "word long, count long"
        )
        words = store(
            partial_counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where(col("count") >= min_count)
        )
        ranked = store(
            words.orderBy(desc("count"), "word").select(
                "word", monotonically_increasing_id().alias("id")
            )
        ).withColumn("part", shiftright("id", _ROW_NUMBER_BITS))
        partition_stats = sorted(
            ranked.groupBy("part").agg(F.min("id"), count("*")).collect()
        )
        start_ids = (
            FIRST_WORD_ID
            + lengths_to_offsets([row_count for *_, row_count in partition_stats])
        ).tolist()
        offsets = [
            (partition, start_id - min_id)
            for (partition, min_id, _), start_id in zip(partition_stats, start_ids)
        ]
        with_offsets = ranked.join(
            broadcast(
                create_local_df(texts.sparkSession, offsets, "part long, offset long")
            ),
            "part",
        )
        return cls(
            store(
                with_offsets.select("word", (col("id") + col("offset")).alias("token"))
            ),
            start_ids[-1],
        )

    def map_slices(
        self,
        texts: DataFrame,
        func: Callable[[pa.RecordBatch, WordEncoder], pa.RecordBatch],
        schema: str,
        store: Store,
    ) -> DataFrame:
        """Apply ``func`` to each slice of ``texts`` with an encoder covering its words, and materialise the result.

        The vocabulary is broadcast if its measured size allows. Otherwise, texts are bucketed by the hash
        column ``row``, and each bucket's distinct words are joined with the vocabulary. This shuffles the
        texts, so they are processed in passes, split by the hash column ``key``.
        """
        if not fits_broadcast(self.table):
            size = total_bytes(texts)
            num_passes = min(JOIN_PASSES, 1 + size // PASS_BYTES)
            splits = (
                texts.where(pmod("key", lit(num_passes)) == pass_idx)
                for pass_idx in range(num_passes)
            )
            results = [
                store(self._joined(split, size / num_passes, func, schema))
                for split in splits
            ]
            return reduce(DataFrame.unionByName, results)

        broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
            self.table.toArrow()
        )

        def apply_with_broadcast(batches: Batches) -> Batches:
            encoder = WordEncoder(broadcast_vocab.value)
            return (func(batch, encoder) for batch in _slice_batches(batches))

        try:
            return store(map_batches(texts, apply_with_broadcast, schema))
        finally:
            broadcast_vocab.destroy()

    def _joined(
        self,
        texts: DataFrame,
        size: float,
        func: Callable[[pa.RecordBatch, WordEncoder], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        vocab_columns = self.table.columns

        def extract_distinct_words(batches: Batches) -> Batches:
            for bucket_id, bucket_batches in group_batches_by_key(batches):
                words = np.empty(0, np.int64)
                for batch in _slice_batches(bucket_batches):
                    words = pd.unique(np.append(words, WordSpans(batch["text"]).hashes))
                yield pa.record_batch(
                    {"address": np.full_like(words, bucket_id), "word": words}
                )

        def apply_with_joined_entries(batches: Batches) -> Batches:
            for _, bucket_batches in group_batches_by_key(batches):
                entries, encoder = [], None
                for batch in bucket_batches:
                    num_entries = batch["row"].null_count
                    if encoder is None:
                        entries.append(batch[:num_entries].select(vocab_columns))
                    for text_slice in _slice_batches([batch[num_entries:]]):
                        encoder = encoder or WordEncoder(pa.Table.from_batches(entries))
                        yield func(text_slice, encoder)

        route = Route(max(1, math.ceil(size / _SLICE_BYTES)))
        bucketed = texts.withColumn("address", pmod("row", lit(route.size)))
        lookup_keys = map_batches(
            route.gather(bucketed.select("address", "text")),
            extract_distinct_words,
            "address long, word long",
        )
        combined = bucketed.unionByName(
            lookup_keys.join(self.table.hint("merge"), "word"), allowMissingColumns=True
        )
        return map_batches(
            route.gather(combined, "row"), apply_with_joined_entries, schema
        )


def total_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, with a per-row overhead so that empty texts also count."""
    return texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    )
