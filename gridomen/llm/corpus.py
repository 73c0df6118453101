"""Deduplicate the texts of a corpus and find the keys that occur more than once.

Most shingles, min-hashes and anchors occur once in a corpus, and a text with only unique keys has
no duplicated content. Every duplicate search therefore starts by counting all keys.
"""

import copy
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
)

from gridomen.execution import fits_broadcast, with_join_hint, hint_join_by_size
from gridomen.llm.arrays import run_bounds
from gridomen.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    group_batches_by_key,
    unpack_messages,
)
from gridomen.llm.runtime import (
    Batches,
    Store,
    doc_id,
    map_batches,
    iter_slices,
    text_bytes,
)

BUNDLE_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
MAX_ID = 2**63 - 1

_ROW_BYTES = 64
_ROW_NUMBER_BITS = 33

Records = Sequence[np.ndarray]


def digest(column: Column) -> Column:
    """Return the binary SHA-256 digest, used to match equal values without shuffling them."""
    return unhex(sha2(column, 256))


def join_text_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and left join ``results`` on the text's ``digest``.

    The materialised results are broadcast if their measured size allows, to avoid shuffling the texts.
    Otherwise both sides use plain shuffles, so adaptive execution can split skewed partitions.
    """
    array_size_exprs = [
        f"32 * greatest(size(`{name}`), 0)"
        for name, dtype in results.dtypes
        if "array" in dtype
    ]
    (extra_row_bytes,) = results.selectExpr(
        f"ceil(avg({' + '.join(['32', *array_size_exprs])}))"
    ).first()
    keyed = documents.select(
        struct("*").alias("document"), digest(text_bytes()).alias("digest")
    )
    return keyed.join(
        with_join_hint(results, fits_broadcast(results, extra_row_bytes or 0)),
        "digest",
        "left",
    )


class SharedKeys:
    """A lookup of the keys in a group of texts that occur more than once in the corpus.

    ``counts`` holds each key's frequency, and ``labels`` holds the columns of its minimum label.
    """

    def __init__(self, records: Records) -> None:
        keys, self.counts, *self.labels = records or [np.empty(0, np.int64)] * 2
        self._index = pd.Index(keys)

    def __len__(self) -> int:
        return len(self._index)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the shared keys in ``keys`` and their indices into ``counts`` and ``labels``."""
        indices = self._index.get_indexer(keys)
        shared_positions = np.flatnonzero(indices >= 0)
        return shared_positions, indices[shared_positions]


class DistinctTexts:
    """The deduplicated texts of a corpus, so later stages avoid skew from exact duplicates.

    ``table`` holds a ``text_id``, the ``text`` bytes and their ``digest``, the number of ``copies``
    and their minimum document id, ``first_id``. It is stored in hash order and processed in bundles
    of consecutive rows. Bundles are sized for about one key per word, and ``density`` is the
    multiplier for texts that produce more.
    """

    def __init__(self, documents: DataFrame, store: Store, density: int = 1) -> None:
        self._store, self._density = store, density
        self.table = store(
            documents.select(doc_id(), text_bytes().alias("text"))
            .groupBy("text")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .withColumns(
                {
                    "text_id": monotonically_increasing_id(),
                    "digest": digest(col("text")),
                    "n_bytes": octet_length("text").cast("long"),
                }
            )
        )

    def only(self, selected_ids: DataFrame, store: Store) -> "DistinctTexts":
        """Return a copy with empty text wherever ``text_id`` is not in the materialised ``selected_ids``."""
        flagged = self.table.join(
            hint_join_by_size(
                selected_ids.select("text_id", lit(True).alias("chosen"))
            ),
            "text_id",
            "left",
        )
        masked_columns = {
            "text": expr("if(chosen, text, X'')"),
            "n_bytes": expr("if(chosen, n_bytes, 0)"),
        }
        result = copy.copy(self)
        result._store, result.table = store, store(
            flagged.withColumns(masked_columns).drop("chosen").orderBy("text_id")
        )
        return result

    def with_shared_keys(
        self,
        extract_keys: Callable[[pa.RecordBatch], Records],
        process_slice: Callable[[pa.RecordBatch, SharedKeys], Batches],
        schema: str,
    ) -> DataFrame:
        """Count keys across all texts, then call ``process_slice`` on the texts and their shared keys.

        Both callbacks receive slices of (text_id, first_id, copies, text). ``extract_keys`` returns
        uniformly distributed 64-bit keys, followed by any label columns. Counts are pre-aggregated
        within each bundle, so a key that occurs in every text shuffles only one record per bundle.
        """
        bundle_route, shard_route, bundle_id_col = self._layout()
        texts = self.table.select(
            bundle_id_col.alias("address"),
            col("text").alias("payload"),
            "text_id",
            coalesce("first_id", lit(MAX_ID)).alias("first_id"),
            "copies",
        )

        def emit_partial_counts(batches: Batches) -> Batches:
            for bundle_id, bundle_batches in group_batches_by_key(batches):
                key_records = [
                    extract_keys(text_slice)
                    for batch in bundle_batches
                    for text_slice in _text_slices(batch)
                ]
                keys, *labels = map(np.concatenate, zip(*key_records))
                (keys, *aggregates), _ = _aggregate_keys(
                    keys, np.ones_like(keys), *labels
                )
                shard_ids = ((keys >> 33) + (1 << 30)) * shard_route.size >> 31
                yield shard_route.send(
                    bundle_id,
                    shard_ids,
                    keys,
                    np.full_like(keys, bundle_id),
                    *aggregates,
                )

        def merge_partial_counts(batches: Batches) -> Batches:
            for shard_id, messages in group_batches_by_key(batches):
                keys, bundle_ids, *columns = _drop_singleton_keys(
                    unpack_messages(messages)
                )
                aggregates, (order, group_ids) = _aggregate_keys(keys, *columns)
                yield bundle_route.send(
                    shard_id,
                    bundle_ids[order],
                    *(aggregate[group_ids] for aggregate in aggregates),
                )

        def process_bundles(batches: Batches) -> Batches:
            for _, bundle_batches in group_batches_by_key(batches):
                messages, shared_keys = [], None
                for batch in bundle_batches:
                    n_messages = batch["text_id"].null_count
                    if n_messages:
                        messages.append(batch[:n_messages])
                    for text_slice in _text_slices(batch[n_messages:]):
                        if shared_keys is None:
                            shared_keys = SharedKeys(
                                _deduplicate_keys(unpack_messages(messages))
                            )
                        yield from process_slice(text_slice, shared_keys)

        partitioned_texts = bundle_route.gather(texts) if self._density > 1 else texts
        partial_counts = shard_route.gather(
            shard_route.forward(
                map_batches(partitioned_texts, emit_partial_counts, MESSAGE_SCHEMA)
            )
        )
        global_counts = self._store(
            bundle_route.forward(
                map_batches(partial_counts, merge_partial_counts, MESSAGE_SCHEMA)
            )
        )
        texts_and_counts = texts.unionByName(global_counts, allowMissingColumns=True)
        return map_batches(
            bundle_route.gather(texts_and_counts, "text_id"), process_bundles, schema
        )

    def _layout(self) -> tuple[Route, Route, Column]:
        """Return bundle and key shard routes sized by text bytes, and a zero-based bundle id column."""
        partition_id = shiftright("text_id", _ROW_NUMBER_BITS)
        n_partitions, max_partition_rows, total_rows, total_bytes = (
            self.table.groupBy(partition_id.alias("part"))
            .agg(
                count("*").alias("rows"),
                F.sum(col("n_bytes") + _ROW_BYTES).alias("size"),
            )
            .agg(F.max("part") + 1, F.max("rows"), F.sum("rows"), F.sum("size"))
            .fillna(1)
            .first()
        )
        total_bytes *= self._density
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        bundles_per_partition = math.ceil(
            max_partition_rows * total_bytes / total_rows / BUNDLE_BYTES
        )
        row_index = col("text_id") - shiftleft(partition_id, _ROW_NUMBER_BITS)
        bundle_id = partition_id * bundles_per_partition + floor(
            row_index / math.ceil(max_partition_rows / bundles_per_partition)
        )
        return (
            Route(n_partitions * bundles_per_partition),
            Route(max(parallelism, math.ceil(total_bytes / SHARD_BYTES))),
            bundle_id,
        )


def _text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = batch.rename_columns({"payload": "text"})
    return (texts[row_slice] for row_slice in iter_slices(texts["text"]))


def _aggregate_keys(
    keys: np.ndarray, counts: np.ndarray, *labels: np.ndarray
) -> tuple[Records, Records]:
    """Return the sorted distinct keys with their summed counts and lexicographically smallest labels.

    Also return the permutation that sorts the input, and the group index of each sorted record.
    """
    order = np.argsort(keys)
    keys = keys[order]
    offsets = run_bounds(keys)
    group_starts = offsets[:-1]
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    aggregates = [keys[group_starts], np.add.reduceat(counts[order], group_starts)]
    is_min = np.ones(len(keys), bool)
    for label in labels:
        values = np.where(is_min, label[order], MAX_ID)
        aggregates.append(np.minimum.reduceat(values, group_starts))
        is_min &= values == aggregates[-1][group_ids]
    return aggregates, (order, group_ids)


def _drop_singleton_keys(records: Records) -> Records:
    keys, _, counts, *_ = records
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    shared_positions = np.flatnonzero(
        (counts > 1) | pd.Series(keys, copy=False).isin(duplicate_keys).to_numpy()
    )
    return [column[shared_positions] for column in records]


def _deduplicate_keys(records: Records) -> Records:
    """Keep the first record per key, since a bundle split across two tasks can send the same key twice."""
    if not records:
        return records
    is_first = ~pd.Series(records[0], copy=False).duplicated().to_numpy()
    return [column[is_first] for column in records]
