"""Pack tokenised documents into fixed-capacity training sequences.

Only the histogram of chunk lengths is collected to the driver, and only the packing plan is sent back
to the executors. The n-th chunk of a given length is assigned to the plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from gridomen.errors import InputError, SettingsError
from gridomen.execution import collect_bounded, create_local_df, hint_join_by_size
from gridomen.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from gridomen.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary, valid_text
from gridomen.llm.patterns import Plan, build_packing_plan
from gridomen.llm.runtime import Batches, doc_id, map_batches, iter_slices, stored

SEQUENCE_CAPACITY = 4096
PIECES_PER_SORT = 4096

_SLOT_SCHEMA = "length long, first_rank long, seats long, first_sequence long, first_offset long, each long"


def chunk_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns (doc_id, piece, start, length, ids), with the ids as little-endian 32-bit integers. Null
    or empty text yields the single token ``end_id``. Duplicate rows each produce their own chunks.
    """
    if capacity < 1:
        raise SettingsError("a sequence must hold at least one token")
    broadcast_vocabulary = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenise_and_chunk(batches: Batches) -> Batches:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES)
        ):
            encoded = broadcast_vocabulary.value.encode(batch["text"])
            token_ids = np.insert(
                encoded.values.to_numpy().astype("<u4"),
                encoded.offsets.to_numpy()[1:],
                end_id,
            )
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_idx = segment_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
            buffers = map(
                pa.py_buffer,
                (lengths_to_offsets(4 * lengths).astype(np.int32), token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), [None, *buffers]
                    ),
                }
            )

    texts_df = documents_df.select(doc_id(), valid_text().alias("text"))
    return map_batches(
        texts_df,
        tokenise_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    ordered by a hash of their columns, so the result does not depend on partitioning. Duplicate rows
    each get a slot. Raises ``InputError`` if a length is null, below 1 or above ``capacity``.
    """
    row_struct = struct("*")
    hashed_df = stored(
        chunks_df.select(
            row_struct.alias("piece"),
            col("length").cast("long"),
            xxhash64(row_struct).alias("hash"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in collect_bounded(
        hashed_df.groupBy("length").count(), capacity, "piece lengths"
    ):
        if not 1 <= (length or 0) <= capacity:
            raise InputError(
                f"a piece of length {length} cannot be packed into {capacity} tokens"
            )
        histogram[length] = count
    slots_df = create_local_df(
        chunks_df.sparkSession,
        _iter_slot_rows(build_packing_plan(histogram)),
        _SLOT_SCHEMA,
    )

    # Salt frequent lengths to rank them in buckets; cumulative bucket sizes give each bucket's starting rank.
    num_buckets = lit(np.ceil(histogram / PIECES_PER_SORT).astype(np.int64))[
        col("length").cast("int")
    ]
    hashed_df = hashed_df.withColumn("part", pmod("hash", num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_offsets_df = stored(
        hashed_df.groupBy("length", "part")
        .count()
        .select("length", "part", bucket_offset.alias("origin"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("hash")) - 1
    )
    assigned_df = (
        hashed_df.withColumn("place", rank_in_bucket)
        .join(hint_join_by_size(bucket_offsets_df), ["length", "part"])
        .join(hint_join_by_size(slots_df), "length")
        .withColumn("seat", expr("origin + place - first_rank"))
        .filter("seat >= 0 AND seat < seats")
    )
    chunk_struct = col("piece").withField(
        "sequence_id", expr("first_sequence + seat div each")
    )
    chunk_struct = chunk_struct.withField(
        "offset", expr("first_offset + seat % each * length")
    )
    return assigned_df.select(chunk_struct.alias("piece")).select("piece.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "binary(array_join(cast(pieces.ids AS array<string>), '')) AS ids",
        )
    )


def _iter_slot_rows(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each run of equal chunk lengths in each packing pattern."""
    slot_counts, sequence_id = Counter(), 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, run in groupby(lengths):
            slots_per_sequence = len(list(run))
            yield length, slot_counts[
                length
            ], slots_per_sequence * num_sequences, sequence_id, offset, slots_per_sequence
            slot_counts[length] += slots_per_sequence * num_sequences
            offset += slots_per_sequence * length
        sequence_id += num_sequences
