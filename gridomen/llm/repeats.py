"""Exact substring deduplication using sharded run-length indexes.

An index of the whole corpus would not fit in one task, and unique text would not compress in it.
Instead, every window of the minimum length is sharded by content. A window's anchor is its substring
with the minimum hash, and its shard key is the text segment where that anchor first occurs. Identical
windows are therefore always co-located, adjacent windows are usually shuffled as one chunk, and windows
with a unique anchor are skipped. Each shard's input is highly repetitive, so its index compresses well.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    nvl,
    octet_length,
    sort_array,
    struct,
    substring,
    zip_with,
)

from gridomen.errors import SettingsError
from gridomen.llm.arrays import (
    GOLDEN_GAMMA,
    first_occurrence_mask,
    mix64,
    concat_ranges,
    run_bounds,
)
from gridomen.llm.bwt import RunLengthIndex
from gridomen.llm.cartesian import compact_windows
from gridomen.llm.corpus import (
    DistinctTexts,
    Records,
    SharedKeys,
    join_text_results,
    digest,
)
from gridomen.llm.parcels import group_batches_by_key
from gridomen.llm.runtime import (
    MAX_TASKS,
    Batches,
    Store,
    map_batches,
    scratch_space,
    stored,
    text_bytes,
)
from gridomen.llm.words import TextBuffer

SEGMENT_BYTES = 2048
HOT_SEGMENT_BYTES = 128
SECTION_BYTES = 4096
INDEX_BYTES = 1 << 16
TASK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 256

_HOT_SHARD = -1


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add ``n_bytes``, the ``removed`` spans and the ``kept`` bytes to each document.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere, in
    the same row or another. All occurrences are removed. Matches may overlap, never cross document
    boundaries, and are computed on the original input. ``removed`` holds the maximal spans as half-open
    (start, end) offsets. ``kept`` is binary because a span boundary can split a UTF-8 character.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged. Any other text that
    appears in multiple rows, including duplicate rows, is removed entirely. Document ids are ignored.
    """
    if min_bytes < 1:
        raise SettingsError("repeats must be at least one byte long")
    with scratch_space(documents.sparkSession) as store:
        texts = DistinctTexts(documents.withColumn("doc_id", lit(0)), store)
        spans = _find_repeated_spans(
            texts, min_bytes, max(1, min_bytes * 2 // 3), store
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        removals = stored(
            spans.groupBy("digest")
            .agg(sorted_spans.alias("spans"))
            .select("digest", _merged(col("spans")).alias("removed"))
        )
    text = text_bytes("document.text")
    removed_spans = coalesce("removed", array())
    retained_parts = zip_with(
        array_prepend(removed_spans["end"], lit(0).cast("long")),
        array_append(removed_spans["start"], octet_length(text).cast("long")),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    new_columns = {
        "n_bytes": octet_length(text).cast("long"),
        "removed": removed_spans,
        "kept": array_join(retained_parts, "").cast("binary"),
    }
    document = col("document")
    for name, column in new_columns.items():
        document = document.withField(name, column)
    return (
        join_text_results(documents, removals)
        .select(document.alias("document"))
        .select("document.*")
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. Spans are never nested, so their ends are sorted too."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: nvl(get(spans, i + 1).start > span.end, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )


def _find_repeated_spans(
    texts: DistinctTexts, length: int, anchor: int, store: Store
) -> DataFrame:
    """Return (digest, start, end) rows that together cover the repeated windows of each text.

    Chunks around a hot anchor would skew a single shard. They are searched as a separate corpus in
    which each window is its own anchor, so they reduce to a small number of distinct chunks.
    """

    def extract_keys(batch: pa.RecordBatch) -> Records:
        keys, text_idx, range_starts, _ = _extract_anchors(
            TextBuffer(batch["text"]), length, anchor
        )
        # Periodic text repeats an anchor throughout a section, but two occurrences are enough to detect that.
        section_ids = text_idx << 32 | range_starts // SECTION_BYTES
        emit_mask = first_occurrence_mask(keys, section_ids)
        emit_mask[~emit_mask] = first_occurrence_mask(
            keys[~emit_mask], section_ids[~emit_mask]
        )
        segment_bytes = SEGMENT_BYTES if anchor < length else HOT_SEGMENT_BYTES
        return (
            keys[emit_mask],
            batch["text_id"].to_numpy()[text_idx[emit_mask]],
            range_starts[emit_mask] // segment_bytes,
        )

    chunks = store(
        texts.with_shared_keys(
            extract_keys,
            partial(_split_into_chunks, length, anchor),
            "text_id long, offset long, shard long, text binary",
        ).withColumn("digest", digest(col("text")))
    )
    is_hot = col("shard") == _HOT_SHARD
    num_partitions = (
        chunks.agg(ceil(F.sum(octet_length("text")) / TASK_BYTES)).first()[0] or 1
    )
    shards = (
        chunks.filter(~is_hot)
        .groupBy("shard", "digest", "text")
        .agg(count("*").alias("copies"))
        .repartition(min(num_partitions, MAX_TASKS), "shard")
        .sortWithinPartitions("shard")
    )
    matches = map_batches(
        shards,
        partial(_search_shards, length),
        "shard long, digest binary, start long, end long",
    )
    if not chunks.filter(is_hot).isEmpty():
        hot_texts = DistinctTexts(
            chunks.filter(is_hot).withColumn("doc_id", lit(0)), store, density=8
        )
        hot_matches = _find_repeated_spans(hot_texts, length, length, store)
        matches = matches.unionByName(hot_matches.withColumn("shard", lit(_HOT_SHARD)))
    unique_texts = texts.table.filter("copies = 1").select("text_id", "digest")
    duplicate_texts = texts.table.filter(f"copies > 1 AND n_bytes >= {length}")
    return (
        chunks.join(matches, ["shard", "digest"])
        .selectExpr("text_id", "offset + start AS start", "offset + end AS end")
        .join(unique_texts, "text_id")
        .select("digest", "start", "end")
        .unionByName(
            duplicate_texts.selectExpr("digest", "0L AS start", "n_bytes AS end")
        )
    )


def _extract_anchors(texts: TextBuffer, length: int, anchor: int) -> Records:
    """Return each anchor's hash, its text index, and the half-open range of its window starts in that text."""
    hashes = texts.data * np.uint32(0x9E3779B1)
    hashed_bytes = 1
    while hashed_bytes < anchor:
        step = min(hashed_bytes, anchor - hashed_bytes)
        combined = hashes[:-step] * np.uint32(
            0x85EBCA6B + 0x3C6EF372 * hashed_bytes & 0xFFFFFFFF
        )
        combined += hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    values = np.zeros(len(texts.data), np.uint32)
    np.bitwise_or(hashes[1:], 1, out=values[1 : len(hashes)])
    num_candidates = np.maximum(texts.lengths - anchor + 1, 0)
    values[
        concat_ranges(texts.starts + num_candidates, texts.lengths - num_candidates + 1)
    ] = 0
    values[-8:] = 0
    windows = compact_windows(values, length - anchor + 1)
    range_starts, range_ends = windows.starts(length - anchor + 1)
    text_idx = np.searchsorted(texts.starts, windows.centre, "right") - 1
    keys = np.zeros(len(text_idx), np.int64)
    for offset in range(0, anchor, 8):
        keys = mix64(
            keys
            + (
                texts.eight_bytes[windows.centre + offset]
                << 8 * max(offset + 8 - anchor, 0)
            )
        )
    return (
        keys,
        text_idx,
        range_starts - texts.starts[text_idx],
        range_ends - texts.starts[text_idx],
    )


def _split_into_chunks(
    length: int, anchor: int, batch: pa.RecordBatch, shared: SharedKeys
) -> Batches:
    """Group consecutive windows with the same shard into chunks. Each window is in at most one chunk."""
    texts = TextBuffer(batch["text"])
    keys, text_idx, range_starts, range_ends = _extract_anchors(texts, length, anchor)
    matched_idx, shared_idx = shared.find(keys)
    if not len(matched_idx):
        return
    text_idx, range_starts, range_ends = (
        text_idx[matched_idx],
        range_starts[matched_idx],
        range_ends[matched_idx],
    )
    first_text_ids, segments = (label[shared_idx] for label in shared.labels)
    shard_ids = mix64(first_text_ids * GOLDEN_GAMMA + segments) & np.iinfo(np.int64).max
    if anchor < length:
        shard_ids[shared.counts[shared_idx] > HOT_ANCHOR_THRESHOLD] = _HOT_SHARD
    bounds = run_bounds(
        text_idx,
        shard_ids,
        matched_idx - np.arange(len(matched_idx)),
        range_starts // SECTION_BYTES,
    )
    text_idx, offsets, shard_ids = (
        text_idx[bounds[:-1]],
        range_starts[bounds[:-1]],
        shard_ids[bounds[:-1]],
    )
    ends = texts.starts[text_idx] + range_ends[bounds[1:] - 1] + length - 1
    chunks = [
        texts.data[start:end].tobytes()
        for start, end in zip(texts.starts[text_idx] + offsets, ends)
    ]
    yield pa.record_batch(
        {
            "text_id": batch["text_id"].take(text_idx),
            "offset": offsets,
            "shard": shard_ids,
            "text": chunks,
        }
    )


def _search_shards(length: int, batches: Batches) -> Batches:
    """Search each complete shard for repeats, combining small shards into one index."""
    buffer, buffered_bytes = [], 0
    for _, shard_batches in group_batches_by_key(batches, "shard"):
        for batch in shard_batches:
            buffer.append(batch)
            buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= INDEX_BYTES:
            yield _find_long_matches(pa.concat_batches(buffer), length)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_long_matches(pa.concat_batches(buffer), length)


def _find_long_matches(chunks: pa.RecordBatch, length: int) -> pa.RecordBatch:
    index = RunLengthIndex.build(chunks["text"].to_pylist())
    is_repeated = np.concatenate(
        [match_lengths >= length for match_lengths in index.matching_statistics()]
    )
    for (start, stop), copies in zip(
        pairwise(index.bounds), chunks["copies"].to_pylist()
    ):
        if copies > 1:
            is_repeated[start : stop - length] = True
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts = edges[0::2]
    ends = edges[1::2] + length - 1
    chunk_idx = np.searchsorted(index.bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "shard": chunks["shard"].take(chunk_idx),
            "digest": chunks["digest"].take(chunk_idx),
            "start": starts - index.bounds[chunk_idx],
            "end": ends - index.bounds[chunk_idx],
        }
    )
