"""Test that packing plans meet their bounds and that packed sequences preserve the input tokens."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridomen.execution import create_local_df
from gridomen.llm import packing, patterns, queries
from tests.llm.corpora import documents, odd_rows, read_sample_rows
from tests.llm.test_bpe import VOCABULARY_FILES, both, reference_round_trip
from tests.support import rows_of, sample_folder


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(reference_round_trip(VOCABULARY_FILES[0], text)[0] + [1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.lists(st.integers(0, 50) | st.just(0), min_size=1, max_size=24))
@settings(deadline=None)
def test_plan_assigns_every_chunk_exactly_once(counts):
    plan = patterns.build_packing_plan(np.array([0, *counts]))
    assert all(sum(lengths) <= len(counts) for lengths, _ in plan)
    assigned_counts = Counter(
        length for lengths, count in plan for length in lengths * count
    )
    assert [assigned_counts[length + 1] for length in range(len(counts))] == counts


def test_plan_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 23, 23] * 300, minlength=101)
    assert (
        sum(count for _, count in patterns.best_fit_decreasing(histogram, [])) == 1100
    )
    assert sum(count for _, count in patterns.build_packing_plan(histogram)) == 900


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097) * 100_003
    plan = patterns.build_packing_plan(histogram)
    assert len(plan) < 20_000
    assert (
        sum(count for _, count in plan) <= 1.002 * (histogram @ np.arange(4097)) / 4096
    )


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((12, 40))
    target = rng.random(12)
    solution = patterns.nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and negative_gradient.max() < 1e-8
        and np.allclose(negative_gradient[solution > 0], 0)
    )


def test_sample_packing_is_lossless_and_near_optimal(spark):
    packed = queries.packed_chunks(spark, sample_folder("sf0.001")).toArrow()
    chunks = list(
        reference_chunks(read_sample_rows("documents", "doc_id", "text"), 4096)
    )
    assert rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        (*chunk_key, len(ids), zlib.crc32(ids)) for *chunk_key, ids in chunks
    )
    assert (
        count_gapless_sequences(packed, 4096)
        <= math.ceil(sum(len(ids) for *_, ids in chunks) / 4096) + 1
    )


def test_packing_round_trips_edge_cases_and_skewed_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SORT", 50)
    rows = [*odd_rows(), *((n, "the same few words") for n in range(300))]
    chunks = packing.chunk_documents(
        documents(spark, rows), both(VOCABULARY_FILES[0])[0], end_id=1, capacity=256
    )
    packed = packing.pack_chunks(chunks, 256)
    count_gapless_sequences(packed, 256)
    unpacked = Counter()
    for sequence in packing.assemble_sequences(packed).collect():
        chunk_tokens = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(zip(sequence.doc_ids, map(bytes, chunk_tokens)))
    assert unpacked == Counter(
        (doc_id, bytes(ids)) for doc_id, *_, ids in reference_chunks(rows, 256)
    )


def test_pack_chunks_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        packing.pack_chunks(
            packing.chunk_documents(
                documents(spark, []), both(VOCABULARY_FILES[0])[0], 1
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length 9"):
        packing.pack_chunks(create_local_df(spark, [(9,)], "length int"), 8)
