"""Test SimHash against a reference implementation, and block-table search against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gridomen.execution import create_local_df
from gridomen.llm import simhash
from tests.llm.corpora import documents, odd_rows, read_sample_rows
from tests.support import rows_of


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").lower().encode().split()
    hashes, weights = [], []
    for start in range(max(len(words) - 4, 1)):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        hashes.append(shingle_hash)
        weights.append(
            min(sum(map(len, words[start : start + 5])), simhash.MAX_TERM_WEIGHT)
        )
    bits = np.unpackbits(
        np.array(hashes, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    return signed(
        sum(
            1 << bit
            for bit, votes in enumerate(np.array(weights) @ bits)
            if 2 * votes > sum(weights)
        )
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        text for _, text in odd_rows() + read_sample_rows("documents", "doc_id", "text")
    ]
    rows = [*enumerate(texts), (None, "no id"), (8, texts[8])]
    result = simhash.compute_fingerprints(documents(spark, rows), "doc_id", "hash")
    assert dict(rows_of(result, "doc_id", "fingerprint")) == {
        doc_id: reference_simhash(text) for doc_id, text in rows
    }
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_block_tables_find_each_pair_exactly_once_with_skewed_buckets(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(400)
    ]
    pairs = combinations(sorted(set(map(signed, values))), 2)
    expected = [
        (a, b, distance)
        for a, b in pairs
        if (distance := ((a ^ b) % 2**64).bit_count()) <= radius
    ]
    fingerprints_df = create_local_df(
        spark, [(None,), *((signed(value),) for value in values)], "fingerprint long"
    )
    assert (
        rows_of(simhash.find_near_fingerprint_pairs(fingerprints_df, radius))
        == expected
    )


def test_neighbour_summary_counts_duplicates_in_one_row_per_fingerprint(spark):
    fingerprints_df = create_local_df(
        spark,
        [(5, 0), (6, 0), (2, 0b111), (1, 0b111111), (9, -1)],
        "doc_id long, fingerprint long",
    )
    assert rows_of(simhash.summarise_neighbours(fingerprints_df)) == [
        (-1, 0, 9),
        (0, 2, 2),
        (0b111, 3, 1),
        (0b111111, 1, 1),
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        rows_of(
            simhash.summarise_neighbours(
                simhash.compute_fingerprints(documents(spark, []), "doc_id")
            )
        )
        == []
    )
