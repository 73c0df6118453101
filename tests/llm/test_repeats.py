"""Test the run-length BWT index and repeated-byte removal against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridomen.llm import queries
from gridomen.llm.bwt import END, FIRST_BYTE, SEPARATOR, RunLengthIndex
from gridomen.llm.repeats import HOT_ANCHOR_THRESHOLD, remove_repeated_bytes
from tests.llm.corpora import documents, odd_rows, random_text, read_sample_rows
from tests.support import rows_of, sample_folder

strings = st.lists(
    st.text("ab \0", max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[n : n + length])
        for text in texts
        for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text) + 1, bool)
        for n in range(len(text) - length + 1):
            if window_counts[hash(text[n : n + length])] > 1:
                removed_mask[n : n + length] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask[:-1]].tobytes()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


@given(strings)
@settings(deadline=None)
def test_index_runs_match_brute_force_bwt(texts):
    symbols = [
        symbol
        for text in texts
        for symbol in (*(byte + FIRST_BYTE for byte in text), SEPARATOR)
    ] + [END]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    runs = [
        (symbol, list(run))
        for symbol, run in groupby(suffix_array, lambda start: symbols[start - 1])
    ]
    index = RunLengthIndex.build(texts)
    assert list(zip(index.symbols, index.lengths, index.heads, index.tails)) == [
        (symbol, len(run), run[0], run[-1]) for symbol, run in runs
    ]


@given(strings)
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeat_length_at_each_position(texts):
    counts = Counter(
        text[a:b]
        for text in texts
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
    )
    expected = [
        sum(counts[text[a:b]] > 1 for b in range(a + 1, len(text) + 1))
        for text in texts
        for a in range(len(text) + 1)
    ]
    assert (
        np.concatenate(
            list(RunLengthIndex.build(texts).matching_statistics(step=7))
        ).tolist()
        == expected
    )


def test_matches_brute_force_on_sample_data(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
            read_sample_rows("documents", "doc_id", "text"), 200
        )
    ]
    assert rows_of(
        queries.repeated_byte_counts(spark, sample_folder("sf0.001"))
    ) == sorted(expected)


@pytest.mark.parametrize("length", [200, 9])
def test_matches_brute_force_on_boundaries_hot_anchors_and_edge_case_rows(
    spark, length
):
    rng = random.Random(1)
    minimal, short, common = (
        "".join(rng.choices("pqrstuvw", k=size))
        for size in (length, length - 1, 2 * length)
    )
    texts = [
        f"1{minimal}2",
        f"3{minimal}4",
        f"5{short}6",
        f"7{short}8",
        minimal[:5],
        minimal[5:],
        f"ä{common}é",
        f"Ĥ{common}è",
    ]
    texts += [
        f"{random_text(n % 90, 3)}{common[n % 7 :]}{random_text(n, 2)}"
        for n in range(HOT_ANCHOR_THRESHOLD + 50)
    ]
    texts += [
        f"{random_text('own', 50)} | {random_text('own', 50)}",
        "ab" * length,
        "z" * length,
    ]
    rows = [*enumerate(texts), *(odd_rows() if length == 200 else [])]
    result = remove_repeated_bytes(documents(spark, rows), length).collect()
    assert {row.digest for row in result} == {"my digest"}
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
