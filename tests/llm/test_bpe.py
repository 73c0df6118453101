"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridomen.execution import create_local_df
from gridomen.llm import bpe, queries
from gridomen.llm.merges import MergeTable
from tests.llm.corpora import documents, odd_rows, random_text, read_sample_rows
from tests.support import rows_of, sample_folder

VOCABULARY_FILES = [bpe.WORD_VOCABULARY, "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "İ",
    "Σ",
    "ß",
    "×",
    "Þ",
    "́",
    "\x1c",
]
EDGE_CASE_STRINGS += [
    " ",
    "\n",
    "\x85",
    " ",
    " ",
    "aaa",
    "the",
    "ing",
    "12",
    "!!",
    "-",
    "é",
    "漢",
    "\U0001f600",
]


@cache
def both(name):
    return bpe.Vocabulary(bpe.vocabulary_path(name)), Tokenizer.from_file(
        bpe.vocabulary_path(name)
    )


def reference_round_trip(name, text):
    ids = both(name)[1].encode(text or "", add_special_tokens=False).ids
    return ids, both(name)[1].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=12
        ).map("".join),
        min_size=1,
    )
)
@settings(deadline=None)
def test_round_trip_matches_reference_for_arbitrary_text(name, texts):
    ids = both(name)[0].encode(pa.array(texts))
    actual = zip(ids.to_pylist(), both(name)[0].decode(ids).to_pylist())
    assert list(actual) == [reference_round_trip(name, text) for text in texts]


def test_encoding_matches_reference_for_all_latin_1_pairs():
    text = " ".join(chr(a) + chr(b) for a in range(256) for b in range(256))
    assert both(VOCABULARY_FILES[0])[0].encode(pa.array([text])).to_pylist() == [
        reference_round_trip(VOCABULARY_FILES[0], text)[0]
    ]


def test_incorrect_speculation_falls_back_to_exact_merge():
    a, b, c, bc, ab = range(5)
    table = MergeTable(np.arange(3), np.array([(b, c, bc), (a, b, ab)]), 5)
    word = np.array([a, b, c])
    bounds = np.array([0, 3])
    assert table.speculate(word, bounds).tolist() == [ab, -1, c]
    assert table.compatible(np.array([ab, a]), np.array([c, bc])).tolist() == [
        False,
        True,
    ]
    assert table.encode(word, bounds)[0].tolist() == [a, bc]


def test_sample_token_digests_match_reference(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(VOCABULARY_FILES[0], text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.token_digests(spark, sample_folder("sf0.001"))) == sorted(
        expected
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_round_trip_matches_reference_for_edge_cases(spark, name):
    rows = [*odd_rows(), (1, random_text("one word", 3_000).replace(" ", ""))]
    actual = (
        bpe.decode(bpe.encode(documents(spark, rows), both(name)[0]), both(name)[0])
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(rows)
    assert all(
        (row["ids"], row["decoded"]) == reference_round_trip(name, row["text"])
        for row in actual
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_local_df(
        spark, [(None,), ([0, None, 10**6, -1, 1],)], "ids array<int>"
    )
    assert rows_of(bpe.decode(ids_df, both(VOCABULARY_FILES[0])[0]), "decoded") == [
        ("",),
        ('! "',),
    ]
    assert (
        bpe.round_trip(documents(spark, []), both(VOCABULARY_FILES[0])[0]).collect()
        == []
    )
