"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from gridomen.llm import jaccard, queries
from tests.llm.corpora import (
    documents,
    replace_words,
    odd_rows,
    random_text,
    read_sample_rows,
)
from tests.support import rows_of, sample_folder


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{n} for n in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    min_doc_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in components
    ]
    return Counter(
        (rows[n][0], len(shingles[n]), min_doc_ids[n], degrees[n])
        for n in range(len(rows))
    )


def test_sample_matches_brute_force(spark):
    actual_df = queries.near_duplicate_components(spark, sample_folder("sf0.01"))
    assert Counter(rows_of(actual_df)) == brute_force_clusters(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.01"), 4, 85
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_BYTES", 20 * 4096)
    monkeypatch.setattr(jaccard, "TILES_PER_TASK", 2)
    rng = random.Random(0)
    base_text = random_text("crowd", 120)
    chain_words = random_text("chain", 300).split()
    dense_cluster = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(0, 3)))
        for _ in range(200)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    boundary_words = random_text("tie", 104).split()
    threshold_cases = [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    boilerplate = [
        f"{random_text('banner', 40)} {random_text(n, n % 9)}" for n in range(40)
    ]
    texts = (
        dense_cluster
        + sliding_windows
        + threshold_cases
        + boilerplate
        + [base_text.upper(), base_text.replace(" ", "\n ")]
    )
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, base_text), *odd_rows()]
    assert Counter(
        rows_of(jaccard.jaccard_components(documents(spark, rows)))
    ) == brute_force_clusters(rows, 5, 80)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = random_text("kept", 200)
    documents_df = documents(
        spark,
        [
            (3, text),
            (2, replace_words(text, 7)),
            (5, text),
            (6, None),
            (7, None),
            (8, "other"),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "digest") == [
        (n, "my digest") for n in (2, 6, 7, 8)
    ]


def test_empty_input_returns_no_components(spark):
    assert rows_of(jaccard.jaccard_components(documents(spark, []))) == []


def test_zero_threshold_raises(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_components(documents(spark, []), threshold=0)
