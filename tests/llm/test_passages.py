"""Test compact windows against a recursive Cartesian tree, and passage removal on synthetic and sample data."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import char_length

from gridomen.llm import passages, queries
from gridomen.llm.cartesian import compact_windows
from gridomen.llm.corpus import SharedKeys
from gridomen.llm.passages import (
    PassageSearchConfig,
    remove_repeated_passages,
    deduplicate_passages,
)
from tests.llm.corpora import (
    documents,
    replace_words,
    odd_rows,
    random_text,
    read_sample_rows,
)
from tests.support import rows_of, sample_folder


def tree_nodes(values, left, right, width):
    if right - left >= width:
        centre = min(range(left, right), key=values.__getitem__)
        yield from tree_nodes(values, left, centre, width)
        if values[centre]:
            yield left, centre, right
        yield from tree_nodes(values, centre + 1, right, width)


def reference_repeated_words(rows, length):
    """Map each document to the word positions covered by a ``length``-word n-gram also found under a smaller ID."""
    seen, covered = set(), {}
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        ngrams = [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]
        covered[doc_id] = {
            pos
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(n, n + length)
        }
        seen.update(ngrams)
    return covered


def reference_near_duplicate_words(rows):
    """Map each document to the word positions to remove, comparing all its spans with every lower-ID document."""
    sources, covered = [], {}
    for doc_id, text in sorted(rows):
        words = text.split()
        positions = {tuple(words[n : n + 5]): n for n in range(len(words) - 4)}
        covered[doc_id] = set()
        for source in sources:
            matches = [
                (n, source[shingle])
                for shingle, n in positions.items()
                if shingle in source
            ]
            for (i, (start, source_start)), (j, (end, source_end)) in combinations(
                enumerate(matches), 2
            ):
                common = j - i + 1
                if end - start >= 45 and 5 * common >= 4 * (
                    end - start + source_end - source_start + 2 - common
                ):
                    covered[doc_id].update(range(start, end + 5))
        sources.append(positions)
    return covered


def removed_words(result):
    return {
        row.doc_id: {pos for span in row.removed for pos in range(*span)}
        for row in result.collect()
    }


@given(st.lists(st.integers(0, 9), max_size=80), st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(inner, width):
    values = [0, *inner, 0]
    actual = compact_windows(np.array(values, np.uint32), width)
    assert list(zip(*actual)) == list(tree_nodes(values, 0, len(values), width))


def test_removes_all_exact_repeats_and_preserves_unique_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    removed = removed_words(
        queries.texts_without_repeated_passages(spark, sample_folder("sf0.01"))
    )
    exact = reference_repeated_words(rows, 50)
    related = reference_repeated_words(rows, 20)
    assert any(exact.values())
    assert all(exact[doc_id] <= removed[doc_id] for doc_id, _ in rows)
    assert all(related[doc_id] for doc_id, words in removed.items() if words)


def test_threshold_of_one_matches_exact_deduplication(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    result = remove_repeated_passages(
        documents(spark, rows), PassageSearchConfig(min_words=12, threshold=1)
    )
    assert removed_words(result) == reference_repeated_words(rows, 12)


def test_removes_injected_duplicates_and_handles_edge_case_rows(spark):
    passage = random_text("passage", 120)
    short = random_text("short", 49)
    enclosing = random_text("hidden", 52).split()
    cases = {
        1: (passage, passage),
        2: (passage.upper().replace("Ä", "ä").replace("É", "é"), None),
        3: (replace_words(passage, 30, 85), None),
        4: (short, short),
        5: (short, short),
        6: (" ".join(enclosing[2:50]),) * 2,
        7: (" ".join(enclosing),) * 2,
        8: (" ".join(enclosing), None),
        9: (f"{random_text('own', 60)} {random_text('own', 60)}",) * 2,
    }

    def pad_text(doc_id, middle):
        return " ".join(
            filter(
                None,
                (
                    random_text(("before", doc_id), 30),
                    middle,
                    random_text(("after", doc_id), 30),
                ),
            )
        )

    rows = [
        (doc_id, pad_text(doc_id, original)) for doc_id, (original, _) in cases.items()
    ]
    expected = [
        (doc_id, pad_text(doc_id, remaining))
        for doc_id, (_, remaining) in cases.items()
    ]
    rows += [
        (10, pad_text(9, cases[9][0])),
        (None, passage),
        (11, short),
        (12, short),
        *odd_rows(),
    ]
    expected += [(10, ""), (None, ""), (11, short), (12, short), *odd_rows()]
    result = remove_repeated_passages(documents(spark, rows)).toArrow()
    assert sorted(rows_of(result, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert (3, 180, 120, "my spans") in rows_of(
        result, "doc_id", "n_words", "n_removed_words", "spans"
    )


def test_removes_long_near_duplicates_when_no_min_length_span_is_similar(spark):
    short = random_text("hundred", 100)
    long = random_text("two hundred", 200)
    rows = [
        (1, short),
        (2, replace_words(short, 49, 50)),
        (3, long),
        (4, replace_words(long, 49, 50, 99, 100, 149, 150)),
    ]
    removed = removed_words(remove_repeated_passages(documents(spark, rows)))
    assert removed == {1: set(), 2: set(range(100)), 3: set(), 4: set(range(200))}


def test_finds_near_duplicate_source_despite_earlier_partial_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "LANE_HOLDERS", 2)
    bodies, duplicate_ids = [], []
    for case in range(60):
        length, edit_positions = [(60, [30]), (100, [49, 50]), (120, [30, 85])][
            case % 3
        ]
        words = random_text(("quoted", case), length).split()
        fragments = (
            [words[n : n + 35] for n in range(0, length - 10, 15)]
            if case % 2
            else [words[10:45]]
        )
        bodies += [
            *map(" ".join, fragments),
            " ".join(words),
            replace_words(" ".join(words), *edit_positions),
        ]
        duplicate_ids.append(len(bodies) - 1)
    rows = [
        (
            n,
            f"{random_text(('before', n), n % 40)} {text} {random_text(('after', n), 20)}",
        )
        for n, text in enumerate(bodies)
    ]
    expected = reference_near_duplicate_words(rows)
    assert [doc_id for doc_id, words in expected.items() if words] == duplicate_ids
    assert removed_words(remove_repeated_passages(documents(spark, rows))) == expected


def test_compares_near_duplicate_group_without_materializing_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = passages._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    for name, value in {
        "_verified": verify_spy,
        "BLOCK_BYTES": 2000,
        "TILE_SOURCES": 20,
        "PASS_HOLDERS": 1,
    }.items():
        monkeypatch.setattr(passages, name, value)
    rng = random.Random(1)
    text = random_text("much copied", 130)
    rows = [
        (
            n,
            " ".join(
                f"{word}{n}" if rng.random() < 0.02 else word for word in text.split()
            ),
        )
        for n in range(60)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert removed_words(result) == reference_near_duplicate_words(rows)
    assert max(pair_counts) < 4 * len(rows)


def test_source_is_sent_once_per_group_regardless_of_partitioning(
    spark, monkeypatch, set_conf
):
    source_counts = []
    original_compare = passages._compared_in_tiles

    def compare_spy(blocks, sources, *args):
        source_counts.append(sources.count())
        return original_compare(blocks, sources, *args)

    monkeypatch.setattr(passages, "_compared_in_tiles", compare_spy)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    text = random_text("much copied", 130)
    rows = [
        (
            n,
            " ".join(
                f"{word}{n}" if rng.random() < 0.02 else word for word in text.split()
            ),
        )
        for n in range(60)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert removed_words(result) == reference_near_duplicate_words(rows)
    assert 0 < sum(source_counts) < len(rows)


def test_texts_in_a_batch_share_run_ids_only_if_their_runs_are_equal():
    texts = [random_text(name, 60).encode() for name in ("one", "other", "one")]
    ids = [1, 2, 3]
    batch = pa.record_batch({"text": texts, "text_id": ids, "first_id": ids})
    keys = np.unique(passages._labelled_shingles(PassageSearchConfig(), batch)[0])
    (shared,) = passages._shared_shingles(
        PassageSearchConfig(), batch, SharedKeys([keys, *np.full((3, len(keys)), 2)])
    )
    first, second, third = (
        {shingle["run"] for shingle in shingles}
        for shingles in shared["shingles"].to_pylist()
    )
    assert first == third != second


@pytest.mark.parametrize("min_words", [1, 2, 12])
def test_block_comparison_matches_pairwise_verification_with_repeated_shingles(
    min_words,
):
    rng = random.Random(min_words)
    config = PassageSearchConfig(min_words, shingle_words=1)

    def pack(tokens):
        return np.array(tokens, np.uint32).tobytes()

    def expand_spans(spans):
        return {
            (span["text_id"], n)
            for span in spans
            for n in range(span["start"], span["end"])
        }

    for _ in range(100):
        runs = [(rng.randrange(12), rng.choice([1, 1, 1, 2, 9])) for _ in range(20)]
        texts = [
            [token for token, n in runs for _ in range(rng.choice([n] * 8 + [0, 4]))]
            for _ in range(5)
        ]
        passage_rows, source_rows, pairs = [], [], []
        for n, text in enumerate(texts):
            rank, start = {"first_id": n, "tie": 0, "text_id": n}, rng.randrange(10)
            passage = text[start : start + 25]
            probes = {
                key: start + passage.index(key) for key in rng.choices(passage, k=2)
            }
            shingles = [
                {"key": key, "position": position, "holders": 2}
                for key, position in probes.items()
            ]
            passage_rows.append(
                rank | {"start": start, "passage": pack(passage), "shingles": shingles}
            )
            for source, source_row in zip(texts, source_rows):
                if hits := [
                    entry for entry in source_row["places"] if entry["key"] in probes
                ]:
                    margin = math.ceil(len(passage) / config.threshold)
                    first = min(hits, key=lambda hit: probes[hit["key"]])
                    low = max(min(hit["place"] for hit in hits) - margin, 0)
                    tokens = pack(
                        passage
                        + source[low : max(hit["last_place"] for hit in hits) + margin]
                    )
                    pair = {
                        "text_id": n,
                        "start": start,
                        "length": len(passage),
                        "tokens": tokens,
                    }
                    pairs.append(
                        pair
                        | {"shift": start + first["place"] - probes[first["key"]] - low}
                    )
            last_pos = {key: position for position, key in enumerate(text)}
            positions = [
                {"key": key, "place": text.index(key), "last_place": last}
                for key, last in last_pos.items()
            ]
            source_rows.append(rank | {"tokens": pack(text), "places": positions})
        block = passages._PassageBlock(pa.RecordBatch.from_pylist(passage_rows), config)
        block.meet(pa.RecordBatch.from_pylist(source_rows))
        expected = passages._verify_passage_pairs(
            pa.RecordBatch.from_pylist(pairs), config
        ).to_pylist()
        assert expand_spans(block.repeats().to_pylist()) == expand_spans(
            span for span in expected if not span["verbatim"]
        )


def test_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    passage = random_text("passage", 50)
    docs_df = documents(
        spark, [(1, passage), (2, passage), (3, f"{passage}\nrest"), (4, None)]
    )
    docs_df = docs_df.withColumn("n_chars", char_length("text").cast("long"))
    deduped_df = deduplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert rows_of(deduped_df, "doc_id", "text", "n_chars") == [
        (1, passage, len(passage)),
        (3, "rest", 4),
        (4, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
