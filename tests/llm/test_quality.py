"""Test the language model against a reference implementation, and the quality filter against held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from gridomen import execution
from gridomen.llm import kneser_ney, quality, queries, vocabulary
from gridomen.llm.kneser_ney import END, START, NgramModel, estimate_discounts, text_key
from gridomen.llm.parcels import Route, unpack_columns
from gridomen.llm.vocabulary import FIRST_WORD_ID, WordEncoder
from gridomen.llm.words import WordSpans
from tests.llm.corpora import documents, odd_rows, read_sample_rows
from tests.support import rows_of, sample_folder


class ReferenceKneserNey:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, vocab, order):
        self.tokens = WordEncoder(vocab.table.toArrow())
        self.size = vocab.size
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.after, self.taken = defaultdict(dict), {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.taken[length] = (
                0,
                *estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = self.tokens.of(WordSpans(pa.array([(text or "").encode()]))).tolist()
        padded = [START] * (self.order - 1) + tokens + [END]
        return [tuple(padded[n : n + self.order]) for n in range(len(tokens) + 1)]

    def chance(self, ngram):
        if not ngram:
            return 1 / (self.size - END)
        successors = self.after.get(ngram[:-1])
        discounts = self.taken[len(ngram)]
        if not successors:
            return self.chance(ngram[1:])
        count = successors.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in successors.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(successors.values())

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        return math.exp(
            -sum(n * math.log(self.chance(ngram)) for ngram, n in ngrams.items())
            / ngrams.total()
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx((0.5, 1.25, 2.2))
    assert estimate_discounts([3, 0, 0, 0]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "TASK_BYTES", 100_000)
    sample = read_sample_rows("documents", "doc_id", "text")
    train_rows = sample[:120] + [(None, None)]
    rows = sample[115:130] + odd_rows()
    model = NgramModel.train(documents(spark, train_rows), order)
    reference = ReferenceKneserNey(
        [text for _, text in train_rows], model.vocabulary, order
    )
    context = reference.grams(sample[0][1])[5][:-1]
    assert sum(
        reference.chance((*context, token))
        for token in range(END, model.vocabulary.size)
    ) == pytest.approx(1)
    docs_df = documents(spark, rows)
    scored = (
        docs_df.select("text", text_key().alias("text_key"))
        .join(model.score(docs_df), "text_key")
        .collect()
    )
    assert len(scored) == len(rows)
    for row in scored:
        assert row.n_tokens == len(reference.grams(row.text))
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)


def test_partitioned_training_produces_the_same_weights(spark, monkeypatch):
    train_df = documents(spark, read_sample_rows("documents", "doc_id", "text")[:40])
    baseline = NgramModel.train(train_df)
    row_counts = []
    original_stored = kneser_ney.stored

    def stored_spy(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(kneser_ney, "stored", stored_spy)
    monkeypatch.setattr(kneser_ney, "PART_GRAMS", 100)
    monkeypatch.setattr(kneser_ney, "TRAINING_PARTS", 3)
    partitioned = NgramModel.train(train_df)
    assert rows_of(partitioned.weights) == rows_of(baseline.weights)
    assert rows_of(partitioned.vocabulary.table) == rows_of(baseline.vocabulary.table)
    assert (partitioned.non_words == baseline.non_words).all()
    assert max(row_counts) < baseline.weights.count() / 3


def test_scoring_shuffles_the_model_once_in_separate_parts(spark, monkeypatch):
    sample = read_sample_rows("documents", "doc_id", "text")
    train_df = documents(spark, sample[:40])
    docs_df = documents(spark, sample[30:60] + sample[30:35])
    expected = rows_of(NgramModel.train(train_df).score(docs_df))
    monkeypatch.setattr(kneser_ney, "PART_GRAMS", 100)
    monkeypatch.setattr(kneser_ney, "TRAINING_PARTS", 2)
    model = NgramModel.train(train_df)
    shuffle_sizes = []
    original_gather = Route.gather

    def gather_spy(route, df, *then_by):
        if "is_text" in then_by:
            shuffle_sizes.append(
                sum(
                    len(unpack_columns(row.payload)[0])
                    for row in df.filter("is_text = 0").collect()
                )
            )
        return original_gather(route, df, *then_by)

    monkeypatch.setattr(Route, "gather", gather_spy)
    assert rows_of(model.score(docs_df)) == expected
    assert sum(shuffle_sizes) == model.weights.count() > 3 * max(shuffle_sizes)


def test_sharding_multi_hop_shuffle_and_multi_pass_vocabulary_join_preserve_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "PASS_BYTES", 1)
    monkeypatch.setattr(vocabulary, "JOIN_PASSES", 2)
    for name, value in {
        "PART_GRAMS": 100,
        "TRAINING_PARTS": 1,
        "TASK_BYTES": 2000,
        "SUMMED_BYTES": 3000,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    monkeypatch.setattr(kneser_ney, "Route", lambda size: Route(size, fan_out=6))
    sample = read_sample_rows("documents", "doc_id", "text")
    train_rows = sample[:40]
    rows = sample[30:60] + sample[30:35]
    model = NgramModel.train(documents(spark, train_rows))
    docs_df = documents(spark, rows)
    reference = ReferenceKneserNey(
        [text for _, text in train_rows], model.vocabulary, model.order
    )
    scored = (
        docs_df.select("text", text_key().alias("text_key"))
        .join(model.score(docs_df), "text_key")
        .collect()
    )
    assert len(scored) == len(rows)
    for row in scored:
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)


def test_incremental_aggregation_preserves_total_counts(monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_GRAMS", 4)
    messages = [
        Route(1).send(n, np.zeros(n, np.int64), np.arange(n), np.full(n, 2))
        for n in range(1, 20)
    ]
    (tokens,), counts = kneser_ney._aggregate_messages(iter(messages))
    assert dict(zip(tokens, counts)) == {token: 2 * (19 - token) for token in range(19)}


def test_same_shape_words_seen_three_times_get_distinct_tokens(spark):
    # Synthetic numbered words that all have the same word shape.
    words = [f"w{n:05}" for n in range(70_000)]
    model = NgramModel.train(
        documents(
            spark, [(n, " ".join(words)) for n in range(3)] + [(3, "twice or twice")]
        )
    )
    docs_df = documents(
        spark, [(1, " ".join(words[500:600])), (2, " ".join(words[600:500:-1]))]
    )
    scored_df = docs_df.select("doc_id", text_key().alias("text_key")).join(
        model.score(docs_df), "text_key"
    )
    perplexity = dict(rows_of(scored_df, "doc_id", "perplexity"))
    assert 100 * perplexity[1] < perplexity[2]
    assert rows_of(model.vocabulary.table, "token") == [
        (FIRST_WORD_ID + n,) for n in range(len(words))
    ]


def test_falls_back_to_join_when_vocabulary_is_too_large_to_broadcast(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "_SLICE_BYTES", 100_000)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    sample = read_sample_rows("documents", "doc_id", "text")
    train_rows = sample[:120]
    rows = sample[115:130] + odd_rows()
    model = NgramModel.train(documents(spark, train_rows))
    assert rows_of(model.vocabulary.table, "token") == [
        (n,) for n in range(FIRST_WORD_ID, model.vocabulary.size)
    ]
    reference = ReferenceKneserNey(
        [text for _, text in train_rows], model.vocabulary, model.order
    )
    docs_df = documents(spark, rows)
    scored = (
        docs_df.select("text", text_key().alias("text_key"))
        .join(model.score(docs_df), "text_key")
        .collect()
    )
    assert len(scored) == len(rows)
    for row in scored:
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)


def test_keeps_held_out_good_documents_and_rejects_low_quality_ones(spark):
    folder = sample_folder("sf0.01")
    docs_df = queries.read_table(spark, folder, "documents", "doc_id", "text", "lang")
    trusted_df = quality.filter_trusted_documents(
        docs_df, queries.read_labels(spark, folder).filter("doc_id % 3 > 0")
    )
    keep_by_id = dict(
        rows_of(quality.score_quality(docs_df, trusted_df), "doc_id", "keep")
    )
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    assert len(keep_by_id) == docs_df.count()
    assert (
        np.mean(
            [
                keep_by_id[doc_id]
                for doc_id, is_good in labels
                if is_good and doc_id % 3 == 0
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        <= 0.1
    )


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    rows = read_sample_rows("documents", "doc_id", "text") + odd_rows()
    docs_df = documents(spark, rows).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "even")
    )
    filtered_df = quality.filter_by_perplexity(
        docs_df, docs_df.filter("doc_id < 100 OR doc_id = 9008")
    )
    assert filtered_df.columns == docs_df.columns
    id_counts = Counter(doc_id for (doc_id,) in rows_of(filtered_df, "doc_id"))
    assert (
        id_counts[9008] == 3
        and id_counts[-5] == id_counts[9001] == id_counts[9002] == id_counts[9003] == 0
    )


def test_empty_trusted_set_rejects_only_documents_without_words(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "$$$ !!!"), (3, None)]).withColumn(
        "lang", lit("en")
    )
    assert rows_of(
        quality.score_quality(docs_df, docs_df.limit(0)), "doc_id", "keep"
    ) == [(1, True), (2, True), (3, False)]
    assert quality.score_quality(docs_df.limit(0), docs_df).collect() == []
