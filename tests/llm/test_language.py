"""Test language identification: held-out accuracy, and n-gram vectors against a reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridomen.execution import create_local_df
from gridomen.llm import queries
from gridomen.llm.language import LanguageModel, ngram_vectors
from tests.llm.corpora import documents, odd_rows, random_text, read_sample_rows
from tests.support import rows_of, sample_folder

TRAINING_SAMPLES = [
    ("aa", "the cat sat on the mat"),
    ("bb", "мама мыла раму"),
    ("cc", "1234"),
    (None, "zzz"),
    ("aa", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        create_local_df(spark, TRAINING_SAMPLES, "lang string, text string")
    )


def trigram_vector(trigram):
    return ngram_vectors(
        np.array([ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])]),
        2048,
    )[0].astype(float)


def text_vector(text):
    trigram_counts = Counter(f" {text} "[n : n + 3] for n in range(len(text)))
    weighted_sum = sum(
        round(math.sqrt(count)) * trigram_vector(trigram)
        for trigram, count in trigram_counts.items()
    )
    return weighted_sum / np.linalg.norm(weighted_sum)


def test_held_out_accuracy_meets_threshold(spark):
    true_languages = dict(
        read_sample_rows("documents", "doc_id", "lang", scale="sf0.01")
    )
    predictions = rows_of(queries.predicted_languages(spark, sample_folder("sf0.01")))
    is_correct = [
        predicted == true_languages[doc_id]
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(true_languages)
        and len(is_correct) > 300
        and np.mean(is_correct) >= 0.98
    )


def test_trigram_vectors_depend_on_character_order():
    assert abs(trigram_vector("abc") @ trigram_vector("cba")) < 0.1 * 2048


def test_score_is_cosine_similarity_of_text_vectors(spark, model):
    text = f"the cat the cat the cat {random_text(0, 150)}"
    (row,) = model.identify(
        documents(spark, [(1, text.upper().replace(" ", ", 7 "))])
    ).collect()
    assert row.lang_pred == "aa"
    assert row.score == pytest.approx(
        text_vector(text) @ text_vector(TRAINING_SAMPLES[0][1]), abs=1e-4
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*odd_rows(), (1, "12 ?! ́"), (2, "мама")]
    predictions = model.identify(
        documents(spark, rows).withColumn("score", lit("mine"))
    ).collect()
    assert model.languages == ["aa", "bb"] and len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["bb"]


def test_empty_model_predicts_undetermined(spark, model):
    empty_model = LanguageModel.train(
        create_local_df(spark, [], "lang string, text string")
    )
    assert rows_of(
        empty_model.identify(documents(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.identify(documents(spark, [])).collect() == []
