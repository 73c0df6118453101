"""Test each pipeline stage on synthetic cases, and the full pipeline on edge-case and empty inputs."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gridomen.llm.runtime import stored
from tests.llm.corpora import replace_words, odd_rows, read_sample_rows
from tests.llm.test_packing import count_gapless_sequences
from tests.support import rows_of, sample_folder


def write_folder(folder, rows):
    """Write (doc_id, text, lang) rows as a documents table with one extra column, and copy the sample labels."""
    schema = pq.read_schema(f"{sample_folder('sf0.001')}/documents.parquet").append(
        pa.field("digest", pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / "documents.parquet")
    shutil.copyfile(
        f"{sample_folder('sf0.001')}/labels.parquet", folder / "labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_the_expected_injected_content(spark, tmp_path):
    sample = read_sample_rows("documents", "doc_id", "text", "lang")
    good_ids = {
        doc_id
        for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
        if quality
    }
    words = [
        word
        for doc_id, text, lang in sample
        if doc_id in good_ids and lang == "en"
        for word in text.split()
    ][::-7]
    first, second, third, fourth = (
        " ".join(words[start : start + 300]) for start in (0, 300, 600, 900)
    )
    passage = " ".join(third.split()[100:170])
    # Synthetic low-quality text, deliberately corrupted for this test.
    corrupted = "$$$ ".join(first.split())
    injected = [
        corrupted,
        first,
        first,
        second,
        replace_words(second, 150),
        third,
        f"{passage} {fourth}",
    ]
    folder = write_folder(
        tmp_path,
        sample
        + [(5000 + n, text, "en") for n, text in enumerate(injected)]
        + odd_rows(),
    )

    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [
                n - 5000
                for (n,) in rows_of(
                    docs_df.filter("doc_id BETWEEN 5000 AND 5999"), "doc_id"
                )
            ]
        )
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [2, 3, 4, 5, 6],
        [2, 3, 5, 6],
        [2, 3, 5, 6],
    ]
    assert rows_of(docs_df.filter("doc_id = 5006"), "text", "n_chars") == [
        (fourth, len(fourth))
    ]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).toArrow()
    assert set(rows_of(packed, "doc_id")) == set(rows_of(docs_df, "doc_id"))
    assert count_gapless_sequences(packed, 4096)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []
