"""Test that intermediate copies of the corpus are deleted once they are no longer needed."""

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from gridomen.llm import passages
from tests.llm.corpora import documents, random_text
from tests.support import sample_folder


def count_text_tables(folder: Path) -> int:
    return len(
        {
            path.parent
            for path in folder.rglob("*.parquet")
            if "text" in pq.read_schema(path).names
        }
    )


def test_intermediate_text_tables_are_deleted_before_passage_verification(
    spark, monkeypatch, tmp_path
):
    table_counts = []
    original_verify = passages._verified

    def verify_spy(*args):
        table_counts.append(count_text_tables(tmp_path))
        return original_verify(*args)

    monkeypatch.setattr("gridomen.llm.runtime.shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(passages, "_verified", verify_spy)
    passages.remove_repeated_passages(
        documents(spark, [(1, random_text("passage", 60))])
    )
    assert set(table_counts) == {0}


def test_pipeline_retains_only_the_previous_stage_output(spark, monkeypatch, tmp_path):
    table_counts = []

    def stage(spark, docs_df, folder):
        table_counts.append(count_text_tables(tmp_path))
        return docs_df

    monkeypatch.setattr("gridomen.llm.runtime.shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", stage)] * 4)
    assert corpus_pipeline.run(spark, sample_folder("sf0.001")).count() > 0
    assert table_counts == [0, 1, 1, 1] and count_text_tables(tmp_path) == 0
