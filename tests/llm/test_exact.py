"""Test streaming exact deduplication against the reference SQL, including restarts and hash collisions."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridomen.llm import queries
from gridomen.llm.exact import (
    EXACT_DUPLICATES_SQL,
    ExactDedupStream,
    drop_exact_duplicates,
)
from tests.llm.corpora import documents, odd_rows
from tests.support import assert_same_rows, rows_of, sample_folder

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def write_documents(path, rows):
    path.parent.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "file": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def deduplicate_with_sql(path):
    connection = duckdb.connect()
    connection.read_parquet(str(path)).create_view("documents")
    return connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def test_sample_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_same_rows(
        queries.exact_duplicates(spark, folder),
        deduplicate_with_sql(f"{folder}/documents.parquet"),
    )


@pytest.mark.parametrize("rows", [odd_rows, list])
def test_edge_cases_and_empty_input_match_reference_sql(spark, tmp_path, rows):
    write_documents(tmp_path / "documents.parquet", rows())
    assert_same_rows(
        queries.exact_duplicates(spark, str(tmp_path)),
        deduplicate_with_sql(tmp_path / "documents.parquet"),
    )


def test_recovers_state_after_failure_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "new documents"

    def make_stream():
        return ExactDedupStream(
            spark,
            str(source),
            str(tmp_path / "kept"),
            digest=lambda text: str(len(text)),
        )

    def record_and_fail(
        self, changes, batch_id, original_record=ExactDedupStream._record
    ):
        original_record(self, changes, batch_id)
        raise OSError("stopped before the batch was committed")

    write_documents(
        source / "b.parquet", [(1, "abc"), (7, "ABC"), (3, "xyz"), (4, "long")]
    )
    make_stream().catch_up()
    write_documents(
        source / "a.parquet", [(5, "XYZ"), (2, "aBc"), (6, "new"), (8, "LONG")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDedupStream, "_record", record_and_fail)
        make_stream().catch_up()
    assert rows_of(make_stream().catch_up().decisions(), *DECISION_COLUMNS) == rows_of(
        deduplicate_with_sql(source / "*"), *DECISION_COLUMNS
    )
    state_metadata = spark.read.format("state-metadata").load(
        str(tmp_path / "kept" / "state")
    )
    assert state_metadata.first().maxBatchId == 1


def test_state_stores_are_closed_on_task_completion(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    write_documents(
        tmp_path / "documents.parquet", [(n, f"text {n % 20}") for n in range(40)]
    )
    stream = ExactDedupStream(spark, str(tmp_path / "documents.parquet")).catch_up()
    assert set(local_dir.glob("StateStoreId*")) <= existing_stores
    assert rows_of(stream.decisions().filter("kept"), "doc_id") == [
        (n,) for n in range(20, 40)
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    documents_df = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "b")]
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text", "row") == [
        (None, "b", "my row"),
        (2, "A", "my row"),
        (4, "", "my row"),
    ]
