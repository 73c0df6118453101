"""Exact deduplication of an append-only Parquet table, as a stateful stream.

State is held in RocksDB and never expires. For each digest it stores the id and location (file and
row) of the first document seen, but not its text. When a later document has the same digest, both
texts are fetched and compared in full, so a hash collision cannot drop a document.
"""

import hashlib
import re
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    struct,
    translate,
    when,
)

from gridomen.errors import require_columns
from gridomen.execution import (
    collect_distinct_values,
    new_temp_path,
    hint_join_by_size,
    session_settings,
    shared_folder,
)
from gridomen.llm.runtime import doc_id, map_texts, scratch_space, stored, text_bytes
from gridomen.sources.files import FileSystem, escape_glob

BATCH_BYTES = 1 << 40

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'
    ) AS folded
    FROM documents
)
WINDOW same AS (PARTITION BY folded)
"""

_STATE_STORE_CONF = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # An open state store holds threads and memory beyond the limit below, even after the stream stops.
        "unloadOnCommit": "true",
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": "128",
        "rocksdb.allowFAllocate": "false",
        "rocksdb.changelogCheckpointing.enabled": "true",
    }.items()
}
_LEDGER_SCHEMA = "doc_id long, file string, row long, digest string, variant string"
_ROW_LOCATION_COLUMNS = ["file", "row"]


def sha256_hex(content: bytes) -> str:
    """Return the SHA-256 hex digest of ``content``. This is the default digest function."""
    return hashlib.sha256(content).hexdigest()


class ExactDedupStream:
    """Incrementally deduplicates the Parquet table at ``source``, storing its state and ledger in ``folder``.

    Texts are equal if they match after ASCII lowercasing; null is treated as empty. Files may be
    added to the source but must not change. The stream can be stopped at any point because writes
    are idempotent: each micro-batch overwrites its own ledger partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        digest: Callable[[bytes], str] = sha256_hex,
    ) -> None:
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = folder or new_temp_path(spark, "exact-dedup")
        self._batch_bytes = batch_bytes
        self._digest = digest
        table = spark.read.parquet(escape_glob(source))
        require_columns(table.columns, ["doc_id", "text"], f"the table at {source}")
        self._schema = table.select("doc_id", "text").schema

    def catch_up(self) -> "ExactDedupStream":
        """Process the files added since the last call, then stop."""
        # The file source treats a plain path as a directory, but a glob can match a single file.
        pattern = re.sub(r"[^/]+$", r"{\g<0>}", escape_glob(self._source))
        reader = self._spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        digest = self._digest
        digests = map_texts(
            self._spark,
            lambda texts: pa.array(
                [digest(text.lower()) for text in texts.to_pylist()]
            ),
            "string",
            text_bytes(),
        )
        new_rows = _with_row_location(
            reader.option("maxFileAge", "36500d").parquet(pattern)
        ).select(doc_id(), *_ROW_LOCATION_COLUMNS, digests.alias("digest"))
        # current_timestamp() is the micro-batch time, so the first-seen row for a digest never changes.
        state = (
            new_rows.withColumn("since", current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(struct("since", *_ROW_LOCATION_COLUMNS, "doc_id")).alias(
                    "holder"
                ),
                count("*").alias("seen"),
            )
        )
        changes = new_rows.unionByName(state, allowMissingColumns=True)
        with session_settings(self._spark, _STATE_STORE_CONF):
            query = (
                changes.writeStream.outputMode("update")
                .foreachBatch(self._record)
                .option("checkpointLocation", f"{self._folder}/state")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest, file and row for every row processed so far.

        Each duplicate group keeps the row with the largest id, with null ids ranking lowest. Ties
        resolve to the last row in the table, so exactly one row is kept per distinct text.
        """
        path = f"{self._folder}/ledger"
        ledger_paths = (
            [escape_glob(path)] if FileSystem(self._spark).exists(path) else []
        )
        ledger = (
            self._spark.read.schema(_LEDGER_SCHEMA)
            .parquet(*ledger_paths)
            .fillna({"variant": ""})
        )
        groups = stored(
            ledger.groupBy("digest", "variant").agg(
                F.max(struct("doc_id", *_ROW_LOCATION_COLUMNS)).alias("last"),
                count("*").alias("group_size"),
            )
        )
        return ledger.join(groups, ["digest", "variant"]).selectExpr(
            "doc_id",
            "last.doc_id AS keep_id",
            "group_size",
            "file = last.file AND row = last.row AS kept",
            "digest",
            *_ROW_LOCATION_COLUMNS,
        )

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger. Hash collisions with a first-seen row store their text in ``variant``."""
        spark = changes.sparkSession
        with scratch_space(spark) as store:
            changes = store(changes)
            new_rows = changes.filter("seen IS NULL").select(
                "doc_id", *_ROW_LOCATION_COLUMNS, "digest"
            )
            first_seen_rows = changes.filter("seen > 1").selectExpr(
                "digest", "holder.file AS holder_file", "holder.row AS holder_row"
            )
            candidates = store(
                new_rows.join(first_seen_rows, "digest").filter(
                    "file != holder_file OR row != holder_row"
                )
            )
            rows_to_fetch = store(
                candidates.selectExpr(
                    "stack(2, file, row, holder_file, holder_row) AS (file, row)"
                ).distinct()
            )
            texts = store(
                _with_row_location(
                    spark.read.schema(self._schema).parquet(escape_glob(self._source))
                )
                .filter(
                    col("file").isin(collect_distinct_values(rows_to_fetch, "file"))
                )
                .join(hint_join_by_size(rows_to_fetch), _ROW_LOCATION_COLUMNS, "semi")
                .select(*_ROW_LOCATION_COLUMNS, coalesce("text", lit("")).alias("text"))
            )
            collisions = store(
                candidates.join(texts, _ROW_LOCATION_COLUMNS)
                .join(
                    texts.toDF("holder_file", "holder_row", "held"),
                    ["holder_file", "holder_row"],
                )
                .filter(
                    when(
                        col("text") != col("held"),
                        _ascii_lower("text") != _ascii_lower("held"),
                    )
                )
                .select(
                    *_ROW_LOCATION_COLUMNS,
                    concat(lit(":"), _ascii_lower("text")).alias("variant"),
                )
            )
            entries = new_rows.join(
                hint_join_by_size(collisions), _ROW_LOCATION_COLUMNS, "left"
            )
            entries.write.parquet(
                f"{self._folder}/ledger/batch={batch_id}", "overwrite"
            )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` with ``ExactDedupStream``, preserving all columns.

    The stream needs a file source, so rows are staged in the shared folder for the duration of the call.
    """
    spark = documents.sparkSession
    with FileSystem(spark).temporary_folder(shared_folder(spark)) as folder:
        source = f"{folder}/documents"
        other_columns = [
            name for name in documents.columns if name not in ("doc_id", "text")
        ]
        safe_names = {
            name: f"other_{index}" for index, name in enumerate(other_columns)
        }
        staged = stored(
            documents.toDF(*(safe_names.get(name, name) for name in documents.columns)),
            source,
        )
        decisions = ExactDedupStream(spark, source).catch_up().decisions()
        duplicates = stored(
            decisions.filter("NOT kept").select(*_ROW_LOCATION_COLUMNS),
            f"{folder}/dropped",
        )
        deduplicated = stored(
            _with_row_location(staged)
            .join(hint_join_by_size(duplicates), _ROW_LOCATION_COLUMNS, "anti")
            .drop(*_ROW_LOCATION_COLUMNS)
        )
    return deduplicated.toDF(*documents.columns)


def _with_row_location(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"file": col("_metadata.file_path"), "row": col("_metadata.row_index")}
    )


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
