"""Streaming sources, shared helpers and the base class for micro-batch jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridomen.errors import SettingsError
from gridomen.operators import labels
from gridomen.plans import Run
from gridomen.settings import RegisterSource
from gridomen.sources.logs import LOG_SCHEMA
from gridomen.sources.registers import OUTAGE_COLUMNS, stack_registers
from gridomen.sources.tables import get_read_options, infer_table_format
from gridomen.sources.versioned import VersionedTable


def read_log_stream(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Stream raw log rows from the Parquet files that land at ``path``, which may be a glob.

    For jobs that need complete log files, deliver each one by renaming its directory into place.
    """
    return spark.readStream.schema(LOG_SCHEMA).options(**options).parquet(path)


def read_register_stream(
    spark: SparkSession, registers: Sequence[tuple[RegisterSource, StructType | str]]
) -> DataFrame:
    """Read each register as a stream with its own schema and union the results."""
    sources = [source for source, _ in registers]
    if not all(source.order for source in sources):
        raise SettingsError("a streamed register needs an order column")
    streams = [
        spark.readStream.load(
            source.path,
            infer_table_format(source.path),
            schema,
            **get_read_options(source.path),
        )
        for source, schema in registers
    ]
    return stack_registers(streams, sources).select(*OUTAGE_COLUMNS)


def union_streams(log_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Union the log and outage streams so that a single checkpoint tracks the progress of both."""
    return log_df.unionByName(
        outages_df.select(struct("*").alias("outage")), allowMissingColumns=True
    )


def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``union_streams`` into log rows and register entries."""
    log_df = batch_df.filter("outage IS NULL").drop("outage")
    return log_df, batch_df.filter("outage IS NOT NULL").select("outage.*")


def start_writer(
    writer: DataStreamWriter, checkpoint_path: str, **trigger: Any
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_path``. The trigger defaults to ``availableNow``."""
    configured_writer = writer.trigger(**(trigger or {"availableNow": True}))
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to the table. Spark may replay one on restart."""
    return batch_id > table.note.get("batch_id", -1)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables in their own workspace directory.

    ``run`` supplies the settings and static reference data: topology, event codes and cause lists.
    """

    name: str

    def __init__(self, run: Run) -> None:
        self.run = run
        self.spark = run.spark
        self.settings = run.settings
        self.folder = run.workspace.path("streams", self.name)

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self.process)
        return [start_writer(writer, f"{self.folder}/progress", **trigger)]

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when replayed after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def _activity(self, log_df: DataFrame) -> DataFrame:
        """Return raw counts, which are additive across batches, unlike per-day or per-file averages."""
        if self.settings.effective_averaging not in ("none", "topology"):
            raise SettingsError(f"{self.name} needs the averaging 'none' or 'topology'")
        return self.run.over(log_df).activity.drop("src_file")

    def _matched(self, outages_df: DataFrame) -> DataFrame:
        classified_df = labels.classify_entries(
            outages_df, self.run.cause_lists, self.settings.labels
        )
        return labels.match_levels(classified_df, self.run.substations)
