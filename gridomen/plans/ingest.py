"""Jobs that ingest raw logs and outage registers into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from gridomen.execution import run_concurrently
from gridomen.operators.events import (
    STAGED_COLUMNS,
    parse_log,
    find_unparseable_timestamps,
)
from gridomen.plans.run import Data, Run
from gridomen.settings import LogSource
from gridomen.sources import inbox, tables
from gridomen.sources.csv_files import find_log_files, inspect_log_files, read_lines
from gridomen.sources.registers import OUTAGE_COLUMNS
from gridomen.sources.workspace import Workspace


def stage_meter_log(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Stage the log with cleaned names and UTC timestamps so downstream jobs can skip parsing.

    All rows are kept. Unparseable timestamps are also listed in ``unreadable_log_times``.
    Row order is preserved, so Parquet statistics enable data skipping by file and by day.
    """
    run = Run(spark, data, out_dir=out_dir)
    parsed_log = parse_log(run.log).select(*STAGED_COLUMNS, "unreadable_ts")
    staged_log = run.workspace.save_table(parsed_log, "staged_log")
    run.workspace.save_table(
        find_unparseable_timestamps(staged_log), "unreadable_log_times"
    )
    return staged_log.select(*STAGED_COLUMNS)


def read_outage_registers(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Read all outage registers into one table with a common schema and UTC timestamps.

    Entries with unparseable timestamps are kept and also listed in ``unreadable_outage_times``.
    """
    run = Run(spark, data, out_dir=out_dir)
    unparseable_entries = run.outages.filter("unreadable_ts IS NOT NULL").drop(
        "outage_ts"
    )
    run.workspace.save_table(unparseable_entries, "unreadable_outage_times")
    return run.outages.select(*OUTAGE_COLUMNS)


def ingest_folder(
    spark: SparkSession, source: LogSource, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV logs into one typed table and quarantine invalid lines and files.

    Other jobs can read the table, ``ingested_log``, as a staged log. All outputs are partitioned by
    file, and reloading a file overwrites only its own partitions.
    """
    workspace = Workspace(spark, out_dir)
    logs = inspect_log_files(spark, source, find_log_files(spark, source))
    file_paths = [log.file.relative_path for log in logs]
    lines = inbox.materialize_by_verdict(inbox.validate_lines(spark, logs, source))
    ingested_log, _ = run_concurrently(
        spark,
        lambda: tables.save_partitions(
            inbox.get_valid_events(lines),
            workspace.path("ingested_log"),
            "src_file",
            file_paths,
        ),
        lambda: inbox.save_quarantine(workspace, lines, logs),
    )
    return ingested_log.drop("src_seq").withColumnRenamed("src_file", "file_path")


def audit_folder(spark: SparkSession, source: LogSource) -> DataFrame:
    """Dry-run ingestion: report accepted and rejected lines per log file without writing output."""
    logs = inspect_log_files(spark, source, find_log_files(spark, source))
    rejected_file_lines = (
        read_lines(spark, [log for log in logs if log.problem])
        .filter("line != ''")
        .select("file_path")
    )
    lines = inbox.validate_lines(spark, logs, source).unionByName(
        rejected_file_lines, allowMissingColumns=True
    )
    return inbox.count_lines_per_file(lines, logs).drop("with_time", "with_meter")
