"""Read the meter log from a table or from a directory of CSV files with differing headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridomen.errors import InputError, require_columns
from gridomen.execution import session_settings
from gridomen.functions.times import parse_timestamp, format_utc_timestamp
from gridomen.operators.events import STAGED_COLUMNS, parse_log
from gridomen.settings import LogSource
from gridomen.sources import inbox
from gridomen.sources.csv_files import find_log_files, inspect_log_files
from gridomen.sources.files import FileSystem, escape_glob
from gridomen.sources.tables import CONCURRENT_WRITER_CONF, read_input
from gridomen.sources.versioned import VersionedTable
from gridomen.sources.workspace import Workspace

# Raw log schema: the source file, the sequence number within it, and five unparsed string fields.
LOG_SCHEMA = "src_seq bigint, src_file string, meter string, lv string, mv string, ts string, code string"


def read_log(
    spark: SparkSession, source: LogSource, workspace: Workspace | None = None
) -> DataFrame:
    """Read the meter log, failing fast if a required column is missing.

    Returns raw rows (``LOG_SCHEMA``) for a table in the strict timestamp format, otherwise staged rows.
    """
    if source.format == "staged":
        staged_df = read_input(spark, source.path, STAGED_COLUMNS, "the staged log")
        return (
            staged_df
            if "unreadable_ts" in staged_df.columns
            else staged_df.selectExpr("*", "string(NULL) AS unreadable_ts")
        )
    if source.format == "csv":
        return _read_csv_folder(source, workspace or Workspace(spark))
    FileSystem(spark).require(source.path, "the meter log")
    df = spark.read.load(escape_glob(source.path), source.format)
    column_mapping = {"src_file": "src_file", **source.fields}
    require_columns(
        df.columns,
        ["src_seq", *column_mapping.values()],
        f"the meter log at {source.path}",
    )
    string_columns = {
        target: F.col(f"`{name}`").cast("string")
        for target, name in column_mapping.items()
    }
    ts_field = df.schema[source.columns.ts]
    if not isinstance(ts_field.dataType, StringType):
        string_columns["ts"] = format_utc_timestamp(
            parse_timestamp(F.col(f"`{ts_field.name}`"), ts_field.dataType)
        )
    raw_df = df.select(
        F.col("src_seq").cast("bigint"),
        *(col.alias(target) for target, col in string_columns.items()),
    )
    return (
        parse_log(raw_df, source.time_formats).drop("ts")
        if source.time_formats
        else raw_df
    )


def _read_csv_folder(source: LogSource, workspace: Workspace) -> DataFrame:
    """Stage new or modified files, then return the staged rows of all log files in the directory.

    A change to the source settings restages every file. Malformed records are quarantined. Records
    with an unparseable timestamp are quarantined too, but are also kept with a null timestamp, since
    they still locate their meter in the topology. An invalid header raises ``InputError``.
    """
    spark = workspace.spark
    files = find_log_files(spark, source)
    if not files:
        raise InputError(
            f"no file in {source.path} has {source.name_contains!r} in its name"
        )
    table = VersionedTable(spark, workspace.path("staged_csv"), F.col("file_path"))
    fingerprints = {file.relative_path: file.stamp for file in files}
    staged_fingerprints = (
        table.note["stamps"] if table.note.get("source") == repr(source) else {}
    )
    if pending_files := [
        file
        for file in files
        if staged_fingerprints.get(file.relative_path) != file.stamp
    ]:
        log_files = inspect_log_files(spark, source, pending_files)
        for log in log_files:
            if log.problem:
                raise InputError(f"cannot read {log.file.path}: {log.problem}")
        with session_settings(
            spark,
            CONCURRENT_WRITER_CONF | {"spark.sql.parquet.compression.codec": "zstd"},
        ):
            lines_df = inbox.materialize_by_verdict(
                inbox.validate_lines(spark, log_files, source)
            )
        if source.multiline:
            lines_df = inbox.merge_multiline_records(lines_df, log_files, source)
        inbox.save_quarantine(workspace, lines_df, log_files)
        df = lines_df.filter(
            (F.col("verdict") != inbox.BAD_SHAPE) & ~F.col("is_header")
        )
        df = df.drop("position", "verdict", "is_header", "line_text")
        with session_settings(spark, CONCURRENT_WRITER_CONF):
            table.replace(
                df,
                [file.relative_path for file in pending_files],
                source=repr(source),
                stamps=fingerprints,
            )
    return table.read(fingerprints).drop("file_path")
