"""Discover and read CSV logs, including files whose names Spark's readers do not support."""

import re
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    shiftleft,
    shiftright,
    substr,
    url_decode,
)

from gridomen.execution import run_concurrently, new_temp_path
from gridomen.functions.text import CSV_FIELD, CSV_LINE
from gridomen.settings import LogSource
from gridomen.sources.files import FileSystem, FileInfo, escape_glob


@dataclass(frozen=True)
class LogFile:
    """A CSV log with its header fields and any validation error that prevents loading it.

    Lines are read from ``readable_path``. It points to a copy if the original file name would make
    Spark skip or misread the file, and is None if the file cannot be opened.
    """

    file: FileInfo
    readable_path: str | None
    header: tuple[str, ...]
    problem: str | None


def find_log_files(spark: SparkSession, source: LogSource) -> list[FileInfo]:
    """List the files in the source directory that match its name filter."""
    fs = FileSystem(spark)
    fs.require(source.path, "the log folder")
    return fs.find(source.path, source.name_contains, source.recursive)


def inspect_log_files(
    spark: SparkSession, source: LogSource, files: list[FileInfo]
) -> list[LogFile]:
    """Validate each file's header. Only the first line is read, unless the file must be copied."""
    fs = FileSystem(spark)

    def inspect_file(file: FileInfo) -> LogFile:
        try:
            header_line, suffix = fs.first_line(file.path)
            path = file.path
            if file.awkward or suffix != fs.compression_suffix(file.path):
                path = f"{new_temp_path(spark, 'renamed_log')}/log.csv{suffix}"
                fs.copy(file.path, path)
        except OSError:
            return LogFile(file, None, (), "the file cannot be opened")
        if not header_line:
            return LogFile(file, path, (), "there is no header")
        if not re.fullmatch(CSV_LINE, header_line):
            return LogFile(file, path, (header_line,), "the header misuses quotes")
        header = tuple(map(_unquote, re.findall(f"({CSV_FIELD}),", f"{header_line},")))
        missing_or_duplicate = ", ".join(
            name for name in source.fields.values() if header.count(name) != 1
        )
        error = (
            f"the header does not name exactly once: {missing_or_duplicate}"
            if missing_or_duplicate
            else None
        )
        return LogFile(file, path, header, error)

    return run_concurrently(spark, *(partial(inspect_file, file) for file in files))


def read_lines(spark: SparkSession, logs: list[LogFile]) -> DataFrame:
    """Return a (file_path, position, line) row for every line of each readable file."""

    def scan(paths: list[str], file_path_col: Column) -> DataFrame:
        lines_df = spark.read.text([escape_glob(path) for path in paths])
        return lines_df.select(
            file_path_col.alias("file_path"),
            position_in_file().alias("position"),
            col("value").alias("line"),
        )

    in_place_files = [log.file for log in logs if log.readable_path == log.file.path]
    copied_logs = [
        log for log in logs if log.readable_path not in (None, log.file.path)
    ]
    dfs = [
        scan(
            [file.path for file in in_place_files],
            _relative_file_path(in_place_files[0]) if in_place_files else lit(""),
        )
    ]
    dfs += [
        scan([log.readable_path], lit(log.file.relative_path)) for log in copied_logs
    ]
    return reduce(DataFrame.unionByName, dfs)


def position_in_file() -> Column:
    """Return a row position that increases monotonically within a file, across input splits.

    The high bits hold the split's start offset in KiB. The low bits hold the row index in the task.
    """
    offset_bits = shiftleft(shiftright("_metadata.file_block_start", 10), 31)
    return offset_bits + monotonically_increasing_id().bitwiseAND(2**31 - 1)


def _relative_file_path(sample_file: FileInfo) -> Column:
    """Return each row's relative file path, deriving the root from any file in the same listing."""
    depth = sample_file.relative_path.count("/") + 1
    root_uri = sample_file.uri.rsplit("/", depth)[0]
    encoded_path = substr("_metadata.file_path", lit(len(root_uri) + 2))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _unquote(field: str) -> str:
    return field[1:-1].replace('""', '"') if field.startswith('"') else field
