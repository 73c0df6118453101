"""Line-level validation of untrusted CSV logs.

Spark's CSV reader silently repairs misplaced quotes and pads short lines, and one unclosed quote
can make it consume the rest of a file. This module reads files as plain text instead, which is
splittable across tasks at any size, and assigns every line a validation status (``verdict``).
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    last,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
)

from gridomen.execution import new_temp_path, create_local_df, scratch_table
from gridomen.functions.text import (
    CLOSES_FIELD,
    OPENS_FIELD,
    WITHIN_FIELD,
    split_csv_fields,
    csv_value,
)
from gridomen.operators.events import STAGED_COLUMNS, evaluate_once, parse_log
from gridomen.settings import LogSource
from gridomen.sources.csv_files import LogFile, read_lines
from gridomen.sources.tables import save_partitions
from gridomen.sources.workspace import Workspace

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
MAX_RECORD_LINES = 1000


def validate_lines(
    spark: SparkSession, log_files: list[LogFile], source: LogSource
) -> DataFrame:
    """Parse every non-empty line of the readable files and add a ``verdict`` column.

    Header lines are included. They fail timestamp parsing and are marked ``BAD_TIME``, so
    ``get_invalid_lines`` and ``count_lines_per_file`` subtract one per file. Raw text is kept only
    for invalid lines. If a file has its own ``src_seq`` and ``src_file`` columns, they take
    precedence over the line's ``position`` and ``file_path``.
    """
    return _validate_by_header(log_files, source, partial(read_lines, spark))


def materialize_by_verdict(validated_df: DataFrame) -> DataFrame:
    """Materialize lines partitioned by ``verdict``, so reading the few invalid ones avoids a full scan."""
    return save_partitions(
        validated_df, new_temp_path(validated_df.sparkSession, "lines"), "verdict", []
    )


def merge_multiline_records(
    validated_df: DataFrame, log_files: list[LogFile], source: LogSource
) -> DataFrame:
    """Reassemble and revalidate records that were split by line breaks inside a quoted field.

    Each fragment fails validation on its own, so only invalid lines are sorted. A line that leaves a
    field open is merged with the following lines up to the next unpaired quote, provided that quote
    closes the field within ``MAX_RECORD_LINES``. An unclosed quote thus invalidates only its own line.
    """
    file_window = Window.partitionBy("file_path").orderBy("position")
    line = col("line_text")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens, within, closes = (
        line.rlike(pattern) for pattern in (OPENS_FIELD, WITHIN_FIELD, CLOSES_FIELD)
    )
    # A line with a quote at one end can either open or close a field, so it toggles the quote state.
    toggle_count = count_if(~within & opens & closes).over(preceding_window)
    state_offset = last(
        when(~within & ~(opens & closes), opens.cast("int") - col("flips")),
        ignorenulls=True,
    )
    record_window = Window.partitionBy("file_path", "start")
    fragments_df = scratch_table(
        validated_df.filter(col("verdict") != LOADED)
        .withColumns(
            {
                "flips": toggle_count,
                "before": F.max(when(~within, col("position"))).over(preceding_window),
            }
        )
        .withColumn(
            "is_open",
            (nvl(state_offset.over(preceding_window), lit(0)) + col("flips")) % 2 == 1,
        )
        .withColumn("follows", col("is_open") & (within | closes))
        .withColumn("start", expr("if(follows, before, position)"))
        .withColumn(
            "joined",
            (count_if(col("follows") & closes).over(record_window) > 0)
            & (F.min("position").over(record_window) == col("start"))
            & (count("*").over(record_window) <= MAX_RECORD_LINES),
        )
    )
    text = array_join(
        sort_array(collect_list(struct("position", "line_text")))["line_text"], "\n"
    )
    merged_df = (
        fragments_df.filter("joined")
        .groupBy("file_path", "start")
        .agg(text)
        .toDF("file_path", "position", "line")
    )

    def get_merged_records(files: list[LogFile]) -> DataFrame:
        return merged_df.filter(
            col("file_path").isin([log.file.relative_path for log in files])
        )

    return (
        validated_df.filter(col("verdict") == LOADED)
        .unionByName(fragments_df.filter("NOT joined").select(*validated_df.columns))
        .unionByName(_validate_by_header(log_files, source, get_merged_records))
    )


def get_valid_events(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as staged log rows, treating each file as one batch."""
    staged_df = lines_df.withColumns(
        {"src_seq": col("position"), "src_file": col("file_path")}
    )
    return staged_df.filter(col("verdict") == LOADED).select(*STAGED_COLUMNS)


def save_quarantine(
    workspace: Workspace, lines_df: DataFrame, log_files: list[LogFile]
) -> None:
    """Overwrite these files' quarantine partitions with their invalid lines or rejection reasons."""
    file_paths = [log.file.relative_path for log in log_files]
    rejected = [
        (log.file.relative_path, log.problem) for log in log_files if log.problem
    ]
    rejected_df = create_local_df(
        workspace.spark, rejected, "file_path string, reason string"
    )
    for table_name, df in ("lines", get_invalid_lines(lines_df)), (
        "files",
        rejected_df,
    ):
        save_partitions(
            df, workspace.path("quarantine", table_name), "file_path", file_paths
        )


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's distinct invalid lines, with the ``reason`` and the number of ``copies``."""
    invalid_df = lines_df.filter(col("verdict") != LOADED)
    copies = count("*") - F.max(col("is_header").cast("int"))
    return (
        invalid_df.groupBy("file_path", col("verdict").alias("reason"), "line_text")
        .agg(copies.alias("copies"))
        .filter("copies > 0")
    )


def count_lines_per_file(lines_df: DataFrame, log_files: list[LogFile]) -> DataFrame:
    """Count each file's data lines: in total, by verdict, and loaded with a non-null timestamp or meter."""
    verdict = col("verdict")
    counts_df = lines_df.groupBy("file_path").agg(
        count("*").alias("lines"),
        *(
            count_if(verdict == name).alias(name)
            for name in (BAD_SHAPE, BAD_TIME, LOADED)
        ),
        count_if((verdict == LOADED) & isnotnull("event_ts")).alias("with_time"),
        count_if((verdict == LOADED) & isnotnull("meter")).alias("with_meter"),
    )
    files_df = create_local_df(
        lines_df.sparkSession,
        [
            (log.file.relative_path, not log.problem, bool(log.header))
            for log in log_files
        ],
        "file_path string, header_ok boolean, has_header boolean",
    )
    return (
        files_df.join(counts_df, "file_path", "left")
        .fillna(0)
        .selectExpr(
            "file_path",
            "header_ok",
            "greatest(lines - int(has_header), 0) AS data_lines",
            BAD_SHAPE,
            f"{BAD_TIME} - int(header_ok) AS {BAD_TIME}",
            LOADED,
            "with_time",
            "with_meter",
        )
    )


def _validate_by_header(
    log_files: list[LogFile],
    source: LogSource,
    get_lines: Callable[[list[LogFile]], DataFrame],
) -> DataFrame:
    files_by_header = defaultdict(list)
    for log in log_files:
        if log.problem is None:
            files_by_header[log.header].append(log)
    groups = files_by_header.items() or [(tuple(source.fields.values()), [])]
    return reduce(
        DataFrame.unionByName,
        (
            _parse_and_validate(get_lines(files), header, source)
            for header, files in groups
        ),
    )


def _parse_and_validate(
    lines_df: DataFrame, header: tuple[str, ...], source: LogSource
) -> DataFrame:
    fields = col("fields")
    split_df = lines_df.filter("line != ''").withColumn(
        "fields", evaluate_once(split_csv_fields(col("line")))
    )
    csv_columns = {name: csv_value(get(fields, header.index(name))) for name in header}
    log_columns = {
        target: csv_columns[name] for target, name in source.fields.items()
    } | {
        "src_seq": csv_columns.get("src_seq", col("position")).try_cast("bigint"),
        "src_file": coalesce(csv_columns.get("src_file", col("file_path")), lit("")),
    }
    well_formed = array_size(fields).eqNullSafe(len(header))
    verdict = (
        when(~well_formed, BAD_SHAPE)
        .when(col("unreadable_ts").isNotNull(), BAD_TIME)
        .otherwise(LOADED)
    )
    header_names = array(*(lit(name or None) for name in header))
    is_header = col("ts").eqNullSafe(source.columns.ts) & (
        transform(fields, csv_value) == header_names
    )
    return parse_log(split_df.withColumns(log_columns), source.time_formats).select(
        "file_path",
        "position",
        *STAGED_COLUMNS,
        *source.further_levels,
        "unreadable_ts",
        verdict.alias("verdict"),
        is_header.alias("is_header"),
        when(verdict != LOADED, col("line")).alias("line_text"),
    )
