"""Daily count matrices with one column per event code, stored as one table per log file.

Each table has columns only for the codes in its file, so a new code never requires rewriting older
tables. Schemas are merged by column name on read.
"""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from gridomen.execution import (
    MAX_LISTED_VALUES,
    collect_bounded,
    run_concurrently,
    new_temp_path,
)
from gridomen.operators.daily import count_events_by_code
from gridomen.sources.tables import (
    partition_folder,
    read_merged_partitions,
    save_parquet,
    save_partitions,
)

TOTALS_SCHEMA = (
    "src_file string, code string, matrix_rows bigint, events bigint, zero_cells bigint"
)

_PREFIX = "code_"


def column_of(code: str) -> str:
    """Encode a code as a Spark-safe column name. Codes differing in dots or case stay distinct."""
    return _PREFIX + re.sub("[^0-9a-z]", lambda match: f"_{ord(match[0]):x}_", code)


def decode_column_name(column: str) -> str:
    """Decode a column name produced by ``column_of`` back into its event code."""
    encoded = column.removeprefix(_PREFIX)
    return re.sub("_([0-9a-f]+)_", lambda match: chr(int(match[1], 16)), encoded)


def save_matrices(events_df: DataFrame, level: str, base_dir: str) -> list[str]:
    """Write daily event counts by code as one wide table per file and return the file names.

    The counts are first staged in long format, partitioned by file. Each file is then pivoted on
    its own codes.
    """
    spark = events_df.sparkSession
    group_keys = [level, "event_day"]
    counts_df = save_partitions(
        count_events_by_code(events_df, level),
        new_temp_path(spark, "counts"),
        "src_file",
        [],
    )
    file_codes_df = counts_df.select("src_file", "code").distinct()
    codes_by_file = defaultdict(list)
    for file, code in sorted(
        collect_bounded(file_codes_df, MAX_LISTED_VALUES, "code columns in all")
    ):
        codes_by_file[file].append(code)

    def save_matrix(file: str) -> None:
        pivoted_df = (
            counts_df.filter(col("src_file") == file)
            .groupBy(*group_keys)
            .pivot("code", codes_by_file[file])
            .sum("events")
        )
        renamed_df = pivoted_df.toDF(*group_keys, *map(column_of, codes_by_file[file]))
        save_parquet(renamed_df, f"{base_dir}/{partition_folder('src_file', file)}")

    run_concurrently(spark, *(partial(save_matrix, file) for file in codes_by_file))
    return list(codes_by_file)


def read_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all stored matrices into one DataFrame, filling missing columns and nulls with 0."""
    return read_merged_partitions(spark, base_dir, "src_file").fillna(0)


def compute_column_totals(matrices_df: DataFrame) -> DataFrame:
    """Compute the row count, sum and number of zeros for each file and code column."""
    stats_exprs = [
        struct(
            lit(decode_column_name(name)).alias("code"),
            expr("count(*) AS matrix_rows"),
            expr(f"sum({name}) AS events"),
            expr(f"count_if({name} = 0) AS zero_cells"),
        )
        for name in matrices_df.columns
        if name.startswith(_PREFIX)
    ]
    totals_df = matrices_df.groupBy("src_file").agg(
        array(*stats_exprs).alias("columns")
    )
    return totals_df.select("src_file", inline("columns"))
