"""Readers and idempotent writers for plain Parquet and CSV tables."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gridomen.errors import InputError, require_columns
from gridomen.execution import collect_distinct_values
from gridomen.sources.files import FileSystem, escape_glob

MAX_ROWS_PER_FILE = 30_000_000

# Without this setting, a task sorts and spills all its rows before writing them to partition directories.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "40"}

# RFC 4180 quoting without trimming, so that manually entered text round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": CSV_DIALECT, "parquet": {}}

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def infer_table_format(path: str) -> str:
    """Infer the file format from the path's extension, defaulting to Parquet."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    return suffix if suffix in ("csv", "json", "orc") else "parquet"


def get_read_options(path: str) -> dict[str, object]:
    """Return the reader options for a manually maintained table at ``path``."""
    return (
        {**CSV_DIALECT, "multiLine": True} if infer_table_format(path) == "csv" else {}
    )


def read_input(
    spark: SparkSession, path: str, columns: Iterable[str], what: str
) -> DataFrame:
    """Read an input table, failing fast if it or any of the required ``columns`` is missing."""
    if not path:
        raise InputError(f"no path is set for {what}")
    FileSystem(spark).require(path, what)
    df = spark.read.load(
        escape_glob(path), infer_table_format(path), **get_read_options(path)
    )
    require_columns(df.columns, columns, f"{what} at {path}")
    return df


def _build_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    options = {"maxRecordsPerFile": MAX_ROWS_PER_FILE, **_WRITE_OPTIONS[file_format]}
    return rows.write.format(file_format).options(**options).mode("overwrite")


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    _build_writer(rows, "parquet").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def save_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Every part file has a header."""
    _build_writer(rows, "csv").save(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``save_csv``, keeping empty strings distinct from nulls.

    An unquoted empty field is null regardless of ``nullValue``. Setting it to a sentinel that does
    not occur in the data prevents a quoted empty field from being read as null too.
    """
    options = {**CSV_DIALECT, "multiLine": True, "lineSep": "\n", "nullValue": "\uffff"}
    return spark.read.csv(escape_glob(path), schema, mode="FAILFAST", **options)


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style directory name that Spark uses for a partition value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped or _EMPTY_PARTITION}"


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    partition_values: Iterable[object],
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions in ``rows`` or ``partition_values``, leaving all others unchanged.

    Dynamic partition overwrite only affects partitions that receive rows, so listed partitions that
    receive none are overwritten with an empty table. Otherwise they would retain stale results.
    """
    existing_dirs = set(FileSystem(rows.sparkSession).children(path))
    existing_values = {
        value
        for value in partition_values
        if partition_folder(column, value) in existing_dirs
    }
    writer = _build_writer(rows, file_format).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).save(path)
    if existing_values:
        empty_writer = _build_writer(rows.drop(column).limit(0), file_format)
        for value in existing_values.difference(collect_distinct_values(rows, column)):
            empty_writer.save(f"{path}/{partition_folder(column, value)}")


def read_partitions(
    spark: SparkSession, path: str, column: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table written by ``replace_partitions``, using the given ``schema``.

    Spark reads an empty partition value as null, so it is converted back to an empty string.
    """
    df = spark.read.schema(schema).parquet(escape_glob(path))
    return df.fillna("", [column]).select(*schema.names)


def read_merged_partitions(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a table partitioned by a string ``column``, merging schemas across partitions."""
    merged_schema = (
        spark.read.parquet(escape_glob(path), mergeSchema=True).drop(column).schema
    )
    return read_partitions(spark, path, column, merged_schema.add(column, "string"))


def save_partitions(
    rows: DataFrame, path: str, column: str, partition_values: Iterable[object]
) -> DataFrame:
    """Overwrite the given partitions of a Parquet table and return the full table."""
    replace_partitions(rows, path, column, partition_values)
    return read_partitions(rows.sparkSession, path, column, rows.schema)
