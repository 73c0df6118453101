"""Helpers for checkpointing, size-checked broadcast joins and concurrent jobs.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridomen.errors import InputError, SettingsError

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_LISTED_VALUES = 1_000_000
CONCURRENT_JOBS = 9


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridomen-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and return the checkpointed DataFrame.

    Aliasing each column to its own name assigns new expression IDs. Without adaptive query
    execution (AQE), Spark cannot join a checkpoint to its source if they share any.
    """
    shared_folder(rows.sparkSession)
    return rows.toDF(*rows.columns).checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize the result of a loop iteration as Parquet in the checkpoint directory.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. After about
    twenty iterations they have millions of digits and planning stalls. Parquet estimates use file sizes.
    """
    path = new_temp_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fits_broadcast(rows: DataFrame, extra_row_bytes: int = 0, copies: int = 1) -> bool:
    """Check whether ``copies`` of each row, padded by ``extra_row_bytes``, fit the broadcast threshold."""
    size_exprs = [str(8 * (len(rows.columns) + 1) + extra_row_bytes)] + [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    (total_bytes,) = rows.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0]
    return (total_bytes or 0) * copies <= BROADCAST_BYTES


def with_join_hint(rows: DataFrame, small: bool) -> DataFrame:
    """Add a broadcast join hint if ``small``, otherwise a sort-merge join hint."""
    return rows.hint("broadcast" if small else "merge")


def hint_join_by_size(rows: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame based on its measured size."""
    return with_join_hint(rows, fits_broadcast(rows))


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint and hint the smaller side of a join whose other side may have hot keys.

    It is broadcast only if its measured size allows. Otherwise the checkpoint leaves a plain
    shuffle on both sides, the only plan shape in which AQE splits skewed partitions.
    """
    return hint_join_by_size(materialize(rows))


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key``, for joining back to rows that may be skewed on that key.

    Grouping by a struct forces the join to reshuffle the result. As with ``prepare_lookup_table``,
    this leaves a plain shuffle on both sides, but without writing a checkpoint.
    """
    aggregated_df = rows.groupBy(struct(key).alias(key)).agg(*aggregates)
    return aggregated_df.withColumn(key, col(key)[key])


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``InputError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InputError(f"there are more than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list[Any]:
    """Collect the sorted distinct values of a file or partition column, such as log file or month."""
    distinct_rows = collect_bounded(
        rows.select(column).distinct(), MAX_LISTED_VALUES, "files or folders"
    )
    return sorted(value for (value,) in distinct_rows)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
