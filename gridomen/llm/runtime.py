"""Helpers for running Python on executors in size-bounded slices and materialising intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from gridomen.execution import new_temp_path, session_settings, shared_folder
from gridomen.llm.arrays import run_bounds
from gridomen.sources.files import FileSystem

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4_000_000
MAX_TASKS = 200_000

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = WeakSet()


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string").cast("binary"), lit(b""))


def doc_id() -> Column:
    """Cast the ``doc_id`` column from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts or id lists, each at most ``max_bytes`` excluding its last element."""
    is_list = pa.types.is_list(texts.type)
    lengths = texts.value_lengths() if is_list else pc.binary_length(texts)
    sizes = lengths.to_numpy().astype(np.int64) * (4 if is_list else 1) + 1
    for start, stop in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes)):
        yield slice(start, stop)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, shipping this package so executors do not need it installed."""
    _prepare_session(rows.sparkSession)

    @wraps(func)
    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(apply, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in slices sized by the first column."""
    _prepare_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0], slice_bytes):
                yield func(*(array[row_slice] for array in arrays))
        _release_memory()

    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    return arrow_udf(apply, return_type)(arguments)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, clean up their shuffle files, and read them back."""
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "table")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``stored`` whose tables are deleted when the context exits."""
    with FileSystem(spark).temporary_folder(shared_folder(spark)) as temp_dir:
        yield lambda rows: stored(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def _release_memory() -> None:
    """Release unused memory after a task. An idle Python worker would otherwise stay at its peak usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless it is already configured.

    Spark's default batch size is 64 MB, and several copies of each batch are held off-heap and in Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("gridomen", resources.files("gridomen"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_temp_path(spark, 'gridomen')}.zip"
    FileSystem(spark).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
