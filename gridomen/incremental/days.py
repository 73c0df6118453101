"""Tables partitioned by day, so a merge rewrites only the affected partitions."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from gridomen.execution import collect_distinct_values, materialize
from gridomen.functions.numeric import sum_columns
from gridomen.sources.versioned import ClusteredTable


def expand_days(days: Iterable[int], before: int, after: int) -> list[int]:
    """Return the sorted distinct days in ``[day - before, day + after]`` across all input days."""
    return sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )


def daily_table(
    spark: SparkSession, path: str, date_col: Column | str
) -> ClusteredTable:
    """Return a table partitioned by ``date_col``, expressed as days since the Unix epoch."""
    return ClusteredTable(spark, path, unix_date(date_col))


def merge_counts(
    table: ClusteredTable,
    counts_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    **metadata: Any,
) -> None:
    """Add ``counts_df`` to the stored totals by ``keys``, evaluating it only once.

    This is not idempotent, so callers must record each batch in ``metadata`` and check it before
    merging. The affected ``days`` are recorded there too. ``transform`` may add derived columns.
    """
    sum_exprs = sum_columns([name for name in counts_df.columns if name not in keys])
    increment_df = materialize(counts_df.groupBy(*keys).agg(*sum_exprs))
    days = collect_distinct_values(increment_df, table.part_by)
    totals_df = table.union_with(increment_df, days).groupBy(*keys).agg(*sum_exprs)
    table.replace(transform(totals_df), days, days=days, **metadata)
