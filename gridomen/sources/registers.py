"""Normalize outage registers with differing column names into one table with UTC timestamps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gridomen.errors import InputError, require_columns
from gridomen.functions.text import empty_to_null
from gridomen.functions.times import parse_timestamp
from gridomen.settings import RegisterSource
from gridomen.sources.csv_files import position_in_file
from gridomen.sources.tables import read_input

OUTAGE_COLUMNS = [
    "src_index",
    "src_seq",
    "outage_ts",
    "affected_customers",
    "substation",
    "cause",
]


def read_registers(spark: SparkSession, sources: Sequence[RegisterSource]) -> DataFrame:
    """Read and union all outage registers."""
    dfs = [
        read_input(spark, source.path, [], "an outage register") for source in sources
    ]
    return stack_registers(dfs, sources)


def stack_registers(
    dfs: Sequence[DataFrame], sources: Sequence[RegisterSource]
) -> DataFrame:
    """Standardize batch or streaming registers to ``OUTAGE_COLUMNS`` and union them.

    ``src_index`` is the register's 1-based index. Substation names and causes are left unchanged,
    and timestamps that fail to parse are preserved in ``unreadable_ts``.
    """
    if not sources:
        raise InputError("no outage register is set")
    pairs = enumerate(zip(dfs, sources, strict=True), start=1)
    return reduce(
        DataFrame.unionByName, (_standardize(*pair, index) for index, pair in pairs)
    )


def _standardize(df: DataFrame, source: RegisterSource, index: int) -> DataFrame:
    column_names = [
        source.time,
        source.customers,
        source.substation,
        source.cause,
        source.order,
    ]
    require_columns(
        df.columns, filter(None, column_names), f"the register at {source.path}"
    )
    raw_ts, customers, substation, cause, order = (
        col(f"`{name}`") for name in column_names
    )
    outage_ts = parse_timestamp(
        raw_ts, df.schema[source.time].dataType, source.time_formats
    )
    return df.select(
        lit(index).alias("src_index"),
        (order.cast("bigint") if source.order else position_in_file()).alias("src_seq"),
        outage_ts.alias("outage_ts"),
        customers.try_cast("bigint").alias("affected_customers"),
        substation.cast("string").alias("substation"),
        cause.cast("string").alias("cause"),
        when(outage_ts.isNull(), empty_to_null(raw_ts.cast("string"))).alias(
            "unreadable_ts"
        ),
    )
