"""Distinct meter counts from HyperLogLog sketches, whose size does not grow with the grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from gridomen.operators.daily import with_average

# 2**13 registers give a standard error near 1.1%. Small sets are stored sparsely and nearly exact.
_REGISTER_BITS = 13


def meters_ever_seen(named_log: DataFrame) -> DataFrame:
    """Return the exact log row count and approximate distinct meter count per level and substation.

    Updating a sketch is several times more expensive than counting, so rows are pre-aggregated.
    """
    row_counts = (
        named_log.filter("meter IS NOT NULL").groupBy("meter", "lv", "mv").count()
    )
    unpivoted = row_counts.unpivot(
        ["meter", "count"], ["lv", "mv"], "dev_level", "dev_name"
    )
    approx_meter_count = hll_sketch_estimate(hll_sketch_agg("meter", _REGISTER_BITS))
    return (
        unpivoted.filter("dev_name IS NOT NULL")
        .groupBy("dev_level", "dev_name")
        .agg(F.sum("count").alias("log_rows"), approx_meter_count.alias("meters"))
    )


def estimate_trailing_active_meters(
    events: DataFrame, level: str, window_days: int
) -> DataFrame:
    """Count events and estimate distinct meters over a trailing window, per substation and day.

    Daily sketches are merged, so each event is read once rather than once per window containing it.
    """
    daily_sketches = events.groupBy(level, "event_day").agg(
        count("*").alias("events"),
        hll_sketch_agg("meter", _REGISTER_BITS).alias("sketch"),
    )
    trailing_window = (
        Window.partitionBy(level)
        .orderBy(unix_date("event_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return with_average(
        daily_sketches.select(
            level,
            "event_day",
            F.sum("events").over(trailing_window).alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                "meters"
            ),
        )
    )
