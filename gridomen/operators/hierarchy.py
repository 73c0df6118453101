"""Grid topology with any number of levels above the meter.

For the LV and MV levels, ``topology`` produces the same result with fewer shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, min_by, when

from gridomen.errors import require_columns
from gridomen.execution import prepare_lookup_table, materialize
from gridomen.functions.text import clean_name
from gridomen.operators import daily
from gridomen.operators.events import parse_log_dates, events


def build(log: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Build meter-to-device mappings covering all ``levels`` (lowest first), with meter counts per device.

    Within a file, a meter maps to the first non-null device at each level. A mapping counts towards a
    level if that level and all below are non-null, even if it is dropped for a null at a higher level.
    """
    require_columns(log.columns, levels, "the meter log")
    cleaned = log.select(
        "src_file",
        "src_seq",
        *(clean_name(name).alias(name) for name in ("meter", *levels)),
    )
    first_device_aggs = [
        min_by(level, when(isnotnull(level), col("src_seq"))).alias(level)
        for level in levels
    ]
    file_mappings = (
        cleaned.filter("meter IS NOT NULL")
        .groupBy("meter", "src_file")
        .agg(*first_device_aggs)
    )
    mappings = materialize(file_mappings.drop("src_file").distinct())
    complete = mappings.dropna()
    for depth, level in enumerate(levels, start=1):
        counts = mappings.dropna(subset=list(levels[:depth])).groupBy(level).count()
        complete = complete.join(
            prepare_lookup_table(
                counts.withColumnRenamed("count", f"meters_on_{level}")
            ),
            level,
        )
    return complete.select(
        "meter", *levels, *(f"meters_on_{level}" for level in levels)
    )


def daily_features(
    log: DataFrame,
    hierarchy: DataFrame,
    level: str,
    event_codes: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Compute per-meter feature averages by file, device and day for any ``level`` in the hierarchy."""
    require_columns(hierarchy.columns, [f"meters_on_{level}"], "the stored topology")
    require_columns(log.columns, [level], "the meter log")
    events_df = events(parse_log_dates(log).withColumn(level, clean_name(level)), level)
    totals = daily.sum_activity(
        daily.feature_activity(events_df, level, event_codes, features),
        daily.ACTIVITY_KEYS,
        features,
    )
    meter_counts = (
        hierarchy.select(level, f"meters_on_{level}")
        .distinct()
        .toDF("dev_name", "meters")
    )
    return daily.divide_by_meter_count(
        totals, prepare_lookup_table(meter_counts), features
    ).withColumnRenamed("dev_name", level)
