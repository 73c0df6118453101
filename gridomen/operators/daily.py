"""Daily event counts, per-meter averages, and the activity tables that features are aggregated from.

An *activity* table has ``src_file``, ``dev_name``, ``event_day`` and one additive column per
feature. It can have any grain: single events, a stored daily matrix and anything in between give
the same sums, so callers can aggregate once, directly to the grain they need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, try_divide

from gridomen.execution import prepare_lookup_table
from gridomen.functions.numeric import sum_columns
from gridomen.settings import Settings

ACTIVITY_KEYS = ["src_file", "dev_name", "event_day"]


def count_events_by_code(
    events_df: DataFrame, level: str, *extra_aggs: Column
) -> DataFrame:
    """Count ``events`` per file, device, day and code."""
    grouped = events_df.groupBy("src_file", level, "event_day", "code")
    return grouped.agg(count("*").alias("events"), *extra_aggs)


def with_average(counts: DataFrame) -> DataFrame:
    """Add ``average``, the events per meter; null where the meter count is unknown."""
    return counts.withColumn("average", try_divide("events", "meters"))


def average_per_active_meter(events_df: DataFrame, level: str) -> DataFrame:
    """Average each code's event count over the meters that reported it that day."""
    return with_average(
        count_events_by_code(events_df, level, count_distinct("meter").alias("meters"))
    )


def period_meter_counts(events_df: DataFrame, level: str) -> DataFrame:
    """Build a lookup table of distinct meter counts per file and device."""
    grouped = events_df.groupBy("src_file", col(level).alias("dev_name"))
    return prepare_lookup_table(grouped.agg(count_distinct("meter").alias("meters")))


def average_per_listed_meter(
    events_df: DataFrame, level: str, meter_counts: DataFrame
) -> DataFrame:
    """Average each code's event count using ``meter_counts``, keyed by device or by file and device."""
    counts = count_events_by_code(events_df, level)
    divisors = meter_counts.withColumnRenamed("dev_name", level)
    joined = counts.join(divisors, _meter_join_keys(divisors), "left")
    return with_average(joined.select(*counts.columns, "meters"))


def feature_activity(
    df: DataFrame,
    level: str,
    event_codes: DataFrame,
    features: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Build an activity table in which each row contributes ``weight`` to the feature its code maps to.

    Codes that share a feature, such as three phases, are summed together. Rows with any other code
    are kept with zeros, since they still show that the device reported on that day.
    """
    return df.join(event_codes.select("code", "feature"), "code", "left").selectExpr(
        "src_file",
        f"{level} AS dev_name",
        "event_day",
        *(f"if(feature = '{name}', {weight}, 0) AS `{name}`" for name in features),
    )


def activity(
    events_df: DataFrame, event_codes: DataFrame, settings: Settings
) -> DataFrame:
    """Build an activity table from events using the averaging mode in ``settings``.

    Divisors that vary by day or file are applied here. The topology meter count is constant per
    device, so ``divide_by_meter_count`` applies it later, after aggregation.
    """
    level = settings.level
    features = settings.features
    averaging = settings.effective_averaging
    if averaging == "active_meters":
        averages = average_per_active_meter(events_df, level)
        return feature_activity(
            averages, level, event_codes, features, weight="average"
        )
    counts = feature_activity(events_df, level, event_codes, features)
    if averaging == "period_meters":
        daily_totals = sum_activity(counts, ACTIVITY_KEYS, features)
        return divide_by_meter_count(
            daily_totals, period_meter_counts(events_df, level), features
        )
    return counts


def sum_activity(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Sum the feature columns, grouped by ``keys``."""
    return df.groupBy(*keys).agg(*sum_columns(features))


def divide_by_meter_count(
    totals: DataFrame, meter_counts: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    """Divide ``columns`` by each device's meter count; devices without a count get nulls.

    Dividing after aggregation keeps counts exact, so equal activity gives equal features.
    """
    if meter_counts is None:
        return totals
    select_exprs = [
        f"`{c}` / meters AS `{c}`" if c in columns else f"`{c}`" for c in totals.columns
    ]
    return totals.join(meter_counts, _meter_join_keys(meter_counts), "left").selectExpr(
        *select_exprs
    )


def _meter_join_keys(meter_counts: DataFrame) -> list[str]:
    return [name for name in meter_counts.columns if name != "meters"]
