"""Aggregate activity over the lookback window ending on an evaluation date.

Scoring, training and backfills differ only in their evaluation dates. They share the same
bucketing logic, which prevents training-serving skew.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
    when,
)

from gridomen.execution import fits_broadcast, with_join_hint, materialize
from gridomen.functions.numeric import row_total
from gridomen.functions.times import week_end
from gridomen.operators.daily import sum_activity
from gridomen.settings import Lookback, Settings

DEVICE_DAY_KEYS = ["dev_name", "event_day"]
DEVICE_EVAL_DATE_KEYS = ["dev_name", "eval_date"]
COPIES_PER_TASK = 1_000_000


def evaluation_dates(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the last complete day per ``keys``: the day before the latest, as the latest may be partial."""
    return rows.groupBy(*keys).agg(date_sub(F.max("event_day"), 1).alias("eval_date"))


def file_summary(rows: DataFrame, is_valid: Column) -> DataFrame:
    """Return each file's row count and the evaluation date of its valid rows (null if it has none)."""
    latest_day = F.max(when(is_valid, col("event_day")))
    return rows.groupBy("src_file").agg(
        count("*").alias("log_rows"), date_sub(latest_day, 1).alias("eval_date")
    )


def last_complete_day(rows: DataFrame) -> date | None:
    """Return the evaluation date across all rows, or None if there are no rows."""
    return evaluation_dates(rows).collect()[0].eval_date


def with_eval_date(rows: DataFrame, eval_date: date | None) -> DataFrame:
    """Add a constant ``eval_date`` column."""
    return rows.withColumn("eval_date", lit(eval_date).cast("date"))


def lookback_start(lookback: Lookback) -> Column:
    """Return the first day of the lookback window ending on ``eval_date``."""
    return date_sub("eval_date", lookback.period - 1)


def in_lookback(lookback: Lookback) -> Column:
    """Check whether ``event_day`` is within the lookback window ending on ``eval_date``."""
    return col("event_day").between(lookback_start(lookback), col("eval_date"))


def lookback_sums_per_file(
    activity: DataFrame, eval_dates: DataFrame, settings: Settings
) -> DataFrame:
    """Compute lookback sums per file and device, as of each file's date in ``eval_dates``."""
    recent = activity.join(eval_dates, "src_file").filter(
        in_lookback(settings.lookback)
    )
    return _bucket_sums(recent, ["src_file", *DEVICE_EVAL_DATE_KEYS], settings)


def lookback_sums_as_of(
    activity: DataFrame, eval_date: date | None, settings: Settings
) -> DataFrame:
    """Compute lookback sums per device as of ``eval_date``, across all files."""
    recent = with_eval_date(activity, eval_date).filter(in_lookback(settings.lookback))
    return _bucket_sums(recent, DEVICE_EVAL_DATE_KEYS, settings)


def daily_lookback_sums(activity: DataFrame, settings: Settings) -> DataFrame:
    """Compute lookback sums per device for every complete day with activity in its lookback window.

    Daily totals are repartitioned by device before being exploded to their evaluation dates, so the
    exploded rows are aggregated without a shuffle. Spark would size partitions by the shuffled daily
    totals, so the partition count is set explicitly from the exploded row count.
    """
    daily_totals = materialize(
        sum_activity(activity, DEVICE_DAY_KEYS, settings.features)
    )
    active_days = drop_inactive_rows(daily_totals, settings.features)
    num_partitions = math.ceil(
        active_days.count() * settings.lookback.period / COPIES_PER_TASK
    )
    exploded = (
        active_days.repartition(
            max(
                num_partitions,
                daily_totals.sparkSession.sparkContext.defaultParallelism,
            ),
            "dev_name",
        )
        .withColumn("later", _explode_range(range(settings.lookback.period)))
        .withColumn("eval_date", date_add("event_day", "later"))
        .filter(col("eval_date") <= lit(last_complete_day(daily_totals)))
    )
    return _bucket_sums(exploded, DEVICE_EVAL_DATE_KEYS, settings)


def weekly_lookback_sums(activity: DataFrame, settings: Settings) -> DataFrame:
    """Return the Sunday rows of ``daily_lookback_sums`` without computing the other six days."""
    exploded = activity.withColumn(
        "later", _explode_range(range(0, settings.lookback.period, 7))
    )
    with_dates = exploded.withColumn(
        "eval_date", date_add(week_end("event_day"), "later")
    )
    latest_day = F.max("event_day").alias("event_day")
    weekly_sums = materialize(
        _bucket_sums(with_dates, DEVICE_EVAL_DATE_KEYS, settings, latest_day)
    )
    return weekly_sums.filter(
        col("eval_date") <= lit(last_complete_day(weekly_sums))
    ).drop("event_day")


def join_trailing_days(
    anchors: DataFrame, days: int, rows: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Join each anchor (dev_name, eval_date) to its device's rows in a trailing window of ``days`` days.

    Both strategies are equi-joins that match each row to at most a few nearby anchors. A small anchor
    table is broadcast to ``rows``, keyed by the ``days``-day bins each window overlaps (at most two).
    A large one is exploded by day and joined to ``daily_totals``, the rows summed per device and day.
    """

    def date_bin_sql(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {days})"

    materialized = materialize(anchors)
    window_start = f"date_sub(eval_date, {days - 1})"
    can_broadcast = fits_broadcast(materialized, copies=2)
    if can_broadcast:
        join_key = "block"
        first_key = date_bin_sql(window_start)
        last_key = date_bin_sql("eval_date")
        keyed = rows.withColumn(join_key, expr(date_bin_sql("event_day")))
    else:
        join_key = "event_day"
        first_key = window_start
        last_key = "eval_date"
        keyed = daily_totals
    exploded_anchors = materialized.withColumn(
        join_key, expr(f"explode(sequence({first_key}, {last_key}))")
    )
    joined = keyed.join(
        with_join_hint(exploded_anchors, can_broadcast), ["dev_name", join_key]
    )
    with_offset = joined.withColumn("days_before", datediff("eval_date", "event_day"))
    return with_offset.filter(col("days_before").between(0, days - 1))


def lookback_sums_per_anchor(
    anchors: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute lookback sums for each anchor (dev_name, eval_date) with activity in its lookback window."""
    daily_totals = sum_activity(activity, DEVICE_DAY_KEYS, settings.features)
    joined = join_trailing_days(
        anchors, settings.lookback.period, activity, daily_totals
    )
    return _bucket_sums(joined, anchors.columns, settings)


def drop_inactive_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose features are all zero or null."""
    return rows.filter(row_total(columns) > 0)


def _explode_range(numbers: range) -> Column:
    return expr(f"explode(sequence({numbers[0]}, {numbers[-1]}, {numbers.step}))")


def _bucket_sums(
    df: DataFrame, keys: Sequence[str], settings: Settings, *extra_aggs: Column
) -> DataFrame:
    lookback = settings.lookback
    bucket = expr(f"datediff(eval_date, event_day) DIV {lookback.interval}")
    bucket_aggs = [
        expr(
            f"sum(if(bucket = {index}, coalesce(`{feature}`, 0), 0))"
            f" AS {lookback.column(feature, end)}"
        )
        for index, end in enumerate(lookback.bucket_ends)
        for feature in settings.features
    ]
    return df.withColumn("bucket", bucket).groupBy(*keys).agg(*bucket_aggs, *extra_aggs)
