"""Data quality checks that reconcile row and event counts from the log through to the model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    when,
)

from gridomen.execution import collect_distinct_values, materialize
from gridomen.functions.numeric import percentage, row_total
from gridomen.operators.history import evaluation_dates, lookback_start, in_lookback
from gridomen.settings import Lookback, Settings

# Totals match if they are equal to three decimal places.
_RECONCILIATION_TOLERANCE = 0.0005


def count_missing_timestamps(parsed: DataFrame) -> DataFrame:
    """Count missing timestamps per file, before and after parsing."""
    counts = parsed.groupBy("src_file").agg(
        count("*").alias("log_rows"),
        expr("count_if(event_day IS NULL AND unreadable_ts IS NULL) AS missing_before"),
        expr("count_if(event_day IS NULL) AS missing_after"),
    )
    return counts.withColumns(
        {
            f"pct_{stage}": percentage(col(f"missing_{stage}"), col("log_rows"))
            for stage in ("before", "after")
        }
    )


def reconcile_event_counts(
    parsed: DataFrame, counts: DataFrame, level: str
) -> DataFrame:
    """Reconcile each file's rows that have a meter with ``counts``, breaking down dropped rows by reason."""
    null_checks = {f"no_{level}": level, "no_day": "event_day", "no_code": "code"}
    null_checks.pop("no_meter", None)
    drop_reason = coalesce(
        *(
            when(col(column).isNull(), reason)
            for reason, column in {"no_meter": "meter", **null_checks}.items()
        )
    )
    expected = parsed.groupBy("src_file").agg(
        count("*").alias("log_rows"),
        count("meter").alias("expected"),
        *(count_if(drop_reason == reason).alias(reason) for reason in null_checks),
    )
    actual = counts.groupBy("src_file").agg(F.sum("events").alias("actual"))
    return (
        expected.join(actual, "src_file", "left")
        .fillna(0)
        .selectExpr(
            "src_file",
            "log_rows",
            "log_rows - expected AS no_meter",
            "expected",
            "actual",
            *null_checks,
            "expected = actual AS ok",
        )
    )


def reconcile_bucket_sums(
    daily_matrix: DataFrame,
    eval_dates: DataFrame,
    history: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Reconcile each file's ``daily_matrix`` total over its lookback window with its ``history`` total."""
    joined = daily_matrix.join(eval_dates, "src_file")
    in_period = in_lookback(settings.lookback)
    features = settings.features
    expected = joined.groupBy("src_file", "eval_date").agg(
        F.sum(when(in_period, row_total(features))).alias("expected"),
        count_if(in_period & col(features[0]).isNull()).alias("unknown_rows"),
    )
    actual = history.groupBy("src_file").agg(
        F.sum(row_total(settings.feature_columns)).alias("actual"),
        count("*").alias("devices"),
    )
    return (
        expected.join(actual, "src_file", "left")
        .fillna(0)
        .select(
            "src_file", "eval_date", "expected", "actual", "devices", "unknown_rows"
        )
        .withColumn(
            "ok", F.abs(col("expected") - col("actual")) < _RECONCILIATION_TOLERANCE
        )
    )


def count_duplicate_events(parsed: DataFrame) -> DataFrame:
    """Count each file's new events, duplicates within the file and duplicates from earlier files.

    Events are pre-aggregated per file, so the window gets one row per event and file regardless of
    the number of duplicates. Incomplete rows collapse to one row per file with a count of zero.
    """
    event_keys = ["meter", "event_ts", "code"]
    has_all_keys = " AND ".join(f"{name} IS NOT NULL" for name in event_keys)
    keyed = parsed.selectExpr(
        "src_file", *(f"if({has_all_keys}, {c}, NULL) {c}" for c in event_keys)
    )
    event_counts = keyed.groupBy(*event_keys, "src_file").agg(
        count("meter").alias("copies")
    )
    first_file = F.min("src_file").over(Window.partitionBy("event_ts", "meter", "code"))
    return (
        event_counts.withColumn(
            "original", (col("src_file") == first_file) & (col("copies") > 0)
        )
        .groupBy("src_file")
        .agg(
            F.sum("copies").alias("comparable"),
            count_if("original").alias("originals"),
            expr("sum(if(original, copies - 1, 0)) AS resent_in_file"),
            expr("sum(if(original, 0, copies)) AS resent_from_earlier"),
        )
    )


def scoring_coverage(
    observed_devices: DataFrame, known_devices: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the ``status`` of every device in every file: scored, trimmed, silent or unknown.

    ``observed_devices`` holds the distinct (src_file, dev_name) pairs with events and is scanned twice.
    ``known_devices`` holds the devices in the topology, each of which gets a status for every file.
    """
    files = lit(collect_distinct_values(observed_devices, "src_file")).cast(
        "array<string>"
    )
    expected = known_devices.select(explode(files).alias("src_file"), "dev_name")
    statuses = results.selectExpr(
        "src_file", "dev_name", "status", "double(total) AS total"
    )
    coverage = expected.join(statuses, ["src_file", "dev_name"], "left")
    unknown_devices = observed_devices.join(
        known_devices, "dev_name", "left_anti"
    ).withColumn("status", lit("unknown"))
    return coverage.fillna({"status": "silent", "total": 0.0}).unionByName(
        unknown_devices, allowMissingColumns=True
    )


def lookback_completeness(events_df: DataFrame, lookback: Lookback) -> DataFrame:
    """Count the events in each file's lookback window found in that file versus only in other files.

    Events are deduplicated by meter, timestamp and code.
    """
    event_files = events_df.groupBy("event_day", "meter", "event_ts", "code").agg(
        sort_array(collect_set("src_file")).alias("files")
    )
    daily_counts = materialize(event_files.groupBy("event_day", "files").count())
    lookback_days = evaluation_dates(
        daily_counts.withColumn("src_file", explode("files")), "src_file"
    ).withColumn(
        "event_day", explode(sequence(lookback_start(lookback), col("eval_date")))
    )
    return (
        lookback_days.join(daily_counts, "event_day", "left")
        .groupBy("src_file", "eval_date")
        .agg(
            expr("sum(if(array_contains(files, src_file), count, 0)) AS seen"),
            expr("sum(if(NOT array_contains(files, src_file), count, 0)) AS missed"),
        )
        .withColumn("missed_share", expr("try_divide(missed, seen + missed)"))
    )
