"""Routine batch scoring of new CSV logs using the stored topology and a supplied model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
    struct,
)

from gridomen.errors import require_columns
from gridomen.execution import collect_distinct_values, materialize
from gridomen.functions.numeric import percentage
from gridomen.operators import audits, daily, history
from gridomen.plans.run import Data, PreparedRun
from gridomen.plans.scoring import rescore_and_report
from gridomen.settings import DEFAULTS, Settings
from gridomen.sources import inbox
from gridomen.sources.csv_files import find_log_files, inspect_log_files
from gridomen.sources.tables import save_partitions

SCORED = "scored"

_STATUS_EXPR = f"""CASE WHEN NOT header_ok THEN 'rejected' WHEN log_rows = 0 THEN 'no_rows'
    WHEN with_time = 0 THEN 'no_times' WHEN counted = 0 THEN 'no_events'
    WHEN scored = 0 THEN 'no_devices' ELSE '{SCORED}' END"""
_DIAGNOSTIC_COLUMNS = [
    *(
        "file_path",
        "status",
        "log_rows",
        "no_time",
        "bad_time",
        "with_meter",
        "counted",
        "eval_date",
    ),
    *("unknown_lvs", "week_total", "active", "scored", "flagged"),
]
_CHECK_COLUMNS = [
    "pct_missing_before",
    "pct_missing_after",
    "counting_ok",
    "summing_ok",
]


def score_folder(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each new CSV log using the stored topology and supplied model, modifying neither.

    Invalid lines and files are quarantined without affecting the rest. Each file's reports are
    overwritten, and its diagnostics are stored alongside them in ``accounts``. Files that were not
    scored are logged. Returns every scored device.
    """
    predictions, _ = _score(PreparedRun(spark, data, settings, out_dir))
    columns = [
        "dev_name",
        "eval_date",
        *settings.feature_columns,
        "rounds_passed",
        "p_outage",
        "flagged",
    ]
    return predictions.select(col("src_file").alias("file_path"), *columns)


def diagnose_folder(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``score_folder`` and return per-file diagnostics, from input line counts to warnings.

    A file without warnings may mean a healthy grid or an unusable file; ``status`` indicates which.
    """
    _, diagnostics = _score(PreparedRun(spark, data, settings, out_dir))
    return diagnostics.select(*_DIAGNOSTIC_COLUMNS)


def _score(prepared_run: PreparedRun) -> tuple[DataFrame, DataFrame]:
    spark = prepared_run.spark
    source = prepared_run.inputs.log
    settings = prepared_run.settings
    workspace = prepared_run.workspace
    workspace.require_topology()
    require_columns(
        settings.feature_columns,
        prepared_run.given_model.features,
        "the table to score",
    )
    logs = inspect_log_files(spark, source, find_log_files(spark, source))
    file_paths = [log.file.relative_path for log in logs]
    lines = inbox.materialize_by_verdict(inbox.validate_lines(spark, logs, source))
    inbox.save_quarantine(workspace, lines, logs)

    run = prepared_run.over(inbox.get_valid_events(lines))
    readable_paths = [log.file.relative_path for log in logs if not log.problem]
    predictions = rescore_and_report(
        run, run.rescoring(run.history, prepared_run.given_model), readable_paths
    )

    count_reconciliation = audits.reconcile_event_counts(
        run.log,
        daily.count_events_by_code(run.events, settings.level),
        run.substation_level,
    )
    daily_matrix = materialize(run.daily_matrix)
    eval_dates = run.evaluation_dates
    lookback_activity = daily_matrix.join(eval_dates, "src_file").filter(
        history.in_lookback(settings.lookback)
    )
    per_file_metrics = [
        count_reconciliation.selectExpr(
            "src_file", "actual AS counted", "ok AS counting_ok"
        ),
        audits.reconcile_bucket_sums(
            daily_matrix, eval_dates, run.history, settings
        ).selectExpr(
            "src_file",
            "eval_date",
            "double(actual) AS week_total",
            "devices AS active",
            "ok AS summing_ok",
        ),
        lookback_activity.filter(isnull(settings.features[0]))
        .groupBy("src_file")
        .agg(count_distinct("dev_name").alias("unknown_lvs")),
        predictions.groupBy("src_file").agg(
            count("*").alias("scored"), count_if("flagged").alias("flagged")
        ),
    ]
    diagnostics = inbox.count_lines_per_file(lines, logs)
    for metrics in per_file_metrics:
        diagnostics = diagnostics.join(
            metrics.withColumnRenamed("src_file", "file_path"), "file_path", "left"
        )
    row_count = nullif("log_rows", lit(0))
    diagnostics = (
        diagnostics.fillna(0)
        .fillna(True)
        .withColumns(
            {
                "log_rows": expr("loaded + bad_time"),
                "no_time": expr("loaded - with_time"),
            }
        )
        .withColumn("status", expr(_STATUS_EXPR))
        .withColumn("pct_missing_before", percentage(col("no_time"), row_count))
        .withColumn(
            "pct_missing_after", percentage(expr("no_time + bad_time"), row_count)
        )
    )
    report_path = workspace.report_path(settings.level, "accounts")
    saved = save_partitions(
        diagnostics.select(*_DIAGNOSTIC_COLUMNS, *_CHECK_COLUMNS),
        report_path,
        "file_path",
        file_paths,
    )
    diagnostics = saved.filter(col("file_path").isin(file_paths))
    for file_path, status in collect_distinct_values(
        diagnostics.filter(col("status") != SCORED), struct("file_path", "status")
    ):
        logging.getLogger("gridomen").warning(
            "%s was not scored: %s", file_path, status
        )
    return predictions, diagnostics
