"""The three production modes, which share state only through the output directory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridomen.errors import SettingsError
from gridomen.execution import run_concurrently, collect_distinct_values
from gridomen.operators import audits, daily
from gridomen.operators.events import parse_log_dates
from gridomen.plans import features, scoring, training
from gridomen.plans.run import Data, MatrixRun, PreparedRun, Run, StoringRun
from gridomen.settings import DEFAULTS, Settings
from gridomen.sources.versioned import VersionedTable


def prepare(run: StoringRun) -> DataFrame:
    """Derive the topology from the logs and the labels from the registers."""
    run.rebuild_topology()
    return run.rebuild_labels()


def train(run: Run) -> DataFrame:
    """Fit and save the classifier using the logs and the prepared topology and labels."""
    return training.train(run)


def score(run: Run, given_model: bool = False) -> DataFrame:
    """Score each log file with the trained or supplied classifier and write its reports."""
    model = run.given_model if given_model else run.trained_model
    if run.settings.effective_averaging == "topology":
        run.workspace.require_topology()
    return scoring.score_and_report(run, model).select(
        "src_file", *scoring.OUTCOME_COLUMNS
    )


MODES: dict[str, Callable[..., DataFrame]] = {
    "prepare": prepare,
    "train": train,
    "score": score,
}


def run_mode(
    spark: SparkSession,
    mode: str,
    data: Data,
    out_dir: str,
    settings: Settings = DEFAULTS,
    daily_matrix: bool = False,
    given_model: bool = False,
) -> DataFrame:
    """Run one mode and return its labels, scored examples or scored devices.

    If ``daily_matrix`` is set, prepare also writes the daily matrix, and the other modes read that
    much smaller table instead of the log. Modes that read the log also write data quality results.
    """
    if mode not in MODES:
        raise SettingsError(f"unknown mode {mode!r}; choose from {tuple(MODES)}")
    if not out_dir:
        raise SettingsError("the modes need an output folder to share")
    run_cls = (
        StoringRun if mode == "prepare" else MatrixRun if daily_matrix else PreparedRun
    )
    run = run_cls(spark, data, settings, out_dir)
    result = score(run, given_model) if mode == "score" else MODES[mode](run)
    if run_cls is not MatrixRun:
        _store_quality_checks(run, mode)
        if daily_matrix:
            features.store_daily_matrix(run)
    return result


def _store_quality_checks(run: Run, mode: str) -> None:
    """Write per-file missing timestamp and row count audits; warn on files with no valid events."""
    log = parse_log_dates(run.log)
    _, reconciliation = run_concurrently(
        run.spark,
        lambda: run.workspace.save_table(
            audits.count_missing_timestamps(log), "checks", mode, "missing_times"
        ),
        lambda: run.workspace.save_table(
            _audit_uncounted_rows(run), "checks", mode, "counts"
        ),
    )
    for file_name in collect_distinct_values(
        reconciliation.filter("actual = 0"), "src_file"
    ):
        logging.getLogger("gridomen").warning("%s has no countable event", file_name)


def _audit_uncounted_rows(run: Run) -> DataFrame:
    """Reconcile log rows against the daily event counts.

    This shuffles most of the log. Staged CSV logs are immutable, so the result is stored and reused
    by modes that read the same staged files.
    """
    level = run.settings.level
    reconciliation = audits.reconcile_event_counts(
        parse_log_dates(run.log), daily.count_events_by_code(run.events, level), level
    )
    if run.inputs.log.format != "csv":
        return reconciliation
    table = VersionedTable(run.spark, run.workspace.path("staged_counts", level))
    staged_files = sorted(run.log.inputFiles())
    if table.note.get("staged") != staged_files:
        table.replace(reconciliation, staged=staged_files)
    return table.read()
