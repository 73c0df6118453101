"""Outage prediction jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridomen.errors import require_columns
from gridomen.execution import run_concurrently, collect_distinct_values
from gridomen.operators import history
from gridomen.operators.cascade import (
    Rescoring,
    Scorer,
    select_warnings,
    with_prediction,
)
from gridomen.plans.run import Data, Run, StoringRun
from gridomen.settings import DEFAULTS, Cascade, Settings
from gridomen.sources.tables import save_partitions
from gridomen.sources.versioned import VersionedTable

STRICT_START = Settings(cascade=Cascade(strict_start=True))
OUTCOME_COLUMNS = ["dev_name", "eval_date", "rounds_passed", "p_outage", "flagged"]


def predict_outages(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report, for each log file, the substations most surely heading for an outage.

    They are those that the given model keeps above the threshold through every rescoring.
    """
    run = StoringRun(spark, data, settings, out_dir)
    return select_warnings(score_and_report(run, run.given_model))


def predict_outages_mv(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report, for each log file, the MVs most surely heading for an outage."""
    run = Run(spark, data, replace(settings, level="mv"), out_dir)
    return select_warnings(score_and_report(run, run.given_model)).drop(
        "predicted", "p_no_outage"
    )


def score_and_report(run: Run, model: Scorer) -> DataFrame:
    """Score each file in the run independently, write its reports and return all outcomes."""
    require_columns(run.settings.feature_columns, model.features, "the table to score")
    rescoring = run.rescoring(run.history, model)
    return rescore_and_report(
        run, rescoring, collect_distinct_values(run.file_summary, "src_file")
    )


def rescore_and_report(
    run: Run, rescoring: Rescoring, files: Sequence[str]
) -> DataFrame:
    """Run the rescoring cascade, overwrite the reports for ``files`` and return all outcomes."""
    outcomes_df = rescoring.outcomes(run.settings.cascade.thresholds)
    run.workspace.save_reports(select_warnings(outcomes_df), run.settings.level, files)
    return outcomes_df


def score_once(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each file's eligible devices in a single pass and flag those above the threshold."""
    scored_df = with_prediction(Run(spark, data, settings).file_rescoring.once())
    is_confident = col("p_outage") > settings.cascade.threshold
    return scored_df.drop(*settings.feature_columns).withColumn(
        "confident", is_confident
    )


def cascade_round_counts(
    spark: SparkSession, data: Data, settings: Settings = STRICT_START
) -> DataFrame:
    """Count the devices that enter and pass each round, by default with a stricter first round."""
    return Run(spark, data, settings).file_rescoring.round_counts(
        settings.cascade.thresholds
    )


def cascade_until_stable(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rescore each file until convergence, grading devices by the number of rounds they pass."""
    return Run(spark, data, settings).file_rescoring.until_stable(
        settings.cascade.threshold
    )


def predict_latest_week(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the latest complete week across all files and write it to the current risk table.

    The table is replaced atomically, so a failed run leaves the previous version in place.
    """
    run = Run(spark, data, settings, out_dir)
    rescoring = run.rescoring(run.latest_history, run.given_model, batch="eval_date")
    risk_table = VersionedTable(
        spark, run.workspace.path("current_risk", settings.level)
    )
    risk_table.replace(
        rescoring.outcomes(settings.cascade.thresholds).select(*OUTCOME_COLUMNS)
    )
    return risk_table.read()


def backfill_weekly_predictions(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    sundays: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the warnings that a run on each historical Sunday would have produced.

    All weeks are rescored together. If ``sundays`` is given, only those partitions are recomputed
    and overwritten.
    """
    run = Run(spark, data, settings, out_dir)
    sums_df, _ = run_concurrently(
        spark,
        lambda: history.weekly_lookback_sums(run.activity, settings),
        lambda: run.meters,
    )
    if sundays is None:
        sundays = collect_distinct_values(sums_df, "eval_date")
    else:
        sums_df = sums_df.filter(col("eval_date").isin(list(sundays)))
    rescoring = run.rescoring(
        run.active_features(lambda: sums_df), run.given_model, batch="eval_date"
    )
    warnings_df = rescoring.survivors(settings.cascade.thresholds)
    path = run.workspace.path("weekly_warnings", settings.level)
    output_df = warnings_df.select("eval_date", "dev_name", "p_outage")
    return save_partitions(output_df, path, "eval_date", sundays)
