"""Data quality jobs that profile the log and reconcile event counts between pipeline steps."""

from pyspark.sql import DataFrame, SparkSession

from gridomen.execution import run_concurrently, materialize
from gridomen.operators import audits, daily, outliers, topology
from gridomen.operators.batches import Batches
from gridomen.operators.events import parse_log_dates, events, parse_log
from gridomen.plans.features import TWO_WEEKS
from gridomen.plans.run import Data, Run
from gridomen.settings import DEFAULTS, Settings


def missing_timestamp_rate(spark: SparkSession, data: Data) -> DataFrame:
    """Report the missing timestamp rate per file, before and after parsing."""
    return audits.count_missing_timestamps(parse_log_dates(Run(spark, data).log))


def audit_daily_counts(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile rows that have a meter against the daily counts per file, with drop reasons."""
    run = Run(spark, data, settings)
    counts = daily.count_events_by_code(run.events, settings.level)
    return audits.reconcile_event_counts(
        parse_log_dates(run.log), counts, run.substation_level
    )


def audit_history_totals(
    spark: SparkSession, data: Data, settings: Settings = TWO_WEEKS
) -> DataFrame:
    """Check per file that bucketing the lookback window does not drop or double-count activity."""
    run = Run(spark, data, settings)
    bucket_sums = run.history
    return audits.reconcile_bucket_sums(
        run.daily_matrix, run.evaluation_dates, bucket_sums, settings
    )


def audit_resent_events(spark: SparkSession, data: Data) -> DataFrame:
    """Report duplicate (resent) events per file, since they inflate the features."""
    return audits.count_duplicate_events(parse_log(Run(spark, data).log))


def audit_late_events(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of the data in each file's lookback window arrived only in other files."""
    valid_events = events(parse_log(Run(spark, data, settings).log), settings.level)
    return audits.lookback_completeness(valid_events, settings.lookback)


def scoring_coverage(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each substation is scored in each file, with the reason for any exclusion."""
    run = Run(spark, data, settings)
    level = run.substation_level
    observed_devices, outlier_flags = run_concurrently(
        spark,
        lambda: materialize(
            run.events.selectExpr("src_file", f"{level} AS dev_name").distinct()
        ),
        lambda: outliers.flag_activity_outliers(
            Batches.of(run.history, "src_file"), settings
        ),
    )
    known_devices = topology.get_meter_counts(run.substation_table, level).select(
        "dev_name"
    )
    return audits.scoring_coverage(
        observed_devices, known_devices, outlier_flags
    ).withColumnRenamed("dev_name", level)
