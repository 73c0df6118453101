"""Jobs that compute daily event counts and aggregate them into model features."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridomen.execution import run_concurrently, create_local_df, prepare_lookup_table
from gridomen.operators import (
    daily,
    hierarchy,
    history,
    labels,
    outliers,
    sketches,
    switching,
    topology,
)
from gridomen.operators.batches import Batches
from gridomen.operators.events import events, parse_log
from gridomen.operators.scaling import BatchScaler, unpack_scaled_features
from gridomen.plans.run import Data, PreparedRun, Run, StoringRun
from gridomen.settings import DEFAULTS, Lookback, Settings
from gridomen.sources import code_matrices

PER_METER = Settings(level="meter")
PER_MV = Settings(level="mv")
TWO_WEEKS = Settings(lookback=Lookback(period=14, interval=7))


def daily_event_counts(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by log file, device, UTC day and event code."""
    return daily.count_events_by_code(Run(spark, data, settings).events, settings.level)


def daily_avg_active_meters(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average daily code counts over the meters that sent that code on that day."""
    return daily.average_per_active_meter(
        Run(spark, data, settings).events, settings.level
    )


def daily_avg_period_meters(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average daily code counts over the meters seen in the same file. No topology is required."""
    valid_events = Run(spark, data, settings).events
    level = settings.level
    return daily.average_per_listed_meter(
        valid_events, level, daily.period_meter_counts(valid_events, level)
    )


def daily_avg_topology(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average daily code counts over each substation's meter count in the topology."""
    run = Run(spark, data, settings)
    meter_counts = topology.get_meter_counts(run.substations, run.substation_level)
    return daily.average_per_listed_meter(run.events, settings.level, meter_counts)


def daily_avg_topology_mv(spark: SparkSession, data: Data) -> DataFrame:
    """Average each MV's daily code counts over its meter count in the topology."""
    return daily_avg_topology(spark, data, PER_MV)


def daily_avg_current_meters(
    spark: SparkSession, data: Data, settings: Settings = PER_MV
) -> DataFrame:
    """Average daily events over the meters connected to the MV that day, to avoid double counting."""
    run = Run(spark, data, settings)
    level = run.substation_level
    return switching.average_per_current_meter(events(parse_log(run.log), level), level)


def approx_week_active_meters(
    spark: SparkSession, data: Data, settings: Settings = PER_MV
) -> DataFrame:
    """Average each MV's trailing week of events over its approximate count of active meters."""
    valid_events = Run(spark, data, settings).events
    return sketches.estimate_trailing_active_meters(
        valid_events, settings.level, settings.lookback.period
    )


def prepare_daily_features(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Write the daily matrix: average relevant events per meter, summed across phases.

    Devices missing from the topology keep their daily rows, with null features. If ``files`` is
    set, only the rows from those log files are recomputed, using the stored topology.
    """
    if files is None:
        return store_daily_matrix(StoringRun(spark, data, settings, out_dir))
    return store_daily_matrix(
        PreparedRun(spark, data, settings, out_dir).over_files(files)
    )


def daily_features_per_level(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Average the daily features at each level of the hierarchy written by ``build_hierarchy``."""
    run = Run(spark, data, settings, out_dir)
    stored_hierarchy = run.workspace.topology("hierarchy")
    level_features = (
        hierarchy.daily_features(
            run.log, stored_hierarchy, level, run.event_codes, settings.features
        )
        .withColumnRenamed(level, "dev_name")
        .withColumn("level", lit(level))
        for level in run.inputs.log.levels
    )
    return reduce(DataFrame.unionByName, level_features)


def store_daily_matrix(run: Run) -> DataFrame:
    """Overwrite the stored daily matrix for the run's files and return the full table."""
    level = run.settings.level
    matrix, files = run_concurrently(
        run.spark, lambda: run.daily_matrix, lambda: run.log_files
    )
    renamed_matrix = matrix.withColumnRenamed("dev_name", level)
    return run.workspace.save_daily_matrix(renamed_matrix, level, files)


def read_staged_labelled(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the stored daily matrix to labelled substations, the only ones needed for training."""
    run = StoringRun(spark, data, settings, out_dir)
    level = run.substation_level
    labelled_devices = prepare_lookup_table(
        labels.get_labelled_devices(run.labels, level)
    )
    matrix = store_daily_matrix(run)
    labelled_matrix = matrix.join(labelled_devices, level, "left_semi").select(
        *matrix.columns
    )
    return run.workspace.save_table(labelled_matrix, "labelled_daily_features", level)


def read_staged_batches(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each file's daily counts pivoted by code and return the merged column totals."""
    run = Run(spark, data, settings, out_dir)
    matrix_dir = run.workspace.path("code_matrices", settings.level)
    if not code_matrices.save_matrices(run.events, settings.level, matrix_dir):
        return create_local_df(spark, [], code_matrices.TOTALS_SCHEMA)
    return code_matrices.compute_column_totals(
        code_matrices.read_matrices(spark, matrix_dir)
    )


def history_features(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the scoring input: features per active device for each file's last complete week."""
    run = Run(spark, data, settings, out_dir)
    return run.workspace.save_table(run.history, "history_features", settings.level)


def history_features_bucketed(
    spark: SparkSession, data: Data, settings: Settings = TWO_WEEKS
) -> DataFrame:
    """Sum each file's last two weeks into weekly buckets so a model can detect rising activity."""
    return Run(spark, data, settings).history


def meter_week_features(
    spark: SparkSession, data: Data, settings: Settings = PER_METER
) -> DataFrame:
    """Count events per meter in the last complete week of each file."""
    return Run(spark, data, settings).history


def rolling_week_features(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling weekly features per device and date, so that any date can be scored."""
    run = Run(spark, data, settings)
    return run.active_features(
        lambda: history.daily_lookback_sums(run.activity, settings)
    )


def trim_activity_outliers(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop devices whose activity is a low or high outlier within their file."""
    batches = Batches.of(Run(spark, data, settings).history, "src_file")
    return outliers.trim_outliers(batches, settings)


def activity_stats(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each file's evaluation date, activity statistics and number of trimmed devices."""
    batches = Batches.of(Run(spark, data, settings).history, "src_file")
    return outliers.compute_batch_statistics(batches, settings)


def approx_activity_bounds(
    spark: SparkSession, data: Data, settings: Settings = PER_METER
) -> DataFrame:
    """Compute meter-level outlier bounds per file, using an approximate median to reduce cost."""
    batches = Batches.of(Run(spark, data, settings).history, "src_file")
    return outliers.compute_approximate_bounds(batches, settings)


def scoring_matrix(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the initial model input: features scaled independently within each file."""
    run = Run(spark, data, settings)
    columns = settings.feature_columns
    scaled = BatchScaler(columns, settings.scaling).transform(run.scorable(run.history))
    return scaled.select(
        "src_file", "dev_name", "eval_date", *unpack_scaled_features(columns, columns)
    )
