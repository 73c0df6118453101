"""Incremental jobs to run on a schedule. Each ingests the log files added since its last run."""

from pyspark.sql import DataFrame, SparkSession

from gridomen.incremental.deliveries import DailyCountStore, TopologyStore
from gridomen.plans.run import Data, Run
from gridomen.settings import DEFAULTS, Settings


def update_topology(spark: SparkSession, data: Data, out_dir: str) -> DataFrame:
    """Merge new log files into the stored topology without rereading processed files."""
    run = Run(spark, data, out_dir=out_dir)
    store = TopologyStore(spark, run.workspace.path("topology_store"))
    store.merge(run.log)
    return run.workspace.save_topology(store.read())


def update_daily_counts(
    spark: SparkSession, data: Data, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new log files into the stored daily counts, updating days with late-arriving events."""
    run = Run(spark, data, settings, out_dir)
    path = run.workspace.path("daily_counts", settings.level)
    store = DailyCountStore(spark, path, run.event_codes, settings)
    store.merge(run.log)
    return store.read()
