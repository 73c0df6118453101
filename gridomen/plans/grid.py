"""Grid topology jobs that map meters to substations and track changes over time."""

from pyspark.sql import DataFrame, SparkSession

from gridomen.operators import (
    hierarchy,
    labels,
    ordering,
    sketches,
    switching,
    topology,
)
from gridomen.operators.events import clean_names, parse_log
from gridomen.plans.run import Data, Run, StoringRun
from gridomen.settings import DEFAULTS, Settings


def build_topology(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Derive the meter-to-LV/MV mapping from the logs and write it with meter counts.

    The counts make substations of different sizes comparable.
    """
    return StoringRun(spark, data, out_dir=out_dir).rebuild_topology()


def build_hierarchy(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Build and write the topology for all levels configured in the log settings."""
    run = Run(spark, data, out_dir=out_dir)
    return run.workspace.save_topology(
        hierarchy.build(run.log, run.inputs.log.levels), "hierarchy"
    )


def meter_first_parent(spark: SparkSession, data: Data) -> DataFrame:
    """Return each meter's first LV and MV per file, to trace placements to their source."""
    observations = topology.extract_meter_observations(
        clean_names(Run(spark, data).log)
    )
    return topology.get_first_parents(observations).select(
        "src_file", *topology.PLACEMENT_COLUMNS
    )


def meters_per_substation(spark: SparkSession, data: Data) -> DataFrame:
    """List substations with their meter counts and the levels at which labels can match them."""
    substations = topology.substations_from_placements(Run(spark, data).placements)
    return substations.dropna("all", subset=["meters_on_lv", "meters_on_mv"])


def topology_for_labels(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the meters connected to any LV or MV substation with a trainable outage."""
    run = Run(spark, data, settings)
    return topology.filter_by_substations(
        run.placements, run.classified.filter(labels.is_trainable())
    )


def switched_meters(spark: SparkSession, data: Data) -> DataFrame:
    """List meters counted more than once in the topology, with their latest placement."""
    return topology.find_switched_meters(clean_names(Run(spark, data).log))


def meter_placement_history(spark: SparkSession, data: Data) -> DataFrame:
    """Reconstruct each meter's LV and MV connection intervals at event granularity."""
    log = Run(spark, data).log
    return switching.build_placement_runs(
        parse_log(log), ordering.hot_keys(clean_names(log), "meter")
    )


def switching_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group LVs linked by switched meters, to measure how inflated their meter counts are."""
    return switching.switching_groups(
        topology.filter_complete_placements(Run(spark, data).placements)
    )


def approx_meters_per_substation(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct meters per substation in one pass over the log, to validate the topology."""
    return sketches.meters_ever_seen(clean_names(Run(spark, data).log))
