"""Jobs that build labels from outage registers and report why entries are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridomen.incremental.labels import LabelStore, diff_labels
from gridomen.operators import label_reports, labels
from gridomen.plans.run import Data, Run, StoringRun
from gridomen.settings import DEFAULTS, Settings

_ENTRY = ["src_index", "src_seq", "substation"]


def classify_outages(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a cause class and training target to each register entry in the label period."""
    classified_entries = Run(spark, data, settings).classified
    return classified_entries.select(
        *_ENTRY, "outage_date", "cause", "cause_class", "target"
    )


def match_outage_levels(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each trainable entry matches a known LV, a known MV, both or neither."""
    trainable_entries = Run(spark, data, settings).matched.filter(labels.is_trainable())
    return trainable_entries.select(*_ENTRY, "on_lv", "on_mv", "status")


def dedupe_same_day_outages(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate to the first entry per outage day and flag conflicting targets."""
    return label_reports.first_entry_per_outage_day(
        Run(spark, data, settings).matched.filter(labels.is_usable())
    )


def prepare_labels(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the topology and one label per outage, excluding recurrences of an earlier outage.

    A label requires a trainable cause and a name that matches exactly one topology level.
    """
    return StoringRun(spark, data, settings, out_dir).rebuild_labels()


def labelled_devices(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """List labelled substations to show the class distribution across them."""
    return label_reports.labels_per_substation(Run(spark, data, settings).labels)


def refresh_labels(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the latest register into the stored labels and return the per-label diff.

    A late-arriving entry retracts a label that it precedes by a few days. An empty store is first
    backfilled from the older registers.
    """
    run = Run(spark, data, settings, out_dir)
    store = LabelStore(spark, run.workspace.path("label_store"), settings.labels)
    is_latest_register = col("src_index") == len(run.inputs.registers)
    if store.labels.version == 0:
        store.merge(run.matched.filter(~is_latest_register))
    previous_labels = store.read()
    store.merge(run.matched.filter(is_latest_register))
    return diff_labels(previous_labels, store.read())


def outage_cause_profile(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count predictable, random and unexplained outages in the label period."""
    return label_reports.cause_profile(Run(spark, data, settings).classified)


def label_funnel(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the register entries remaining after each labelling step."""
    run = Run(spark, data, settings)
    return label_reports.funnel(run.outages, run.matched, settings.labels)


def repeat_outage_substations(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find substations with outages on multiple days, and the minimum gap between those outages."""
    entries = Run(spark, data, settings).matched.filter(labels.is_usable())
    return label_reports.find_recurring_outage_substations(entries, settings.labels)


def outage_episodes(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group recurring outages into episodes, one per label."""
    entries = Run(spark, data, settings).matched.filter(labels.is_usable())
    return label_reports.build_outage_episodes(entries, settings.labels)


def unlisted_causes(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """List free-text causes missing from all cause lists; most default to real faults unreviewed."""
    run = Run(spark, data, settings)
    return label_reports.find_unlisted_causes(run.classified, run.cause_lists)


def suggest_substation_names(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a known substation for each unmatched name, since typos cause labels to be dropped."""
    run = Run(spark, data, settings)
    unmatched_entries = run.matched.filter(
        labels.is_trainable() & (col("status") == "none")
    )
    unmatched_counts = (
        unmatched_entries.dropna(subset="substation").groupBy("substation").count()
    )
    known_substations = run.substation_table.filter("on_lv OR on_mv")
    return label_reports.suggest_names(
        unmatched_counts.withColumnRenamed("count", "outages"), known_substations
    )
