"""Reports that profile the outage registers and the rows dropped while building labels."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    translate,
    when,
)

from gridomen.execution import prepare_lookup_table, materialize
from gridomen.functions.edits import MAX_EDITS, name_index_keys, name_lookup_keys
from gridomen.functions.text import remove_spaces
from gridomen.operators import labels
from gridomen.settings import LabelRules


def cause_profile(classified: DataFrame) -> DataFrame:
    """Count the entries on the predictable, random and unknown cause lists, each independently."""
    list_names = ("predictable", "random", "unknown")
    counts = classified.agg(
        count("*").alias("in_period"),
        *(count_if(f"in_{name}").alias(name) for name in list_names),
    )
    return counts.unpivot("in_period", list_names, "list_name", "outages").select(
        "list_name", "outages", "in_period"
    )


def funnel(outages: DataFrame, matched: DataFrame, rules: LabelRules) -> DataFrame:
    """Count the rows remaining after each of the five stages from outage entries to labels."""
    stages = ("read", "in_period", "trainable", "one_level", "not_recurring")
    entry_flags = matched.select(
        lit(True).alias("in_period"),
        labels.is_trainable().alias("trainable"),
        labels.is_usable().alias("one_level"),
    )
    label_flags = labels.build_labels(matched, rules).selectExpr(
        "true AS not_recurring"
    )
    stage_flags = (
        outages.selectExpr("true AS read")
        .unionByName(entry_flags, allowMissingColumns=True)
        .unionByName(label_flags, allowMissingColumns=True)
    )
    counts = stage_flags.agg(*(count_if(stage).alias(stage) for stage in stages))
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', {stage}" for stage_no, stage in enumerate(stages, 1)
    )
    return counts.selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage_no, stage, rows_left)"
    )


def first_entry_per_outage_day(entries: DataFrame) -> DataFrame:
    """Return the first entry per outage day, with an entry count and a target conflict flag."""
    aggregations = expr("count(*) AS entries"), expr(
        "min(target) != max(target) AS conflicting"
    )
    return labels.deduplicate_outage_days(entries, *aggregations).drop(
        "cause_class", "on_mv", "on_lv"
    )


def labels_per_substation(labelled: DataFrame) -> DataFrame:
    """Count the positive and negative labels per substation and level."""
    return labelled.groupBy(
        "substation", expr("if(on_lv, 'lv', 'mv') AS dev_level")
    ).agg(
        count_if(labels.is_positive()).alias("positives"),
        count_if(~labels.is_positive()).alias("negatives"),
    )


def find_recurring_outage_substations(
    entries: DataFrame, rules: LabelRules
) -> DataFrame:
    """Return the substations with multiple outage days and the shortest gap between those days."""
    outage_days = entries.selectExpr(
        *labels.OUTAGE_DAY_KEYS, "status AS dev_level"
    ).distinct()
    return (
        labels.with_recurrence_flags(outage_days, rules)
        .groupBy("substation", "dev_level")
        .agg(
            count("*").alias("outage_days"),
            F.min("outage_date").alias("first_date"),
            F.max("outage_date").alias("last_date"),
            F.min("gap").alias("shortest_gap"),
        )
        .filter("outage_days > 1")
    )


def build_outage_episodes(entries: DataFrame, rules: LabelRules) -> DataFrame:
    """Sessionise outage days into episodes: a labelled outage and its subsequent recurrences."""
    outage_days = entries.groupBy(*labels.OUTAGE_DAY_KEYS).agg(
        count("*").alias("entries"), F.max("affected_customers").alias("customers")
    )
    running_window = Window.partitionBy("substation").orderBy("outage_date")
    episode_start = F.max(when(~col("recurring"), col("outage_date"))).over(
        running_window
    )
    return (
        labels.with_recurrence_flags(outage_days, rules)
        .withColumn("first_date", episode_start)
        .groupBy("substation", "first_date")
        .agg(
            F.max("outage_date").alias("last_date"),
            count("*").alias("outage_days"),
            F.sum("entries").alias("entries"),
            F.max("customers").alias("max_customers"),
        )
    )


def find_unlisted_causes(classified: DataFrame, cause_lists: DataFrame) -> DataFrame:
    """Return the unlisted causes, each with any listed cause differing only in spaces and case."""

    def normalise_cause(column: str) -> Column:
        return translate(
            remove_spaces(column), string.ascii_uppercase, string.ascii_lowercase
        )

    cause_lookup = (
        labels.build_cause_flags(cause_lists)
        .groupBy(normalise_cause("cause").alias("folded"))
        .agg(F.min("cause").alias("lookalike"))
    )
    return (
        classified.filter("cause IS NOT NULL AND in_predictable IS NULL")
        .groupBy("cause", "target")
        .agg(
            count("*").alias("outages"),
            count_distinct("substation").alias("substations"),
        )
        .withColumn("folded", normalise_cause("cause"))
        .join(cause_lookup, "folded", "left")
        .select("cause", "outages", "substations", "target", "lookalike")
    )


def suggest_names(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """Fuzzy-match distinct ``unmatched`` substations to the nearest ``known`` one within two edits.

    Candidates are joined on blocking keys from ``functions.edits``; every pair within that distance
    shares a key. Matching is case-insensitive. Ties go to the lexicographically smallest name.
    """
    normalised_unmatched = materialize(
        unmatched.withColumn("typed", _unicode_lower("substation"))
    )
    lookup_keys = prepare_lookup_table(
        _repartition_for_explode(
            normalised_unmatched.select("typed").distinct()
        ).withColumn("key", explode(name_lookup_keys(col("typed"))))
    )
    normalised_known = known.groupBy(_unicode_lower("substation").alias("spelt")).agg(
        F.min("substation").alias("suggestion")
    )
    index = _repartition_for_explode(normalised_known).withColumn(
        "key", explode(name_index_keys(col("spelt")))
    )
    best_matches = (
        index.join(lookup_keys, "key")
        .withColumn("distance", levenshtein("typed", "spelt", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("typed")
        .agg(expr("min(struct(distance, suggestion)) AS best"))
    )
    suggestions = normalised_unmatched.join(best_matches, "typed", "left")
    return suggestions.select(*unmatched.columns, "best.suggestion", "best.distance")


def _unicode_lower(column: str) -> Column:
    """Lowercase a column using Unicode rules, regardless of the JVM locale."""
    return lower(collate(column, "UNICODE")).cast("binary").cast("string")


def _repartition_for_explode(names: DataFrame) -> DataFrame:
    """Repartition even a small table for parallelism, as each name explodes to about 100 rows."""
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism)
