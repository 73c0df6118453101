"""Derive the grid topology from the logs: meters under LV substations, under MV substations.

A placement is a (meter, lv, mv) tuple observed in a log file. A switched meter has several
placements and is counted under each. A placement without an MV is excluded from the topology, but
still counts towards its LV.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from gridomen.execution import prepare_lookup_table, materialize

PLACEMENT_COLUMNS = ["meter", "lv", "mv"]
TOPOLOGY_COLUMNS = [*PLACEMENT_COLUMNS, "meters_on_lv", "meters_on_mv"]


def extract_meter_observations(named_log: DataFrame) -> DataFrame:
    """Return the rows that have a meter, with a source sequence number for each non-null LV and MV."""
    seq_exprs = [
        f"if({level} IS NULL, NULL, src_seq) AS {level}_seq" for level in ("lv", "mv")
    ]
    return named_log.filter("meter IS NOT NULL").selectExpr(
        "src_file", *PLACEMENT_COLUMNS, *seq_exprs
    )


def get_first_parents(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest LV and, independently, the earliest MV for each file and meter.

    Both the input and the result have the columns of ``extract_meter_observations``, so partial
    results for a file can be merged.
    """
    return observations.groupBy("meter", "src_file").agg(
        min_by("lv", "lv_seq").alias("lv"),
        min_by("mv", "mv_seq").alias("mv"),
        F.min("lv_seq").alias("lv_seq"),
        F.min("mv_seq").alias("mv_seq"),
        *extra_aggs,
    )


def placements(named_log: DataFrame) -> DataFrame:
    """Return the distinct placements with a non-null LV across all files."""
    return (
        get_first_parents(extract_meter_observations(named_log))
        .filter("lv IS NOT NULL")
        .select(*PLACEMENT_COLUMNS)
        .distinct()
    )


def filter_complete_placements(meter_placements: DataFrame) -> DataFrame:
    """Keep the placements that have both an LV and an MV, as the topology requires."""
    return meter_placements.filter("lv IS NOT NULL AND mv IS NOT NULL")


def substations_from_placements(meter_placements: DataFrame) -> DataFrame:
    """Build the lookup table used for averaging and labelling, with one row per substation name.

    ``meters_on_lv`` and ``meters_on_mv`` are null if the name is not in the topology on that level.
    ``on_lv`` and ``on_mv`` ignore placements whose LV and MV have the same name.
    """
    lv_count_expr = "if(bool_or(as_lv AND mv IS NOT NULL), count_if(as_lv), NULL)"
    mv_count_expr = "sum(if(as_lv, NULL, 1))"
    return _aggregate_per_substation(meter_placements, lv_count_expr, mv_count_expr)


def substations_from_topology(topology: DataFrame) -> DataFrame:
    """Build the same table as ``substations_from_placements`` from an existing topology."""
    lv_count_expr = "max(if(as_lv, meters_on_lv, NULL))"
    mv_count_expr = "max(if(as_lv, NULL, meters_on_mv))"
    return _aggregate_per_substation(topology, lv_count_expr, mv_count_expr)


def get_meter_counts(substations: DataFrame, level: str) -> DataFrame:
    """Return ``dev_name`` and ``meters`` for the topology's substations on a level."""
    counts = substations.selectExpr(
        "substation AS dev_name", f"meters_on_{level} AS meters"
    )
    return counts.filter("meters IS NOT NULL")


def with_meter_counts(meter_placements: DataFrame) -> DataFrame:
    """Add the LV and MV meter counts to each placement. ``meter_placements`` is read twice."""
    substations = prepare_lookup_table(substations_from_placements(meter_placements))
    enriched = meter_placements
    for level in ("lv", "mv"):
        counts = get_meter_counts(substations, level).toDF(level, f"meters_on_{level}")
        enriched = enriched.join(counts, level, "left")
    return enriched.select(
        *TOPOLOGY_COLUMNS,
        *(c for c in meter_placements.columns if c not in PLACEMENT_COLUMNS),
    )


def topology_from_placements(meter_placements: DataFrame) -> DataFrame:
    """Build the topology: the complete placements with their substations' meter counts."""
    return filter_complete_placements(with_meter_counts(materialize(meter_placements)))


def filter_by_substations(
    meter_placements: DataFrame, substations: DataFrame
) -> DataFrame:
    """Keep the placements whose LV or MV matches a ``substation`` value in ``substations``.

    Uses two equi-joins because a join on "LV or MV" would compare every pair of rows.
    """
    substation_lookup = prepare_lookup_table(
        substations.select("substation").distinct()
    )
    flagged = meter_placements.filter("lv != mv")
    for level in ("lv", "mv"):
        match_flags = substation_lookup.selectExpr(
            f"substation AS {level}", f"true AS {level}_named"
        )
        flagged = flagged.join(match_flags, level, "left")
    matched = flagged.filter("lv_named OR mv_named").fillna(False)
    return matched.select(*PLACEMENT_COLUMNS, "lv_named", "mv_named")


def find_switched_meters(named_log: DataFrame) -> DataFrame:
    """Return the meters with multiple placements, each with its latest placement in file order."""
    meter_placements = filter_complete_placements(
        get_first_parents(extract_meter_observations(named_log))
    )
    latest_expr = "max(struct(src_file, lv, mv))"
    # A meter has one row per log file here, which bounds the size of the collected sets.
    per_meter = meter_placements.groupBy("meter").agg(
        expr("bigint(size(collect_set(struct(lv, mv)))) AS placements"),
        expr("bigint(size(collect_set(lv))) AS lvs"),
        expr("bigint(size(collect_set(mv))) AS mvs"),
        expr(f"{latest_expr}.lv AS latest_lv"),
        expr(f"{latest_expr}.mv AS latest_mv"),
    )
    return per_meter.filter("placements > 1")


def _aggregate_per_substation(
    meter_placements: DataFrame, lv_count_expr: str, mv_count_expr: str
) -> DataFrame:
    """Aggregate each placement once under its LV and once under its MV."""
    unpivoted = meter_placements.selectExpr(
        "*", "stack(2, lv, true, mv, false) AS (substation, as_lv)"
    )
    return (
        unpivoted.filter("substation IS NOT NULL")
        .groupBy("substation")
        .agg(
            expr(f"{lv_count_expr} AS meters_on_lv"),
            expr(f"{mv_count_expr} AS meters_on_mv"),
            expr("count_if(as_lv AND lv != mv) > 0 AS on_lv"),
            expr("count_if(NOT as_lv AND lv != mv) > 0 AS on_mv"),
        )
    )
