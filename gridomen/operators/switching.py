"""Track when meters switch substations and group the substations that share meters."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from gridomen.execution import (
    prepare_lookup_table,
    materialize,
    scratch_table,
    aggregate_by_key,
)
from gridomen.operators.ordering import with_slices

_TIME_ORDER = ["event_ts", "src_seq"]
_RUN_COLUMNS = ["meter", "run_no", "lv", "mv", "valid_from", "valid_to", "log_rows"]


def build_placement_runs(
    parsed_log: DataFrame, hot_meters: Sequence[str] = ()
) -> DataFrame:
    """Group each meter's consecutive rows with the same (lv, mv) into runs numbered by event time.

    To handle data skew, the rows of ``hot_meters`` are split into slices processed in parallel.
    Only a slice's first and last runs can cross a boundary, so only those are merged in one task.
    """
    observations = parsed_log.select("meter", "lv", "mv", *_TIME_ORDER).dropna()
    runs = _build_runs_per_slice(
        with_slices(observations, "meter", _TIME_ORDER, hot_meters)
    )
    if not hot_meters:
        return runs.select(*_RUN_COLUMNS)
    runs = materialize(runs)
    is_hot_meter = col("meter").isin(*hot_meters)
    return (
        runs.filter(~is_hot_meter)
        .select(*_RUN_COLUMNS)
        .unionByName(_merge_runs_across_slices(runs.filter(is_hot_meter)))
    )


def _build_runs_per_slice(observations: DataFrame) -> DataFrame:
    """Build runs numbered within each slice. A slice's last run has a null ``valid_to``."""
    time_window = Window.partitionBy("meter", "slice_no").orderBy(*_TIME_ORDER)
    full_slice_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unchanged = (lag("lv").over(time_window) == col("lv")) & (
        lag("mv").over(time_window) == col("mv")
    )
    run_starts = observations.withColumns(
        {
            "position": row_number().over(time_window),
            "slice_rows": count("*").over(full_slice_window),
            "unmoved": is_unchanged,
        }
    ).filter("unmoved IS NOT TRUE")
    next_position = coalesce(lead("position").over(time_window), col("slice_rows") + 1)
    return run_starts.select(
        "meter",
        "slice_no",
        row_number().over(time_window).cast("bigint").alias("run_no"),
        "lv",
        "mv",
        col("event_ts").alias("valid_from"),
        lead("event_ts").over(time_window).alias("valid_to"),
        (next_position - col("position")).alias("log_rows"),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge runs split by a slice boundary and renumber all runs per meter."""
    is_boundary_run = expr("run_no = 1 OR valid_to IS NULL")
    meter_window = Window.partitionBy("meter").orderBy("slice_no", "run_no")
    placement = struct("lv", "mv")
    placement_changed = ~lag(placement).over(meter_window).eqNullSafe(placement)
    run_no_increment = when(
        col("run_no") == 1, placement_changed.cast("bigint")
    ).otherwise(col("run_no") - 1)
    boundary_runs = (
        runs.filter(is_boundary_run)
        .withColumns(
            {
                "step": run_no_increment,
                "valid_to": coalesce("valid_to", lead("valid_from").over(meter_window)),
            }
        )
        .withColumn("meter_run_no", F.sum("step").over(meter_window))
    )
    merged_runs = boundary_runs.groupBy("meter", "meter_run_no", "lv", "mv").agg(
        F.min("valid_from"), max_by("valid_to", "slice_no"), F.sum("log_rows")
    )
    offsets = boundary_runs.filter("run_no = 1").selectExpr(
        "meter", "slice_no", "meter_run_no - 1 AS shift"
    )
    interior_runs = runs.filter(~is_boundary_run).join(
        prepare_lookup_table(offsets), ["meter", "slice_no"]
    )
    renumbered = interior_runs.withColumn("run_no", expr("run_no + shift")).select(
        *_RUN_COLUMNS
    )
    return merged_runs.toDF(*_RUN_COLUMNS).unionByName(renumbered)


def average_per_current_meter(events: DataFrame, level: str) -> DataFrame:
    """Divide each substation's daily event count by the number of meters last seen on it that far.

    To avoid expanding to one row per meter and calendar day, a move is recorded as +1 for the new
    substation and -1 for the old, and a running sum gives each day's meter count. Both windows
    have at most one row per day in each partition.
    """
    latest_substation = max_by(level, struct(*_TIME_ORDER)).alias("home")
    daily_placements = events.groupBy("event_day", "meter").agg(latest_substation)
    previous_substation = lag("home").over(
        Window.partitionBy("meter").orderBy("event_day")
    )
    moves = daily_placements.withColumn("left_home", previous_substation).filter(
        "NOT home <=> left_home"
    )
    deltas = moves.selectExpr(
        "event_day",
        "0L AS events",
        f"stack(2, home, 1, left_home, -1) AS ({level}, change)",
    ).filter(f"{level} IS NOT NULL")
    daily_totals = (
        deltas.unionByName(
            events.selectExpr("event_day", "1L AS events", level, "0 AS change")
        )
        .groupBy(level, "event_day")
        .agg(F.sum("events").alias("events"), F.sum("change").alias("change"))
    )
    meter_count = F.sum("change").over(Window.partitionBy(level).orderBy("event_day"))
    return (
        daily_totals.select(level, "event_day", "events", meter_count.alias("meters"))
        .filter("events > 0")
        .withColumn("average", try_divide("events", "meters"))
    )


def switching_groups(topology: DataFrame) -> DataFrame:
    """Group LVs connected by shared meters and return each LV with its group's name and size."""
    meter_lvs = materialize(
        topology.groupBy("meter", "lv").agg(count("*").alias("placements"))
    )
    # Link each of a meter's LVs to the smallest one to connect them without enumerating all pairs.
    anchors = meter_lvs.groupBy("meter").agg(
        F.min("lv").alias("anchor"), count("*").alias("lvs")
    )
    shared_meters = prepare_lookup_table(anchors.filter("lvs > 1").drop("lvs"))
    with_anchors = meter_lvs.join(shared_meters, "meter", "left")
    roots = find_connected_components(
        with_anchors.selectExpr("lv AS node", "anchor AS peer")
    )
    lv_counts = with_anchors.groupBy("lv").agg(
        F.sum("placements").alias("placements"),
        expr("count_if(anchor IS NULL OR anchor = lv) AS meters"),
    )
    group_members = materialize(
        lv_counts.join(roots.toDF("lv", "root"), "lv", "left").withColumn(
            "group_name", coalesce("root", "lv")
        )
    )
    group_sizes = group_members.groupBy("group_name").agg(
        count("*").alias("group_lvs"),
        F.sum("placements").alias("group_placements"),
        F.sum("meters").alias("group_meters"),
    )
    return group_members.join(prepare_lookup_table(group_sizes), "group_name").select(
        "lv", *group_sizes.columns
    )


def find_connected_components(
    input_edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = scratch_table
) -> DataFrame:
    """Map each non-root node to its component's smallest node, given undirected (node, peer) edges.

    Uses the alternating star algorithm of Kiveris et al. (2014), "Connected Components in
    MapReduce and Beyond". Long paths halve with each iteration, and the neighbours of a
    high-degree node are only aggregated, never collected into a list.
    """
    canonical_edges = input_edges.filter("node != peer").selectExpr(
        "greatest(node, peer) AS high", "least(node, peer) AS low"
    )
    edges = checkpoint(canonical_edges.distinct())
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = aggregate_by_key(
            endpoints, "node", F.min("low").alias("lowest"), count("*").alias("degree")
        )
        if not nodes.filter("lowest < node AND degree > 1").count():
            return edges.toDF("node", "root")
        large_star_edges = edges.join(
            nodes.selectExpr("node AS low", "lowest"), "low"
        ).selectExpr("high", "lowest AS low")
        with_min_neighbour = large_star_edges.join(
            aggregate_by_key(large_star_edges, "high", F.min("low").alias("best")),
            "high",
        )
        edges = checkpoint(
            with_min_neighbour.selectExpr(
                "if(low = best, high, low) AS high", "best AS low"
            ).distinct()
        )
