"""Incrementally update the grid topology from log rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from gridomen.execution import collect_distinct_values, materialize
from gridomen.operators import topology
from gridomen.operators.events import clean_names
from gridomen.plans import Run
from gridomen.sources.versioned import ClusteredTable
from gridomen.streaming.base import StreamJob, is_new_batch

METER_BUCKETS = 256


class TopologyStream(StreamJob):
    """Maintains the topology incrementally, with support for partially delivered files.

    Placements are reference-counted by source file and removed when the count reaches zero. The
    first LV and MV per file and meter are stored with their pre-batch values, so placements can be
    updated from the delta alone. Both tables are hash-bucketed by meter, so a micro-batch rewrites
    only the affected buckets. Meter counts are computed on read.
    """

    name = "topology"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        bucket = pmod(xxhash64("meter"), lit(METER_BUCKETS))
        self.firsts = ClusteredTable(self.spark, f"{self.folder}/firsts", bucket)
        self.placements = ClusteredTable(
            self.spark, f"{self.folder}/placements", bucket
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.firsts, batch_id):
            self._merge_firsts(batch_df, batch_id)
        if is_new_batch(self.placements, batch_id):
            self._apply_changes(self.firsts.note["buckets"], batch_id)

    def result(self) -> DataFrame:
        return topology.filter_complete_placements(
            topology.with_meter_counts(self.placements.read())
        ).select(*topology.TOPOLOGY_COLUMNS)

    def _merge_firsts(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_parents = materialize(
            topology.get_first_parents(
                topology.extract_meter_observations(clean_names(batch_df))
            )
        )
        buckets = collect_distinct_values(batch_parents, self.firsts.part_by)
        candidates = batch_parents.selectExpr(
            "*", "string(NULL) AS old_lv", "string(NULL) AS old_mv"
        )
        if self.firsts.version:
            stored_parents = self.firsts.read(buckets)
            candidates = candidates.unionByName(
                stored_parents.selectExpr(
                    *batch_parents.columns, "lv old_lv", "mv old_mv"
                )
            )
        old_parent_aggs = [F.max(name).alias(name) for name in ("old_lv", "old_mv")]
        merged_parents = topology.get_first_parents(candidates, *old_parent_aggs)
        self.firsts.replace(merged_parents, buckets, batch_id=batch_id, buckets=buckets)

    def _apply_changes(self, buckets: list[int], batch_id: int) -> None:
        count_deltas = (
            self.firsts.read(buckets)
            .filter("NOT (lv <=> old_lv AND mv <=> old_mv)")
            .selectExpr(
                "meter", "stack(2, lv, mv, 1L, old_lv, old_mv, -1L) AS (lv, mv, files)"
            )
            .filter("lv IS NOT NULL")
        )
        active_placements = (
            self.placements.union_with(count_deltas, buckets)
            .groupBy(*topology.PLACEMENT_COLUMNS)
            .agg(F.sum("files").alias("files"))
            .filter("files > 0")
        )
        self.placements.replace(active_placements, buckets, batch_id=batch_id)
