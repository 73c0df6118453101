"""Immutable daily counts, published once when each day closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from gridomen.execution import (
    MAX_LISTED_VALUES,
    collect_bounded,
    run_concurrently,
    create_local_df,
    materialize,
    hint_join_by_size,
)
from gridomen.plans import Run
from gridomen.sources.versioned import VersionedTable
from gridomen.streaming.base import StreamJob, is_new_batch

_MIN_EPOCH_DAY = -(2**31)


class ClosedDayStream(StreamJob):
    """Count on-time and late events per day, from complete log files that arrive in filename order.

    After each file, all days before the latest one seen are closed, and subsequent events for them
    are late. Unlike a Spark watermark, which advances per micro-batch, this cutoff (``horizon``)
    advances per file, so the result does not depend on batch boundaries.
    """

    name = "closed_days"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.published = VersionedTable(
            self.spark, f"{self.folder}/published", col("batch_id")
        )
        self.late_events = VersionedTable(
            self.spark, f"{self.folder}/late", col("batch_id")
        )
        self.open_day = VersionedTable(self.spark, f"{self.folder}/open")
        self._keys = [self.settings.level, "event_day"]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch, committing the open day last so a retry rewrites identical partitions."""
        if not is_new_batch(self.open_day, batch_id):
            return
        events_df = self.run.over(batch_df).events.drop("unreadable_ts")
        counts_df = materialize(events_df.groupBy("src_file", *self._keys).count())
        cutoffs_df, cutoff = self._horizons(counts_df)
        is_late = unix_date("event_day") < col("horizon")
        is_closed = unix_date("event_day") < cutoff

        def write_batch_partition(table: VersionedTable, df: DataFrame) -> None:
            table.replace(df.withColumn("batch_id", lit(batch_id)), [batch_id])

        def publish_closed_days() -> DataFrame:
            on_time_df = counts_df.join(cutoffs_df, "src_file").filter(~is_late)
            combined_df = self.open_day.union_with(
                on_time_df.selectExpr(*self._keys, "count AS on_time")
            )
            daily_df = materialize(
                combined_df.groupBy(*self._keys).agg(F.sum("on_time").alias("on_time"))
            )
            write_batch_partition(self.published, daily_df.filter(is_closed))
            return daily_df.filter(~is_closed)

        def write_late_events() -> None:
            late_df = events_df.join(cutoffs_df, "src_file").filter(is_late)
            write_batch_partition(self.late_events, late_df.drop("horizon"))

        open_day_df, _ = run_concurrently(
            self.spark, publish_closed_days, write_late_events
        )
        self.open_day.replace(open_day_df, batch_id=batch_id, horizon=cutoff)

    def result(self) -> DataFrame:
        """Return ``on_time`` and ``late`` event counts and a ``closed`` flag per device and day."""
        on_time_df = (
            self.published.read().drop("batch_id").unionByName(self.open_day.read())
        )
        late_df = self.late_events.read().selectExpr(
            *self._keys, "0L AS on_time", "1L AS late"
        )
        return (
            late_df.unionByName(on_time_df.selectExpr("*", "0L AS late"))
            .groupBy(*self._keys)
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
            .withColumn(
                "closed", unix_date("event_day") < self.open_day.note["horizon"]
            )
        )

    def _horizons(self, counts_df: DataFrame) -> tuple[DataFrame, int]:
        """Return each file's cutoff (the latest day seen before it) and the cutoff after the batch."""
        max_day_df = counts_df.groupBy("src_file").agg(F.max(unix_date("event_day")))
        cutoff = self.open_day.note.get("horizon", _MIN_EPOCH_DAY)
        cutoffs = []
        for file, max_day in sorted(
            collect_bounded(max_day_df, MAX_LISTED_VALUES, "files in one batch")
        ):
            cutoffs.append((file, cutoff))
            cutoff = max(cutoff, max_day)
        cutoffs_df = create_local_df(
            self.spark, cutoffs, "src_file string, horizon int"
        )
        return hint_join_by_size(cutoffs_df), cutoff
