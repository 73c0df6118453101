"""Incrementally update labels and training examples from the register and event streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add

from gridomen.execution import run_concurrently
from gridomen.incremental.days import merge_counts, daily_table, expand_days
from gridomen.incremental.labels import LabelStore
from gridomen.operators import daily, history, labels
from gridomen.plans import Run
from gridomen.streaming.base import StreamJob, is_new_batch, split_batch


class LabelStream(StreamJob):
    """Builds labels from the register streams. A late-arriving entry may update or retract a label."""

    name = "labels"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.store = LabelStore(self.spark, self.folder, self.settings.labels)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(self._matched(batch_df))

    def result(self) -> DataFrame:
        level_expr = "if(on_lv, 'lv', 'mv') AS dev_level"
        return self.store.read().selectExpr(
            *labels.OUTAGE_DAY_KEYS, level_expr, "cause", "target"
        )


class ExampleStream(StreamJob):
    """Builds training examples from the combined streams, whether events or labels arrive first.

    A stream-stream join could neither wait indefinitely nor retract a label. Instead, both sides
    are persisted, and examples are rebuilt for the days a micro-batch affects on either side.
    """

    name = "examples"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.days = daily_table(self.spark, f"{self.folder}/days", "event_day")
        self.store = LabelStore(self.spark, self.folder, self.settings.labels)
        outage_date = date_add("eval_date", 1)
        self.examples = daily_table(self.spark, f"{self.folder}/examples", outage_date)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge(*split_batch(batch_df), batch_id)

    def merge(self, log: DataFrame, outages: DataFrame, batch_id: int) -> bool:
        """Merge a micro-batch's events and outages, and return whether it had a usable register entry."""
        period = self.settings.lookback.period

        def merge_events() -> list[int]:
            if is_new_batch(self.days, batch_id):
                merge_counts(
                    self.days,
                    self._activity(log),
                    history.DEVICE_DAY_KEYS,
                    batch_id=batch_id,
                )
            return self.days.note["days"]

        event_days, label_days = run_concurrently(
            self.spark, merge_events, lambda: self.store.merge(self._matched(outages))
        )
        affected_days = {*label_days, *expand_days(event_days, 0, period)}
        pre_outage_days = labels.get_pre_outage_days(
            self.store.labels.read(affected_days), self.settings.level, "target"
        )
        daily_counts = self.days.read(expand_days(affected_days, period, 0))
        totals = history.lookback_sums_per_anchor(
            pre_outage_days, daily_counts, self.settings
        )
        columns = self.settings.feature_columns
        examples = daily.divide_by_meter_count(totals, self.run.meters, columns)
        self.examples.replace(
            examples.select("dev_name", "eval_date", *columns, "target"), affected_days
        )
        return bool(label_days)

    def result(self) -> DataFrame:
        return self.examples.read()
