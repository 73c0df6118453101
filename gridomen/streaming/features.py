"""Incrementally update daily and weekly features from the event stream, including late events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit

from gridomen.incremental.days import merge_counts, daily_table
from gridomen.operators import daily, history
from gridomen.operators.events import prefilter_since
from gridomen.plans import Run
from gridomen.sources.versioned import VersionedTable
from gridomen.streaming.base import StreamJob, is_new_batch


class DailyFeatureStream(StreamJob):
    """Maintain features per device and day, storing raw counts alongside for incremental updates."""

    name = "daily_features"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.days = daily_table(self.spark, f"{self.folder}/days", "event_day")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.days, batch_id):
            return
        features = self.settings.features
        count_columns = {name: f"{name}__events" for name in features}

        def with_features(totals_df: DataFrame) -> DataFrame:
            features_df = totals_df.withColumns(
                {name: col(count_col) for name, count_col in count_columns.items()}
            )
            return daily.divide_by_meter_count(features_df, self.run.meters, features)

        counts_df = self._activity(batch_df).withColumnsRenamed(count_columns)
        merge_counts(
            self.days,
            counts_df,
            history.DEVICE_DAY_KEYS,
            with_features,
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        device = col("dev_name").alias(self.settings.level)
        return self.days.read().select(device, "event_day", *self.settings.features)


class ActiveMeterStream(StreamJob):
    """Maintain each code's daily event count, averaged over the meters that reported that code.

    Distinct counts are not additive across batches, so each group's meters are stored as rows.
    This keeps the count exact without collecting a group's meters into a single value.
    """

    name = "active_meters"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.senders = daily_table(self.spark, f"{self.folder}/senders", "event_day")
        self.averages = daily_table(self.spark, f"{self.folder}/averages", "event_day")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = [self.run.substation_level, "event_day", "code"]
        if is_new_batch(self.senders, batch_id):
            events_df = self.run.over(batch_df).events.selectExpr(
                *group_keys, "meter", "1L AS events"
            )
            merge_counts(
                self.senders, events_df, [*group_keys, "meter"], batch_id=batch_id
            )
        affected_days = self.senders.note["days"]
        grouped = self.senders.read(affected_days).groupBy(*group_keys)
        counts_df = grouped.agg(
            F.sum("events").alias("events"), count("*").alias("meters")
        )
        self.averages.replace(daily.with_average(counts_df), affected_days)

    def result(self) -> DataFrame:
        return self.averages.read()


class WeekFeatureStream(StreamJob):
    """Maintain each device's features for the latest complete lookback window, ready for scoring.

    The evaluation date never decreases, so days before the window are permanently evicted and the
    state stays bounded to one lookback period.
    """

    name = "week_features"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.days = VersionedTable(self.spark, f"{self.folder}/days")
        self.features = VersionedTable(self.spark, f"{self.folder}/features")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.days, batch_id):
            self._merge_days(batch_df, batch_id)
        totals_df = history.lookback_sums_as_of(
            self.days.read(), self._eval_date(), self.settings
        )
        self.features.replace(self.run.active_features(lambda: totals_df))

    def result(self) -> DataFrame:
        return self.features.read()

    def _eval_date(self) -> date | None:
        iso_date = self.days.note.get("eval_date")
        return iso_date and date.fromisoformat(iso_date)

    def _merge_days(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_dates = self._eval_date(), history.last_complete_day(
            self.run.over(batch_df).events
        )
        eval_date = max(filter(None, candidate_dates), default=None)
        lookback_start = date_sub(lit(eval_date), self.settings.lookback.period - 1)
        combined_df = self.days.union_with(
            self._activity(prefilter_since(batch_df, lookback_start))
        )
        lookback_df = combined_df.filter(col("event_day") >= lookback_start)
        daily_df = daily.sum_activity(
            lookback_df, history.DEVICE_DAY_KEYS, self.settings.features
        )
        self.days.replace(
            daily_df, batch_id=batch_id, eval_date=eval_date and eval_date.isoformat()
        )
