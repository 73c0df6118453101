"""Incremental label updates for late-arriving and out-of-order register entries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridomen.execution import run_concurrently, collect_distinct_values, materialize
from gridomen.incremental.days import daily_table, expand_days
from gridomen.operators import labels
from gridomen.settings import LabelRules


class LabelStore:
    """Stores labels and all outage days, since a recurring outage can still suppress the next label."""

    def __init__(self, spark: SparkSession, folder: str, rules: LabelRules) -> None:
        self.outage_days = daily_table(spark, f"{folder}/outage_days", "outage_date")
        self.labels = daily_table(spark, f"{folder}/labels", "outage_date")
        self.rules = rules

    def merge(self, entries_df: DataFrame) -> list[int]:
        """Upsert and delete labels for new matched entries, and return the recomputed days.

        Only days within the entries' recurrence window are read. The earliest may be flagged as
        recurring because of a day outside that window. Outage days are never deleted, so existing
        flags can safely be preserved. The merge is idempotent.
        """
        usable_df = entries_df.filter(labels.is_usable())
        new_days_df = materialize(
            labels.deduplicate_outage_days(usable_df, expr("false AS recurring"))
        )
        window_days = self.rules.min_gap_days - 1
        affected_days = expand_days(
            collect_distinct_values(new_days_df, self.labels.part_by),
            window_days,
            window_days,
        )
        merged_df = labels.deduplicate_outage_days(
            self.outage_days.union_with(new_days_df, affected_days),
            expr("bool_or(recurring) AS marked"),
        )
        outage_days_df = materialize(
            labels.with_recurrence_flags(merged_df, self.rules)
            .withColumn("recurring", expr("recurring OR marked"))
            .select(*new_days_df.columns)
        )
        run_concurrently(
            entries_df.sparkSession,
            partial(self.outage_days.replace, outage_days_df, affected_days),
            partial(
                self.labels.replace, labels.select_labels(outage_days_df), affected_days
            ),
        )
        return affected_days

    def read(self) -> DataFrame:
        """Return the current labels."""
        return self.labels.read()


def diff_labels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two label tables and mark each label as ``kept``, ``added`` or ``removed``."""
    combined_df = old_df.withColumn("change", lit("removed")).unionByName(
        new_df.withColumn("change", lit("added"))
    )
    return combined_df.groupBy(*labels.OUTAGE_DAY_KEYS).agg(
        expr("if(count(*) = 2, 'kept', min(change)) AS change"),
        expr("max_by(target, change = 'added') AS target"),
        expr("max_by(cause, change = 'added') AS cause"),
    )
