"""Statistics for comparing rows within a batch, such as a log file or a week."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, percentile_approx

from gridomen.execution import fits_broadcast, with_join_hint, materialize

# Assumed upper bound on the size of a batch's summary, per input column.
_SUMMARY_BYTES_PER_COLUMN = 64

# The sketch's rank error is at most 1/10,000 of the rows; the bracket allows ten times that.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BRACKET = [0.499, 0.501]


@dataclass(frozen=True)
class Batches:
    """Materialized ``rows`` batched by ``key``; ``few`` is true if their summaries can be broadcast.

    One batch may hold much of the data, so a window partitioned by batch would create a skewed task.
    Statistics are instead aggregated to one row per batch and joined back.
    """

    rows: DataFrame
    key: str
    few: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Batches":
        """Checkpoint ``df`` and check once whether its batch summaries can be broadcast."""
        materialized = materialize(df)
        summary_bytes = _SUMMARY_BYTES_PER_COLUMN * len(df.columns)
        return cls(
            materialized,
            key,
            fits_broadcast(materialized.select(key).distinct(), summary_bytes),
        )

    def narrowed(self, df: DataFrame) -> "Batches":
        """Return a copy restricted to ``df``, which must be as cheap to rescan as the original rows."""
        return replace(self, rows=df)

    def with_summary(self, summary: DataFrame) -> DataFrame:
        """Join ``summary`` to the rows on the batch key."""
        lookup = summary if self.few else materialize(summary)
        return self.rows.join(with_join_hint(lookup, self.few), self.key)

    def centres(self, value: Column) -> DataFrame:
        """Compute the exact ``median`` and ``mean`` per batch. ``value`` must not be null.

        Spark's built-in median collects all of a group's values in one task. Instead, approximate
        percentiles bound the median first. Clamping every value to those bounds preserves the median
        and leaves few enough distinct values to rank directly.
        """
        bounds = percentile_approx(value, _MEDIAN_BRACKET, _SKETCH_ACCURACY).alias(
            "bracket"
        )
        clamped = least(greatest(value, expr("bracket[0]")), expr("bracket[1]"))
        value_counts = (
            self.with_summary(self.rows.groupBy(self.key).agg(bounds))
            .groupBy(self.key, clamped.alias("clamped"))
            .agg(count("*").alias("copies"), F.sum(value).alias("amount"))
        )
        batch_window = Window.partitionBy(self.key)
        ranked = value_counts.withColumns(
            {
                "up_to": F.sum("copies").over(batch_window.orderBy("clamped")),
                "size": F.sum("copies").over(batch_window),
            }
        )
        lower_median = "min(if(2 * up_to >= size, clamped, NULL))"
        upper_median = "min(if(2 * up_to > size, clamped, NULL))"
        return ranked.groupBy(self.key).agg(
            expr(f"({lower_median} + {upper_median}) / 2 AS median"),
            expr("sum(amount) / sum(copies) AS mean"),
        )
