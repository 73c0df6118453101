"""Tables loaded from batches of complete log files. Each tracks its files to ingest them only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gridomen.execution import collect_distinct_values, materialize
from gridomen.functions.numeric import sum_columns
from gridomen.incremental.days import merge_counts, daily_table
from gridomen.operators import daily, topology
from gridomen.operators.events import clean_names, parse_log_dates, events
from gridomen.settings import DEFAULTS, Settings
from gridomen.sources.versioned import VersionedTable


class TopologyStore:
    """Incremental topology table with source file statistics for each placement."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge raw log rows. Placements without an MV are kept because they contribute to LV counts."""
        new_df, files = _filter_new_files(self.table, batch_df)
        if new_df is None:
            return
        first_parents_df = topology.get_first_parents(
            topology.extract_meter_observations(clean_names(new_df))
        )
        placements_df = first_parents_df.filter("lv IS NOT NULL").selectExpr(
            *topology.PLACEMENT_COLUMNS,
            "1L files_seen",
            "src_file first_file",
            "src_file last_file"
        )
        merged_df = (
            self.table.union_with(placements_df)
            .groupBy(*topology.PLACEMENT_COLUMNS)
            .agg(
                F.sum("files_seen").alias("files_seen"),
                F.min("first_file").alias("first_file"),
                F.max("last_file").alias("last_file"),
            )
        )
        self.table.replace(
            topology.with_meter_counts(materialize(merged_df)), files=files
        )

    def read(self) -> DataFrame:
        """Return the topology from all files merged so far."""
        return topology.filter_complete_placements(self.table.read())


class DailyCountStore:
    """Total and per-feature event counts by device and day, across all ingested files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_codes: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.table = daily_table(spark, path, "event_day")
        self.event_codes = event_codes
        self.settings = settings

    def merge(self, batch_df: DataFrame) -> None:
        """Merge raw log rows. Late-arriving events are added to the counts for their event date."""
        new_df, files = _filter_new_files(self.table, batch_df)
        if new_df is None:
            return
        level = self.settings.level
        features = self.settings.features
        events_df = events(parse_log_dates(new_df), level)
        file_counts_df = (
            daily.feature_activity(events_df, level, self.event_codes, features)
            .groupBy("src_file", col("dev_name").alias(level), "event_day")
            .agg(
                expr("count(*) AS events"), expr("1L AS files"), *sum_columns(features)
            )
        )
        merge_counts(
            self.table,
            file_counts_df.drop("src_file"),
            [level, "event_day"],
            files=files,
        )

    def read(self) -> DataFrame:
        """Return the counts from all files merged so far."""
        return self.table.read()


def _filter_new_files(
    table: VersionedTable, batch_df: DataFrame
) -> tuple[DataFrame | None, Sequence[str]]:
    """Return the rows from new files (``None`` if the table is up to date) and the updated file list."""
    ingested_files = table.note.get("files", [])
    new_files = sorted(
        set(collect_distinct_values(batch_df, "src_file")).difference(ingested_files)
    )
    if not new_files and table.version:
        return None, ingested_files
    return batch_df.filter(col("src_file").isin(new_files)), ingested_files + new_files
