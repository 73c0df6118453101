"""The output directory where jobs store results for users and downstream jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridomen.errors import require_columns
from gridomen.execution import run_concurrently, new_temp_path
from gridomen.operators.labels import LABEL_SCHEMA
from gridomen.sources import tables
from gridomen.sources.files import FileSystem
from gridomen.sources.versioned import VersionedFolder

SUMMARY_COLUMNS = ["dev_name", "eval_date", "p_outage"]


class Workspace:
    """Named job outputs under ``root``, which defaults to a new path in the shared temp directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "workspace")
        self.files = FileSystem(spark)

    def path(self, *segments: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root, *segments])

    def save_table(self, df: DataFrame, *segments: str) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return tables.save_parquet(df, self.path(*segments))

    def save_topology(
        self, topology_df: DataFrame, name: str = "topology"
    ) -> DataFrame:
        """Publish the topology as Parquet with a human-readable CSV copy; return the Parquet table."""
        with VersionedFolder(self.spark, self.path(name)).new_version() as folder:
            stored_df = tables.save_parquet(topology_df, f"{folder}/table")
            tables.save_csv(stored_df, f"{folder}/table.csv")
        return stored_df

    def has_topology(self) -> bool:
        """Return whether a topology is stored."""
        return VersionedFolder(self.spark, self.path("topology")).exists()

    def require_topology(self, name: str = "topology") -> str:
        """Return the stored topology's directory, or raise ``InputError`` if there is none."""
        return VersionedFolder(self.spark, self.path(name)).current(
            "the stored topology"
        )

    def topology(self, name: str = "topology") -> DataFrame:
        """Read the stored topology."""
        return tables.read_input(
            self.spark,
            f"{self.require_topology(name)}/table",
            [],
            "the stored topology",
        )

    def topology_copy(self, name: str = "topology") -> DataFrame:
        """Read the stored topology from its CSV copy."""
        return tables.read_csv(
            self.spark,
            f"{self.require_topology(name)}/table.csv",
            self.topology(name).schema,
        )

    def has_labels(self) -> bool:
        """Return whether the label table exists and was fully written."""
        return self.files.exists(self.path("labels.csv", "_SUCCESS"))

    def save_labels(self, labels_df: DataFrame) -> DataFrame:
        """Write the labels as CSV, globally sorted by date across part files, and read them back."""
        tables.save_csv(
            labels_df.orderBy("outage_date", "substation"), self.path("labels.csv")
        )
        return self.labels()

    def labels(self) -> DataFrame:
        """Read the stored labels."""
        self.files.require(self.path("labels.csv"), "the stored label table")
        return tables.read_csv(self.spark, self.path("labels.csv"), LABEL_SCHEMA)

    def save_daily_matrix(
        self, matrix_df: DataFrame, level: str, log_files: Sequence[str]
    ) -> DataFrame:
        """Overwrite the ``log_files`` partitions of a level's daily matrix and return the full matrix."""
        path = self.path("daily_features", level)
        return tables.save_partitions(matrix_df, path, "src_file", log_files)

    def daily_matrix(self, level: str, features: Sequence[str]) -> DataFrame:
        """Read a level's daily matrix and validate that it has the given feature columns."""
        path = self.path("daily_features", level)
        self.files.require(path, "the stored daily matrix")
        matrix_df = tables.read_merged_partitions(self.spark, path, "src_file")
        require_columns(matrix_df.columns, features, f"the daily matrix at {path}")
        return matrix_df

    def model_path(self, level: str) -> str:
        """Return the model path for a device level."""
        return self.path("models", level)

    def report_path(self, level: str, report_type: str) -> str:
        """Return the ``summary`` or ``detail`` report directory, which is partitioned by log file."""
        return self.path("reports", level, report_type)

    def save_reports(
        self, warnings_df: DataFrame, level: str, log_files: Sequence[str]
    ) -> None:
        """Overwrite the summary and detail CSV reports for each of ``log_files``.

        A log with no warnings gets header-only reports. The rebalance hint produces one file per
        report unless the report is too large for a single task.
        """

        def write_report(report_type: str, columns: Sequence[str]) -> None:
            path = self.report_path(level, report_type)
            report_df = warnings_df.select("src_file", *columns).hint(
                "rebalance", "src_file"
            )
            tables.replace_partitions(report_df, path, "src_file", log_files, "csv")
            expected_dirs = {
                tables.partition_folder("src_file", name) for name in log_files
            }
            for folder in expected_dirs.difference(self.files.children(path)):
                self.files.write_text(
                    f"{path}/{folder}/part-00000.csv", ",".join(columns) + "\n"
                )

        detail_columns = [name for name in warnings_df.columns if name != "src_file"]
        run_concurrently(
            self.spark,
            partial(write_report, "summary", SUMMARY_COLUMNS),
            partial(write_report, "detail", detail_columns),
        )

    def summary_reports(self, level: str) -> DataFrame:
        """Read the published warning summaries for all log files."""
        schema = "dev_name string, eval_date date, p_outage double, src_file string"
        summary_df = tables.read_csv(
            self.spark, self.report_path(level, "summary"), schema
        )
        return summary_df.fillna("", ["src_file"]).select("src_file", *SUMMARY_COLUMNS)
