"""Stream incoming log files into a typed staging table."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridomen.operators.events import (
    STAGED_COLUMNS,
    parse_log_dates,
    parse_log,
    find_unparseable_timestamps,
)
from gridomen.plans import Run
from gridomen.sources.files import escape_glob
from gridomen.sources.tables import MAX_ROWS_PER_FILE
from gridomen.streaming.base import start_writer


class LogStaging:
    """Appends log rows exactly once to a typed table and records unparseable timestamps separately.

    Both outputs are Spark file sinks, whose commit log hides files from uncommitted micro-batches.
    """

    name = "staging"

    def __init__(self, run: Run) -> None:
        self.spark = run.spark
        self.folder = run.workspace.path("streams", self.name)

    def start(self, log: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume both sinks."""
        outputs = {
            "log": parse_log(log).select(*STAGED_COLUMNS),
            "unreadable": find_unparseable_timestamps(parse_log_dates(log)),
        }
        return [
            start_writer(
                df.writeStream.format("parquet").options(
                    path=f"{self.folder}/{name}", maxRecordsPerFile=MAX_ROWS_PER_FILE
                ),
                f"{self.folder}/progress/{name}",
                **trigger,
            )
            for name, df in outputs.items()
        ]

    def result(self) -> DataFrame:
        """Return the staged rows."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/log"))

    def unreadable(self) -> DataFrame:
        """Return the rows with unparseable timestamps."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/unreadable"))
