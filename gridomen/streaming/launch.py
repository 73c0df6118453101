"""Launch a streaming job by name, reading from the run's input directories."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridomen.errors import SettingsError
from gridomen.operators.events import parse_log
from gridomen.plans import Run
from gridomen.settings import LogColumns
from gridomen.sources.tables import read_input
from gridomen.streaming.base import union_streams, read_log_stream, read_register_stream
from gridomen.streaming.closed_days import ClosedDayStream
from gridomen.streaming.features import (
    ActiveMeterStream,
    DailyFeatureStream,
    WeekFeatureStream,
)
from gridomen.streaming.scoring import RetrainingStream, WarningStream
from gridomen.streaming.staging import LogStaging
from gridomen.streaming.topology import TopologyStream
from gridomen.streaming.training import ExampleStream, LabelStream


def _open_log_stream(run: Run) -> DataFrame:
    source = run.inputs.log
    if source.format != "parquet" or source.columns != LogColumns():
        raise SettingsError(
            "a streamed log must be Parquet with the standard column names"
        )
    log = read_log_stream(run.spark, source.path, recursiveFileLookup=source.recursive)
    return (
        parse_log(log, source.time_formats).drop("ts") if source.time_formats else log
    )


def _open_register_stream(run: Run) -> DataFrame:
    """Open the outage registers as one stream, inferring each schema from the files present at startup."""
    schemas = [
        (source, read_input(run.spark, source.path, [], "an outage register").schema)
        for source in run.inputs.registers
    ]
    return read_register_stream(run.spark, schemas)


def _open_combined_stream(run: Run) -> DataFrame:
    return union_streams(_open_log_stream(run), _open_register_stream(run))


_SOURCE_BY_JOB = {
    LogStaging: _open_log_stream,
    TopologyStream: _open_log_stream,
    DailyFeatureStream: _open_log_stream,
    ActiveMeterStream: _open_log_stream,
    WeekFeatureStream: _open_log_stream,
    ClosedDayStream: _open_log_stream,
    WarningStream: _open_log_stream,
    LabelStream: _open_register_stream,
    ExampleStream: _open_combined_stream,
    RetrainingStream: _open_combined_stream,
}
STREAMS = {job.name: job for job in _SOURCE_BY_JOB}


def launch(run: Run, name: str, **trigger: Any) -> list[StreamingQuery]:
    """Start or resume the named job and return its streaming queries."""
    if name not in STREAMS:
        raise SettingsError(f"unknown stream {name!r}; choose from {tuple(STREAMS)}")
    job_class = STREAMS[name]
    return job_class(run).start(_SOURCE_BY_JOB[job_class](run), **trigger)
