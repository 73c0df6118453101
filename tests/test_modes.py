"""Tests that run modes avoid unnecessary work on a directory of CSV logs."""

from dataclasses import replace

from pyspark.sql import DataFrameWriter

from gridomen.plans import modes
from gridomen.settings import Inputs, LogSource
from gridomen.sources.logs import read_log
from gridomen.sources.tables import CSV_DIALECT, CONCURRENT_WRITER_CONF
from gridomen.sources.versioned import VersionedTable
from tests.grids import make_event, make_log_df
from tests.support import rows_of


def write_csv_log(spark, log_dir, events):
    make_log_df(spark, events).coalesce(1).write.csv(
        str(log_dir), compression="gzip", **CSV_DIALECT
    )


def test_staged_log_is_reaudited_only_when_changed(spark, tmp_path, empty_grid):
    inputs = replace(
        Inputs.in_folder(empty_grid),
        log=LogSource(str(tmp_path / "logs"), recursive=True),
    )

    def run_and_read_audit(mode):
        modes.run_mode(spark, mode, inputs, f"{tmp_path}/out")
        counts = rows_of(
            spark.read.parquet(f"{tmp_path}/out/checks/{mode}/counts"),
            "src_file",
            "expected",
            "actual",
        )
        return VersionedTable(spark, f"{tmp_path}/out/staged_counts/lv").version, counts

    write_csv_log(spark, tmp_path / "logs/first", [make_event(), make_event(code=None)])
    assert (
        run_and_read_audit("prepare")
        == run_and_read_audit("train")
        == (1, [("f1", 2, 1)])
    )
    write_csv_log(spark, tmp_path / "logs/second", [make_event(file="f2")])
    assert run_and_read_audit("train") == (2, [("f1", 2, 1), ("f2", 1, 1)])


def test_staging_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    (conf_key,), max_writers, original_partition_by = (
        CONCURRENT_WRITER_CONF,
        {},
        DataFrameWriter.partitionBy,
    )

    def partition_by_spy(writer, column):
        max_writers[column] = int(spark.conf.get(conf_key))
        return original_partition_by(writer, column)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    write_csv_log(spark, tmp_path / "logs", [make_event(), make_event(2)])
    assert read_log(spark, LogSource(str(tmp_path / "logs"))).count() == 2
    assert (
        max_writers["verdict"] > 1
        and max_writers["part"] > 1
        and spark.conf.get(conf_key) == "0"
    )
