"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gridomen import Settings, SettingsError
from gridomen.operators import daily
from gridomen.plans import Run, ingest
from gridomen.settings import Boosting, Cascade
from gridomen.sources.versioned import VersionedTable
from gridomen.streaming.base import (
    await_all,
    union_streams,
    read_log_stream,
    read_register_stream,
)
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
from tests import grids
from tests.grids import (
    make_event,
    make_log_df,
    march_date,
    make_outage,
    make_text_outage,
)
from tests.support import assert_same_rows, rows_of

SMALL_MODEL_SETTINGS = Settings(
    boosting=Boosting(trees=2, max_depth=2), cascade=Cascade(rounds=1, threshold=0.8)
)


@pytest.fixture
def run(spark, odd_grid, tmp_path):
    return Run(spark, odd_grid, SMALL_MODEL_SETTINGS, str(tmp_path))


@pytest.fixture
def feed(monkeypatch):
    """Return a micro-batch runner that interrupts and retries the last batch after its first write to each table."""
    original_replace = VersionedTable.replace
    write_counts = Counter()

    def replace_and_interrupt(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        write_counts[table.path] += 1
        if write_counts[table.path] == 1:
            raise InterruptedError

    def process_batches(job, *batches):
        for batch_id, batch_df in enumerate(batches[:-1]):
            job.process(batch_df, batch_id)
        monkeypatch.setattr(VersionedTable, "replace", replace_and_interrupt)
        while True:
            try:
                job.process(batches[-1], len(batches) - 1)
            except InterruptedError:
                continue
            return job.result()

    return process_batches


def split_into_two_batches(df):
    """Split rows by sequence number parity so that files, days and meters span both batches."""
    return [df.filter(col("src_seq") % 2 == parity) for parity in (0, 1)]


def write_input_batch(folder, table_name, rows, start):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        grids.table(table_name, grids.with_row_numbers(rows, start)),
        folder / f"{start}.parquet",
    )


def test_topology_updates_placements_for_out_of_order_rows(run, feed):
    assert_same_rows(
        feed(TopologyStream(run), *split_into_two_batches(run.log)), run.topology
    )


def test_daily_features_aggregate_across_batches(run, feed):
    matrix_df = run.daily_matrix.withColumnRenamed("dev_name", "lv")
    expected_df = daily.sum_activity(
        matrix_df, ["lv", "event_day"], SMALL_MODEL_SETTINGS.features
    )
    assert_same_rows(
        feed(
            DailyFeatureStream(run), run.log.limit(0), *split_into_two_batches(run.log)
        ),
        expected_df,
    )


def test_active_meters_are_deduplicated_across_batches(run, feed):
    expected_df = daily.average_per_active_meter(
        run.events.withColumn("src_file", lit("")), "lv"
    )
    assert_same_rows(
        feed(ActiveMeterStream(run), *split_into_two_batches(run.log)),
        expected_df.drop("src_file"),
    )


def test_week_features_track_latest_day_and_evict_expired_days(run, feed):
    job = WeekFeatureStream(run)
    early_df = run.log.filter("src_file != 'z'")
    late_df = run.log.filter("src_file = 'z'")
    assert_same_rows(
        feed(job, early_df.limit(0), early_df, *split_into_two_batches(late_df)),
        run.latest_history,
    )
    assert job.days.read().select("event_day").distinct().count() <= 8


def test_rejects_non_additive_averaging(spark, odd_grid):
    run = Run(spark, odd_grid, Settings(averaging="active_meters"))
    with pytest.raises(SettingsError, match="'none' or 'topology'"):
        DailyFeatureStream(run).process(run.log, 0)


@pytest.mark.parametrize("grouping", [["1234"], ["1", "2", "34"]])
def test_days_close_per_file_regardless_of_batch_boundaries(spark, run, feed, grouping):
    days_by_file = {"1": [3, 1], "2": [2], "3": [1, 3, 5], "4": [4, 5]}
    batches = [
        make_log_df(
            spark,
            [
                make_event(day, file=file)
                for file in group
                for day in days_by_file[file]
            ],
        )
        for group in grouping
    ]
    job = ClosedDayStream(run)
    assert rows_of(feed(job, *batches).drop("lv")) == [
        (march_date(1), 1, 1, True),
        (march_date(2), 0, 1, True),
        (march_date(3), 2, 0, True),
        (march_date(4), 0, 1, True),
        (march_date(5), 2, 0, False),
    ]
    assert rows_of(job.published.read(), "event_day", "on_time") == [
        (march_date(1), 1),
        (march_date(3), 2),
    ]
    assert rows_of(job.late_events.read(), "src_file") == [("2",), ("3",), ("4",)]


def test_examples_join_events_regardless_of_arrival_order(run, feed):
    (log_1, log_2), (outages_1, outages_2) = split_into_two_batches(
        run.log
    ), split_into_two_batches(run.outages)
    batches = [
        (log_1.limit(0), outages_1),
        (log_1, outages_1.limit(0)),
        (log_2, outages_2),
    ]
    result_df = feed(ExampleStream(run), *(union_streams(*batch) for batch in batches))
    assert_same_rows(result_df, run.examples.drop("cause", "cause_class"))


def test_replayed_batch_does_not_duplicate_warnings(run):
    job = WarningStream(run)
    early_df = run.log.filter("src_file < 'k'")
    late_df = run.log.filter("src_file >= 'k'")
    for batch_id, batch_df in [(0, late_df), (1, early_df), (1, early_df)]:
        job.process(batch_df, batch_id)
    expected_df = run.file_rescoring.survivors(SMALL_MODEL_SETTINGS.cascade.thresholds)
    assert_same_rows(
        job.result(), expected_df.drop(*SMALL_MODEL_SETTINGS.feature_columns)
    )
    assert not expected_df.isEmpty()


def test_scoring_waits_for_usable_model_and_uses_latest_version(run, feed):
    first_file_df = run.log.filter("src_file = ''")
    other_files_df = run.log.filter("src_file != ''")
    empty_log_df = run.log.limit(0)
    empty_outages_df = run.outages.limit(0)
    batches = [
        (first_file_df, empty_outages_df),
        (empty_log_df, run.outages),
        (other_files_df, empty_outages_df),
    ]
    scores_df = feed(
        RetrainingStream(run), *(union_streams(*batch) for batch in batches)
    )
    keys = ["src_file", "dev_name", "eval_date"]
    assert_same_rows(
        scores_df.select(*keys), run.scorable(run.history).rows.select(*keys)
    )
    expected_train_rows = run.over(first_file_df).examples.count()
    assert set(rows_of(scores_df, "model_version", "train_rows")) == {
        (1, expected_train_rows)
    }
    flagged_df = scores_df.filter("flagged").select(*keys, "p_outage")
    assert_same_rows(run.workspace.summary_reports("lv"), flagged_df)
    assert not flagged_df.isEmpty()


def test_staging_picks_up_files_that_arrived_while_stopped(spark, tmp_path):
    rows = [
        make_event(meter=" m 1"),
        make_event(ts="soon"),
        make_event(ts=None),
        make_event(),
        make_event(),
    ]
    run = Run(spark, grids.write_tables(tmp_path, rows))
    landing_dir = tmp_path / "landing"
    for positions in ([0, 1], [], [2, 3, 4]):
        for position in positions:
            write_input_batch(landing_dir, "meter_log", [rows[position]], position + 1)
        stream_df = read_log_stream(spark, str(landing_dir), maxFilesPerTrigger=2)
        await_all(LogStaging(run).start(stream_df))
    job = LogStaging(run)
    assert_same_rows(job.result(), ingest.stage_meter_log(spark, run.inputs))
    assert rows_of(job.unreadable()) == [(2, "f1", "soon")]


def test_labels_are_updated_and_retracted_after_restart(spark, tmp_path):
    run = Run(spark, grids.write_tables(tmp_path, [make_event()]))
    folders = [tmp_path / "older", tmp_path / "newer"]
    registers = [
        (replace(source, path=str(folder)), spark.read.parquet(source.path).schema)
        for source, folder in zip(run.inputs.registers, folders)
    ]

    def process_outages(outages_2018, outages_2019, start):
        write_input_batch(folders[0], "register_2018", outages_2018, start)
        write_input_batch(folders[1], "register_2019", outages_2019, start)
        await_all(LabelStream(run).start(read_register_stream(spark, registers)))
        return rows_of(LabelStream(run).result(), "outage_date", "cause")

    assert process_outages(
        [], [make_text_outage(10), make_text_outage(30)], start=1
    ) == [
        (march_date(10), "Wear"),
        (march_date(30), "Wear"),
    ]
    assert process_outages(
        [make_outage(10, cause="Theft")], [make_text_outage(23)], start=9
    ) == [
        (march_date(10), "Theft"),
        (march_date(23), "Wear"),
    ]


@pytest.mark.parametrize(
    "kind", [DailyFeatureStream, ActiveMeterStream, TopologyStream, ExampleStream]
)
def test_single_event_rewrites_only_affected_partitions(spark, run, tmp_path, kind):
    def process_and_list_files(log_df, batch_id):
        job.process(
            (
                union_streams(log_df, run.outages.limit(0))
                if kind is ExampleStream
                else log_df
            ),
            batch_id,
        )
        return set((tmp_path / "streams").rglob("*.parquet"))

    job = kind(run)
    existing_files = process_and_list_files(run.log, 0)
    new_files = (
        process_and_list_files(make_log_df(spark, [make_event(20)]), 1) - existing_files
    )
    partitions = {
        partition
        for path in new_files
        for partition in pq.read_table(path)["part"].to_pylist()
    }
    assert partitions and max(partitions) - min(partitions) <= (
        SMALL_MODEL_SETTINGS.lookback.period if kind is ExampleStream else 0
    )
