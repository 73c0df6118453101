"""Tests that incrementally updated stores match a full batch run."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gridomen.incremental.days import expand_days
from gridomen.incremental.deliveries import DailyCountStore, TopologyStore
from gridomen.incremental.labels import LabelStore
from gridomen.plans import Run, labelling, upkeep
from gridomen.settings import LabelRules
from gridomen.sources.files import FileSystem
from tests.grids import (
    CLOCK_SET,
    make_event,
    make_log_df,
    march_date,
    make_outage,
    make_text_outage,
    write_tables,
)
from tests.support import assert_same_rows, snapshot_mtimes, rows_of


def test_expand_days_returns_sorted_distinct_days():
    assert expand_days([12, 10], 1, 2) == [9, 10, 11, 12, 13, 14]
    assert expand_days([], 7, 7) == []


def test_meter_with_null_mv_is_counted_across_merges(spark, tmp_path):
    store = TopologyStore(spark, str(tmp_path))
    store.merge(make_log_df(spark, [make_event(meter="m2", mv=None, file="f2")]))
    assert store.read().count() == 0
    store.merge(make_log_df(spark, [make_event(file="f3")]))
    store.merge(make_log_df(spark, [make_event(file="f1"), make_event(file="f3")]))
    assert rows_of(store.read()) == [("m1", "A", "P", 2, 1, 2, "f1", "f3")]
    mtimes_before = snapshot_mtimes(tmp_path)
    store.merge(make_log_df(spark, [make_event(file="f1")]))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_late_events_are_merged_exactly_once_after_failure(
    spark, empty_grid, tmp_path, monkeypatch
):
    def failing_publish(*args):
        raise OSError("stopped")

    def read_counts():
        return rows_of(store.read(), "event_day", "events", "files", "undervoltage")

    store = DailyCountStore(spark, str(tmp_path), Run(spark, empty_grid).event_codes)
    initial_events = [make_event(1), make_event(1), make_event(70)]
    update_df = make_log_df(
        spark,
        [
            *initial_events,
            make_event(1, CLOCK_SET, file="f2"),
            make_event(2, file="f2"),
        ],
    )
    store.merge(make_log_df(spark, initial_events))
    may_files = store.table.read(
        [(march_date(70) - date(1970, 1, 1)).days]
    ).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "publish", failing_publish)
        store.merge(update_df)
    assert read_counts() == [(march_date(1), 2, 1, 2), (march_date(70), 1, 1, 1)]
    for _ in range(2):
        store.merge(update_df)
        assert read_counts() == [
            (march_date(1), 3, 2, 2),
            (march_date(2), 1, 1, 1),
            (march_date(70), 1, 1, 1),
        ]
    assert (
        may_files
        and store.table.read([(march_date(70) - date(1970, 1, 1)).days]).inputFiles()
        == may_files
    )


def test_update_daily_counts_ingests_only_new_files(spark, tmp_path):
    for events in ([make_event()], [make_event(), make_event(), make_event(file="f2")]):
        counts_df = upkeep.update_daily_counts(
            spark, write_tables(tmp_path, events), f"{tmp_path}/out"
        )
    assert rows_of(counts_df, "events", "files") == [(2, 2)]


def test_recurrence_filter_stays_correct_beyond_merge_window(spark, tmp_path):
    days = [31, 33, 80, 27, 40]
    matched_df = Run(
        spark,
        write_tables(tmp_path, [make_event()], [make_outage(day) for day in days]),
    ).matched
    store = LabelStore(spark, f"{tmp_path}/store", LabelRules())
    expected = [[31], [31], [31, 80], [27, 80], [27, 80]]
    for src_seq, expected_days in enumerate(expected, start=1):
        store.merge(matched_df.filter(col("src_seq") == src_seq))
        assert rows_of(store.read(), "outage_date") == [
            (march_date(day),) for day in expected_days
        ]


def test_refresh_labels_reports_changes_once_and_matches_full_run(spark, tmp_path):
    older_register = [make_outage(10), make_outage(30, cause="Theft"), make_outage(35)]
    newer_register = [make_text_outage(5), make_text_outage(30), make_text_outage(41)]
    input_dir = write_tables(tmp_path, [make_event()], older_register, newer_register)
    output_dir = f"{tmp_path}/out"
    changes_df = labelling.refresh_labels(spark, input_dir, output_dir)
    assert rows_of(changes_df, "outage_date", "change", "cause") == [
        (march_date(5), "added", "Wear"),
        (march_date(10), "removed", "Wear"),
        (march_date(30), "kept", "Theft"),
    ]
    assert (
        rows_of(labelling.refresh_labels(spark, input_dir, output_dir), "change")
        == [("kept",)] * 2
    )
    stored_df = LabelStore(spark, f"{output_dir}/label_store", LabelRules()).read()
    assert_same_rows(stored_df, Run(spark, input_dir).labels)
