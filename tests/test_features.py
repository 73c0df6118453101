"""Tests for daily averages, lookback sums and training examples."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from gridomen import Inputs, Settings, SettingsError
from gridomen.operators import daily, history
from gridomen.plans import Run, features, ingest
from gridomen.settings import AVERAGING_METHODS, LogSource, Lookback
from tests.grids import (
    CLOCK_SET,
    SAG_B,
    SUPPLY_LOST,
    make_event,
    march_date,
    make_outage,
    write_tables,
)
from tests.support import assert_same_rows, snapshot_mtimes, rows_of

SAG_SETTINGS = Settings(features=("undervoltage",))

# N voltage sag events on March N, for March 1 through 15.
RISING_EVENTS = [make_event(day) for day in range(1, 16) for _ in range(day)]


@pytest.mark.parametrize(
    ("averaging", "expected"),
    [
        ("none", (4, 1)),
        ("active_meters", (2.0, 1.0)),
        ("period_meters", (4 / 3, 1 / 3)),
        ("topology", (1.0, 0.25)),
    ],
)
def test_averaging_method_determines_denominator(spark, tmp_path, averaging, expected):
    events = [make_event()] * 3 + [
        make_event(meter="m2"),
        make_event(1, SUPPLY_LOST, "m2"),
    ]
    events += [make_event(2, SUPPLY_LOST, "m3"), make_event(2, meter="m4", file="f2")]
    run = Run(spark, write_tables(tmp_path, events), Settings(averaging=averaging))
    first_day_df = run.daily_matrix.filter(col("event_day") == march_date(1))
    assert rows_of(first_day_df, "undervoltage", "power_cycle") == [expected]


def test_daily_matrix_sums_phases_and_keeps_days_with_other_codes_or_unknown_devices(
    spark, tmp_path
):
    events = (
        [make_event()] * 2
        + [make_event(1, SAG_B)] * 3
        + [make_event(2, CLOCK_SET), make_event(3, meter=None)]
    )
    events += [make_event(1, lv="B")]
    assert rows_of(
        Run(spark, write_tables(tmp_path, events), SAG_SETTINGS).daily_matrix
    ) == [
        ("f1", "A", march_date(1), 5.0),
        ("f1", "A", march_date(2), 0.0),
        ("f1", "B", march_date(1), None),
    ]


def test_buckets_end_before_last_log_day_even_without_feature_events(spark, tmp_path):
    events = [
        *RISING_EVENTS,
        make_event(16, CLOCK_SET),
        make_event(15, CLOCK_SET, "m2", "Silent"),
    ]
    run = Run(
        spark,
        write_tables(tmp_path, events),
        replace(SAG_SETTINGS, lookback=Lookback(14, 7)),
    )
    assert rows_of(run.history) == [("f1", "A", march_date(15), 84.0, 35.0)]


def test_lookback_window_uses_utc_dates(spark, tmp_path):
    in_window = ["2018-03-08 20:00:00-05:00", "2018-03-16 02:58:00+03:00"]
    out_of_window = [
        "2018-03-09 02:58:00+03:00",
        "2018-03-08 23:59:59",
        "2018-03-15 20:00:00-05:00",
    ]
    run = Run(
        spark,
        write_tables(tmp_path, [make_event(ts=ts) for ts in in_window + out_of_window]),
        SAG_SETTINGS,
    )
    assert rows_of(run.history) == [("f1", "A", march_date(15), 2.0)]
    assert rows_of(run.latest_history) == [("A", march_date(15), 2.0)]


@pytest.mark.parametrize("averaging", AVERAGING_METHODS)
def test_history_matches_daily_matrix_sums(spark, odd_grid, averaging):
    settings = Settings(level="mv", averaging=averaging, lookback=Lookback(9, 3))
    run = Run(spark, odd_grid, settings)
    eval_dates_df = history.evaluation_dates(run.daily_matrix, "src_file")
    sums_df = history.lookback_sums_per_file(run.daily_matrix, eval_dates_df, settings)
    assert_same_rows(
        run.history, history.drop_inactive_rows(sums_df, settings.feature_columns)
    )


@pytest.mark.parametrize("lookback", [Lookback(2, 1), Lookback(10, 5)])
def test_weekly_sums_match_daily_sums_on_sundays(spark, odd_grid, lookback):
    settings = replace(SAG_SETTINGS, averaging="none", lookback=lookback)
    activity_df = Run(spark, odd_grid, settings).activity
    weekly_df = history.weekly_lookback_sums(activity_df, settings)
    assert_same_rows(
        history.drop_inactive_rows(weekly_df, settings.feature_columns),
        history.daily_lookback_sums(activity_df, settings).filter(
            "weekday(eval_date) = 6"
        ),
    )


def test_examples_exclude_outage_day_and_require_log_coverage(spark, tmp_path):
    events = [*RISING_EVENTS, make_event(30, CLOCK_SET)]
    outages = [
        make_outage(10),
        make_outage(31, cause="Theft"),
        make_outage(60),
        make_outage(12, "P"),
    ]
    run = Run(spark, write_tables(tmp_path, events, outages), SAG_SETTINGS)
    assert rows_of(run.examples.drop("cause", "cause_class")) == [
        ("A", march_date(9), 42.0, "Outage Expected"),
        ("A", march_date(30), 0.0, "Outage Not Expected"),
    ]


def test_meter_level_skips_averaging_and_rejects_labels(spark, tmp_path):
    events = [make_event(1, lv=None), make_event(1), make_event(2)]
    run = Run(
        spark, write_tables(tmp_path, events), replace(SAG_SETTINGS, level="meter")
    )
    assert rows_of(run.history) == [("f1", "m1", march_date(1), 2)]
    with pytest.raises(SettingsError, match="'lv' or 'mv'"):
        run.features_before(run.labels)


def test_lookback_sums_are_independent_of_input_grain_and_partitioning(spark, odd_grid):
    settings = Settings(averaging="none")
    activity_df = Run(spark, odd_grid, settings).activity
    daily_df = daily.sum_activity(
        activity_df, history.DEVICE_DAY_KEYS, settings.features
    ).repartition(5)
    assert_same_rows(
        *(
            history.lookback_sums_as_of(df, march_date(90), settings)
            for df in (activity_df, daily_df)
        )
    )


def test_jobs_accept_staged_log_as_input(spark, odd_grid, tmp_path):
    ingest.stage_meter_log(spark, odd_grid, str(tmp_path))
    staged_source = LogSource(f"{tmp_path}/staged_log", format="staged")
    inputs = replace(Inputs.in_folder(odd_grid), log=staged_source)
    assert_same_rows(Run(spark, inputs).history, Run(spark, odd_grid).history)


def test_reprocessing_files_overwrites_only_their_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    original_dir = write_tables(
        tmp_path / "before", [make_event(file=name) for name in ("f1", "f2", "f3")]
    )
    features.prepare_daily_features(spark, original_dir, output_dir, SAG_SETTINGS)
    mtimes_before = snapshot_mtimes(f"{output_dir}/daily_features/lv/src_file=f1")
    corrected_events = [
        make_event(9),
        make_event(2, file="f2"),
        make_event(file="f3", ts=None),
    ]
    corrected_dir = write_tables(tmp_path / "after", corrected_events)
    stored_df = features.prepare_daily_features(
        spark, corrected_dir, output_dir, SAG_SETTINGS, files=["f2", "f3"]
    )
    assert rows_of(stored_df) == [
        ("f1", "A", march_date(1), 1.0),
        ("f2", "A", march_date(2), 1.0),
    ]
    assert (
        mtimes_before
        and snapshot_mtimes(f"{output_dir}/daily_features/lv/src_file=f1")
        == mtimes_before
    )
