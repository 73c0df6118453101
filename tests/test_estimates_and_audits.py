"""Test that approximate aggregates are within tolerance of exact results and that audits detect missing events."""

from collections import defaultdict
from statistics import fmean

import pytest

from gridomen import Settings
from gridomen.operators import audits, daily, sketches
from gridomen.operators.events import parse_log_dates
from gridomen.plans import Run, features, grid, sql
from tests.grids import make_event, write_tables
from tests.support import connect_duckdb, rows_of, sample_folder


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_grid):
    return odd_grid if request.param == "odd" else sample_folder("sf0.01")


def query_exact_rows(folder, query_name):
    return rows_of(
        connect_duckdb(folder).sql(sql.load_statement(query_name)).to_arrow_table()
    )


def assert_meters_are_close(estimated, exact):
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3] >= 1 and abs(estimated_row[3] - exact_row[3]) <= max(
            2, 0.05 * exact_row[3]
        )


def test_approx_meters_per_substation_is_within_tolerance(spark, folder):
    estimated = rows_of(grid.approx_meters_per_substation(spark, folder))
    assert_meters_are_close(estimated, query_exact_rows(folder, "meters_ever_seen"))


def test_approx_weekly_active_meters_is_within_tolerance(spark, folder):
    estimated = rows_of(features.approx_week_active_meters(spark, folder))
    assert_meters_are_close(estimated, query_exact_rows(folder, "week_active_meters"))
    assert all(average == events / meters for *_, events, meters, average in estimated)


def test_estimates_are_within_tolerance_when_cardinality_far_exceeds_sketch_size(spark):
    log_df = spark.range(600_000).selectExpr(
        "string(id) AS meter", "string(id % 20) lv", "'P' mv"
    )
    for *_, log_rows, meters in rows_of(sketches.meters_ever_seen(log_df)):
        assert meters == pytest.approx(log_rows, rel=0.05)


def test_approx_activity_bounds_are_exact_except_for_the_median(spark, folder):
    totals = defaultdict(list)
    for file, _, _, *counts in query_exact_rows(folder, "meter_week_features"):
        totals[file].append(sum(counts))
    bounds = features.approx_activity_bounds(spark, folder).collect()
    assert sorted(row.src_file for row in bounds) == sorted(totals)
    for row in bounds:
        values = totals[row.src_file]
        assert (row.devices, row.mean_total) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        assert (row.lower_bound, row.upper_bound) == (
            row.median_total / 3,
            row.mean_total * 3,
        )
        assert fmean(value <= row.median_total for value in values) >= 0.49
        assert fmean(value >= row.median_total for value in values) >= 0.49
        assert row.kept == sum(
            row.lower_bound <= value <= row.upper_bound for value in values
        )


def test_audits_pass_on_complete_tables_and_fail_on_missing_rows(spark, tmp_path):
    settings = Settings(averaging="none")
    log = [make_event(day, lv=lv) for day in (1, 2, 3) for lv in "AB"]
    run = Run(spark, write_tables(tmp_path, log), settings)
    for substations, expected_ok in (("AB", True), ("A", False)):
        counts = daily.count_events_by_code(
            run.events.filter(run.events.lv.isin(*substations)), "lv"
        )
        assert (
            audits.reconcile_event_counts(parse_log_dates(run.log), counts, "lv")
            .first()
            .ok
            is expected_ok
        )
        history = run.history.filter(run.history.dev_name.isin(*substations))
        totals = audits.reconcile_bucket_sums(
            run.daily_matrix, run.evaluation_dates, history, settings
        )
        assert totals.first().ok is expected_ok
