"""Tests for rescoring, reports, and scoring job reruns and failure recovery."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from gridomen import InputError, Settings
from gridomen.operators.batches import Batches
from gridomen.operators.cascade import Rescoring
from gridomen.plans import grid, resumable, scoring
from gridomen.settings import Cascade, Scaling
from gridomen.sources.versioned import VersionedTable
from gridomen.sources.workspace import Workspace
from tests.grids import TREES, make_event, march_date, write_tables
from tests.support import assert_same_rows, snapshot_mtimes, rows_of

ONE_ROUND = Settings(cascade=Cascade(rounds=1))


class ActivityStubModel:
    """Stub model that gives a score over 0.5 to devices above their batch mean."""

    features = ["x"]

    def score_scaled(self, df):
        return df.withColumn("p_outage", expr("1 / (1 + exp(-scaled[0]))"))


@pytest.fixture(scope="module")
def ladder(spark):
    df = spark.range(1, 9).selectExpr(
        "'f' AS batch", "string(id) AS dev_name", "double(id) AS x"
    )
    return Rescoring(Batches.of(df, "batch"), ActivityStubModel(), Scaling())


def test_each_rescoring_round_keeps_top_half_of_remaining_devices(ladder):
    outcomes = rows_of(
        ladder.outcomes([0.5] * 5), "x", "rounds_passed", "flagged", "p_outage"
    )
    assert [rounds_passed for _, rounds_passed, *_ in outcomes] == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        3,
    ]
    assert outcomes[-2:] == [
        (7, 2, False, pytest.approx(1 / (1 + math.e))),
        (8, 3, False, 0.5),
    ]
    assert rows_of(ladder.survivors([0.5] * 2), "x") == [(7,), (8,)]


def test_until_stable_stops_when_no_device_is_dropped(ladder):
    outcomes = rows_of(ladder.until_stable(0.49), "dev_name", "dropped_in_round")
    assert [drop_round for _, drop_round in outcomes] == [1, 1, 1, 1, 2, 2, 3, None]


class OutlierRejectingStubModel:
    """Stub model that scores 0 for devices far above their batch mean and 1 for all others."""

    features = ["x"]

    def score_scaled(self, df):
        return df.withColumn("p_outage", expr("if(scaled[0] < 1.5, 1D, 0D)"))


def test_until_stable_continues_while_each_round_drops_a_device(spark):
    df = spark.range(33).selectExpr(
        "'f' AS batch", "id AS dev_name", "pow(10, id) AS x"
    )
    rescoring = Rescoring(
        Batches.of(df, "batch"),
        OutlierRejectingStubModel(),
        Scaling(correct_skew=False),
    )
    outcomes = rows_of(rescoring.until_stable(0.5), "dev_name", "dropped_in_round")
    assert [drop_round for _, drop_round in outcomes] == [None] * 3 + list(
        range(30, 0, -1)
    )


def make_two_lv_events(src_file, extra_sag_lvs, day=3):
    """Return one sag each for A and B, one per entry in ``extra_sag_lvs``, and a final event two days later."""
    lv_names = ["A", "B", *extra_sag_lvs]
    return [
        make_event(day, meter=name, lv=name, file=src_file) for name in lv_names
    ] + [make_event(day + 2, meter="A", file=src_file)]


def test_summary_and_detail_reports_are_written_per_file_and_overwritten_on_rerun(
    spark, tmp_path
):
    workspace = Workspace(spark, f"{tmp_path}/out")
    first_dir = write_tables(
        tmp_path / "first",
        make_two_lv_events("f1", "A") + make_two_lv_events("f2", "B"),
    )
    scoring.predict_outages(spark, first_dir, workspace.root, ONE_ROUND)
    assert rows_of(workspace.summary_reports("lv"), "src_file", "dev_name") == [
        ("f1", "A"),
        ("f2", "B"),
    ]
    second_dir = write_tables(
        tmp_path / "second", [make_event(file="f2"), make_event(file="f3", ts=None)]
    )
    warnings_df = scoring.predict_outages(spark, second_dir, workspace.root, ONE_ROUND)
    assert rows_of(workspace.summary_reports("lv"), "src_file", "dev_name") == [
        ("f1", "A")
    ]
    for src_file in ("f1", "f2", "f3"):
        (part_file,) = Path(
            workspace.report_path("lv", "detail"), f"src_file={src_file}"
        ).glob("part-*")
        assert part_file.read_text().splitlines()[0] == ",".join(
            warnings_df.columns[1:]
        )


@pytest.mark.parametrize("job", [scoring.predict_outages, scoring.score_once])
def test_missing_model_feature_raises_input_error(spark, tmp_path, job):
    trees = [(1, "flicker__d7", *TREES[0][2:])]
    with pytest.raises(InputError, match="flicker__d7"):
        job(spark, write_tables(tmp_path, trees=trees))


def test_current_risk_table_remains_readable_after_failed_run(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    risk_table = VersionedTable(spark, f"{tmp_path}/out/current_risk/lv")
    for high_risk_lv in "AB":
        input_dir = write_tables(
            tmp_path / high_risk_lv, make_two_lv_events("f1", high_risk_lv)
        )
        scoring.predict_latest_week(spark, input_dir, output_dir, ONE_ROUND)
    with pytest.raises(InputError):
        scoring.predict_latest_week(spark, f"{tmp_path}/nowhere", output_dir)
    assert rows_of(risk_table.read(), "dev_name", "flagged") == [
        ("A", False),
        ("B", True),
    ]


def test_backfill_overwrites_only_requested_week(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    first_dir = write_tables(
        tmp_path / "first",
        make_two_lv_events("f", "AA") + make_two_lv_events("f", "AA", day=17),
    )
    scoring.backfill_weekly_predictions(spark, first_dir, output_dir, ONE_ROUND)
    second_dir = write_tables(
        tmp_path / "second",
        make_two_lv_events("f", "BB") + make_two_lv_events("f", "BB", day=17),
    )
    stored_df = scoring.backfill_weekly_predictions(
        spark, second_dir, output_dir, ONE_ROUND, [march_date(18)]
    )
    expected = [(march_date(4), "A"), (march_date(11), "A"), (march_date(18), "B")]
    assert rows_of(stored_df, "eval_date", "dev_name") == expected


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, tmp_path, monkeypatch
):
    events = (
        make_two_lv_events("f1", "A")
        + make_two_lv_events("f2", "B")
        + [make_event(file="f3", ts=None, meter=None)]
    )
    input_dir = write_tables(tmp_path, events)
    workspace = Workspace(spark, f"{tmp_path}/out")
    grid.build_topology(spark, input_dir, workspace.root)

    def run_scoring(**kwargs):
        return resumable.ResumableScoringRun(
            spark, input_dir, workspace.root, ONE_ROUND
        ).score_unfinished(**kwargs)

    def failing_save_reports(self, warnings, level, log_files):
        partial_file = f"{self.report_path(level, 'summary')}/src_file=f2/part-0.csv"
        self.files.write_text(partial_file, "dev_name,eval_date,p_outage\nB,20")
        raise OSError("stopped")

    run_scoring(stop_after=1)
    preserved_paths = [
        f"{workspace.report_path('lv', 'summary')}/src_file=f1",
        workspace.path("topology"),
    ]
    preserved_paths.append(workspace.path("scoring_state", "lv", "candidates"))
    mtimes_before = [snapshot_mtimes(path) for path in preserved_paths]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Workspace, "save_reports", failing_save_reports)
        run_scoring()
    assert rows_of(run_scoring()) == [
        ("f1", 1, 4, march_date(4), 2, 1),
        ("f2", 2, 4, march_date(4), 2, 1),
        ("f3", 2, 1, None, 0, 0),
    ]
    assert (
        all(mtimes_before)
        and [snapshot_mtimes(path) for path in preserved_paths] == mtimes_before
    )
    baseline_workspace = Workspace(spark, f"{tmp_path}/unbroken")
    scoring.predict_outages(spark, input_dir, baseline_workspace.root, ONE_ROUND)
    assert_same_rows(
        workspace.summary_reports("lv"), baseline_workspace.summary_reports("lv")
    )
    final_mtimes = snapshot_mtimes(workspace.root)
    run_scoring()
    assert snapshot_mtimes(workspace.root) == final_mtimes
