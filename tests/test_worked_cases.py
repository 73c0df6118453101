"""Tests for reports on small synthetic grids, with expected rows derived by hand from each job's requirements."""

import math
from dataclasses import replace
from itertools import permutations

import pytest

from gridomen import InputError, Inputs, Settings
from gridomen.plans import (
    arrivals,
    audits,
    features,
    grid,
    labelling,
    resumable,
    scoring,
    studies,
)
from gridomen.settings import Cascade, LogSource, Scaling
from gridomen.sources.workspace import Workspace
from tests.grids import (
    CLOCK_SET,
    SAG_A,
    SAG_B,
    SUPPLY_LOST,
    make_event,
    march_date,
    make_outage,
    write_tables,
)
from tests.support import assert_same_rows, snapshot_mtimes, rows_of

SAG_SETTINGS = Settings(features=("undervoltage",))
# Without scaling, this model flags exactly the devices with at least three voltage sags per meter.
UNSCALED_SETTINGS = replace(
    SAG_SETTINGS,
    scaling=Scaling(correct_skew=False, standardize=False),
    cascade=Cascade(rounds=1),
)
THREE_SAG_TREES = [
    (1, "undervoltage__d7", 3.0, "undervoltage__d7", 3.0, -4.0, 0.0, 0.0, 4.0)
]
HIGH_PROBABILITY = pytest.approx(1 / (1 + math.exp(-4)))


@pytest.fixture(scope="module")
def registers(tmp_path_factory):
    """Write a grid where P supplies A and B, and Q supplies C. Meter m1 moves from A to B in the second file."""
    log = [
        make_event(9),
        make_event(9),
        make_event(8, SAG_B),
        make_event(19, CLOCK_SET, "m2", "B"),
        make_event(1, meter="m3", lv="C", mv="Q"),
    ]
    log += [make_event(18, lv="B", file="f2")]
    outages = [
        make_outage(10),
        make_outage(10, cause="Theft", hour=3),
        make_outage(14),
        make_outage(20, "B", "Theft"),
        make_outage(-100),
    ]
    outages += [
        make_outage(20, "P", "Rust"),
        make_outage(25, cause="Storm"),
        make_outage(26, cause=None),
        make_outage(27, "Nowhere"),
    ]
    return write_tables(tmp_path_factory.mktemp("registers"), log, outages)


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write a week of voltage sags followed by outages at A and B.

    As of Sunday 11 March, A has 10 sags and two meters, B has 3 sags and two meters,
    C has 3 sags and one meter, and D has no sags.
    """
    log = (
        [make_event(10)] * 7
        + [make_event(11, meter="m2")] * 3
        + [make_event(9, meter="m3", lv="B")] * 3
    )
    log += [make_event(meter="m6", lv="B", ts=None)] + [
        make_event(5, meter="m4", lv="C", mv="Q")
    ] * 3
    log += [
        make_event(12, CLOCK_SET, "m5", "D", "Q"),
        make_event(10, CLOCK_SET, "m5", "E", "Q"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("week"),
        log,
        [make_outage(13), make_outage(14, "B")],
        trees=THREE_SAG_TREES,
    )


def test_label_funnel_cause_reports_and_outage_deduplication(spark, registers):
    assert [row[-1] for row in rows_of(labelling.label_funnel(spark, registers))] == [
        9,
        8,
        6,
        5,
        3,
    ]
    expected_profile = [("predictable", 3, 8), ("random", 3, 8), ("unknown", 1, 8)]
    assert rows_of(labelling.outage_cause_profile(spark, registers)) == expected_profile
    assert rows_of(labelling.unlisted_causes(spark, registers)) == [
        ("Rust", 1, 1, "Outage Expected", None)
    ]
    assert rows_of(
        labelling.dedupe_same_day_outages(spark, registers),
        "substation",
        "outage_date",
        "cause",
    ) == [
        ("A", march_date(10), "Wear"),
        ("A", march_date(14), "Wear"),
        ("B", march_date(20), "Theft"),
        ("P", march_date(20), "Rust"),
    ]


def test_reports_labelled_devices_repeat_outages_and_episodes(spark, registers):
    expected_devices = [("A", "lv", 1, 0), ("B", "lv", 0, 1), ("P", "mv", 1, 0)]
    assert rows_of(labelling.labelled_devices(spark, registers)) == expected_devices
    assert rows_of(labelling.repeat_outage_substations(spark, registers)) == [
        ("A", "lv", 2, march_date(10), march_date(14), 4)
    ]
    assert rows_of(labelling.outage_episodes(spark, registers)) == [
        ("A", march_date(10), march_date(14), 2, 3, 5),
        ("B", march_date(20), march_date(20), 1, 1, 5),
        ("P", march_date(20), march_date(20), 1, 1, 5),
    ]


def test_reports_labelled_topology_and_switched_meters(spark, registers):
    expected_topology = [
        ("m1", "A", "P", True, True),
        ("m1", "B", "P", True, True),
        ("m2", "B", "P", True, True),
    ]
    assert rows_of(grid.topology_for_labels(spark, registers)) == expected_topology
    assert rows_of(grid.switched_meters(spark, registers)) == [
        ("m1", 2, 2, 1, "B", "P")
    ]


def test_staged_matrices_round_trip(spark, registers):
    assert rows_of(features.read_staged_batches(spark, registers)) == [
        *[("f1", SAG_A, 4, 3, 2), ("f1", SAG_B, 4, 1, 3), ("f1", CLOCK_SET, 4, 1, 3)],
        *[("f2", SAG_A, 1, 1, 0), ("f2", SAG_B, 1, 0, 1), ("f2", CLOCK_SET, 1, 0, 1)],
    ]
    assert rows_of(
        features.read_staged_labelled(spark, registers, settings=SAG_SETTINGS)
    ) == [
        *[("f1", "A", march_date(8), 1), ("f1", "A", march_date(9), 2)],
        *[("f1", "B", march_date(19), 0), ("f2", "B", march_date(18), 0.5)],
    ]


def test_scoring_coverage_and_feature_drift(spark, week):
    assert rows_of(
        audits.scoring_coverage(spark, week, SAG_SETTINGS), "lv", "status", "total"
    ) == [
        *[("A", "scored", 5), ("B", "scored", 1.5), ("C", "scored", 3)],
        *[("D", "silent", 0), ("E", "unknown", None)],
    ]
    ((_, _, *drift_metrics),) = rows_of(
        studies.feature_drift(spark, week, SAG_SETTINGS)
    )
    assert drift_metrics == pytest.approx(
        [3, 9.5 / 3, 3.25, 1.75, (9.5 / 3 - 3.25) / 1.75]
    )


def test_backtest_metrics_and_warning_lead_times(spark, week):
    assert rows_of(studies.backtest_predictions(spark, week, UNSCALED_SETTINGS)) == [
        ("f1", march_date(11), 3, 2, 2, 1, 0.5, 0.5)
    ]
    assert rows_of(
        studies.backtest_averaging(spark, week, UNSCALED_SETTINGS),
        "averaging",
        "flagged",
        "hits",
    ) == [
        *[("active_meters", 3, 2), ("none", 3, 2)],
        *[("period_meters", 3, 2), ("topology", 2, 1)],
    ]
    expected_lead_times = [("A", march_date(13), 1, 2), ("B", march_date(14), 0, None)]
    assert (
        rows_of(studies.warning_lead_times(spark, week, UNSCALED_SETTINGS))
        == expected_lead_times
    )


def test_warning_sources_mv_predictions_and_scoring_ledger(spark, week):
    expected_sources = [
        ("f1", "A", march_date(11), 10, 2, "m1", 0.7),
        ("f1", "C", march_date(11), 3, 1, "m4", 1),
    ]
    assert (
        rows_of(studies.warning_sources(spark, week, UNSCALED_SETTINGS))
        == expected_sources
    )
    assert rows_of(
        scoring.predict_outages_mv(spark, week, settings=UNSCALED_SETTINGS)
    ) == [("f1", "P", march_date(11), 3.25, HIGH_PROBABILITY)]
    assert rows_of(
        resumable.resume_scoring_run(spark, week, settings=UNSCALED_SETTINGS)
    ) == [("f1", 1, 19, march_date(11), 3, 2)]


def test_audits_report_missing_timestamps_and_resent_and_late_events(spark, tmp_path):
    log = [
        make_event(9),
        make_event(9),
        make_event(10),
        make_event(ts=""),
        make_event(ts="soon"),
        make_event(8, SAG_B),
    ]
    log += [
        make_event(9, file="f2"),
        make_event(7, file="f2"),
        make_event(7, file="f2"),
        make_event(30, file="f2"),
    ]
    folder = write_tables(tmp_path, log)
    expected_rates = [("f1", 6, 1, 2, 16.67, 33.33), ("f2", 4, 0, 0, 0, 0)]
    assert rows_of(audits.missing_timestamp_rate(spark, folder)) == expected_rates
    assert rows_of(audits.audit_resent_events(spark, folder)) == [
        ("f1", 4, 3, 1, 0),
        ("f2", 4, 2, 1, 1),
    ]
    expected_late_audit = [
        ("f1", march_date(9), 2, 1, 1 / 3),
        ("f2", march_date(29), 0, 0, None),
    ]
    assert rows_of(audits.audit_late_events(spark, folder)) == expected_late_audit


def test_unregistered_outages_count_distinct_meters_per_day(spark, tmp_path):
    log = [
        make_event(meter=meter, mv=mv, file=mv) for meter in ("m1", "m2") for mv in "PQ"
    ]
    log += [make_event(day, SUPPLY_LOST, file="P") for day in (-100, -99, 3, 4, 5)]
    folder = write_tables(
        tmp_path,
        log,
        [make_outage(-99), make_outage(4, " A"), make_outage(5, "Q", "Storm")],
    )
    assert rows_of(studies.unregistered_outages(spark, folder)) == [
        ("A", march_date(-100), 1, 2),
        ("A", march_date(3), 1, 2),
    ]
    assert rows_of(
        studies.unregistered_outages(spark, folder, label_period_only=True), "event_day"
    ) == [(march_date(3),)]
    assert rows_of(studies.unregistered_outages(spark, folder, min_meters=2)) == []


def test_feature_contributions_match_brute_force_shapley_values(spark, tmp_path):
    settings = replace(
        UNSCALED_SETTINGS, features=("undervoltage", "power_cycle", "overheat")
    )
    sag_col, cycle_col, _ = settings.feature_columns
    trees = [*THREE_SAG_TREES, (2, sag_col, 1.0, cycle_col, 1.0, -1.0, 0.5, 0.25, 3.0)]
    folder = write_tables(
        tmp_path,
        [make_event(9)] * 3 + [make_event(9, SUPPLY_LOST)] * 2 + [make_event(10)],
        trees=trees,
    )

    def score(feature_subset):
        values = {
            name: (name in feature_subset) * raw
            for name, raw in zip(settings.feature_columns, (3, 2, 0))
        }
        return sum(
            leaves[2 * (values[a] >= threshold_a) + (values[b] >= threshold_b)]
            for _, a, threshold_a, b, threshold_b, *leaves in trees
        )

    def compute_shapley_value(name):
        orderings = list(permutations(settings.feature_columns))
        return sum(
            score(o[: o.index(name) + 1]) - score(o[: o.index(name)]) for o in orderings
        ) / len(orderings)

    contributions = rows_of(
        studies.explain_warnings(spark, folder, settings),
        "feature",
        "baseline",
        "contribution",
    )
    assert contributions == [
        (name, -5, pytest.approx(compute_shapley_value(name)))
        for name in sorted(settings.feature_columns)
    ]


def test_supports_four_level_hierarchy(spark, week, tmp_path):
    lines = ["m1,F,A,P,H,6.1", "m2,F,A,P,,6.1", "m3,G,A,,H,9.9", "m4,,A,P,H,6.1"]
    csv_body = "".join(f"{line},2018-03-01 12:00:00\n" for line in lines)
    (tmp_path / "a.csv").write_text(f"meter,feeder,lv,mv,hv,code,ts\n{csv_body}")
    source = LogSource(str(tmp_path), levels=("feeder", "lv", "mv", "hv"))
    inputs = replace(Inputs.in_folder(week), log=source)
    output_dir = f"{tmp_path}/out"
    assert rows_of(grid.build_hierarchy(spark, inputs, output_dir)) == [
        ("m1", "F", "A", "P", "H", 2, 3, 2, 1)
    ]
    averages = rows_of(
        features.daily_features_per_level(spark, inputs, output_dir, SAG_SETTINGS),
        "dev_name",
        "undervoltage",
    )
    assert averages == [("A", 1), ("F", 1), ("G", None), ("H", 2), ("P", 1.5)]
    assert_same_rows(
        grid.build_hierarchy(spark, week), grid.build_topology(spark, week)
    )
    with pytest.raises(InputError, match="feeder, hv"):
        grid.build_hierarchy(
            spark,
            replace(
                inputs, log=replace(Inputs.in_folder(week).log, levels=source.levels)
            ),
        )


def test_new_logs_are_scored_and_diagnosed_using_stored_topology(
    spark, week, tmp_path, caplog
):
    def make_csv_lines(lv, *timestamps):
        return "".join(f"m,{lv},P,{ts},{SAG_A}\n" for ts in timestamps)

    noon = "2018-04-01 12:00:00"
    header = "meter,lv,mv,ts,code\n"
    truncated_line = f"m,A,P,{noon}"
    contents = {
        "good.csv": header
        + make_csv_lines("A", *[noon] * 6, "2018-04-02 00:00:00", "", "soon")
        + make_csv_lines("New", noon)
        + truncated_line,
        "bare.csv": header,
        "other.csv": "a,b\n1,2",
        "iso.csv": header + make_csv_lines("A", "2018-04-01T12:00:00"),
        "homeless.csv": header + make_csv_lines("", noon),
        "short.csv": header + make_csv_lines("A", noon),
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    inputs = replace(Inputs.in_folder(week), log=LogSource(str(tmp_path)))
    workspace = Workspace(spark, f"{tmp_path}/out")
    with pytest.raises(InputError, match="the stored topology is missing"):
        arrivals.score_folder(spark, inputs, workspace.root, UNSCALED_SETTINGS)
    grid.build_topology(spark, week, workspace.root)
    original_mtimes = snapshot_mtimes(workspace.path("topology"))
    assert rows_of(
        arrivals.diagnose_folder(spark, inputs, workspace.root, UNSCALED_SETTINGS)
    ) == [
        ("bare.csv", "no_rows", 0, 0, 0, 0, 0, None, 0, 0, 0, 0, 0),
        ("good.csv", "scored", 10, 1, 1, 9, 8, march_date(32), 1, 3, 1, 1, 1),
        ("homeless.csv", "no_events", 1, 0, 0, 1, 0, None, 0, 0, 0, 0, 0),
        ("iso.csv", "no_times", 1, 0, 1, 0, 0, None, 0, 0, 0, 0, 0),
        ("other.csv", "rejected", 0, 0, 0, 0, 0, None, 0, 0, 0, 0, 0),
        ("short.csv", "no_devices", 1, 0, 0, 1, 1, march_date(31), 0, 0, 0, 0, 0),
    ]
    assert rows_of(workspace.summary_reports("lv")) == [
        ("good.csv", "A", march_date(32), HIGH_PROBABILITY)
    ]
    assert (
        "iso.csv was not scored: no_times" in caplog.text
        and snapshot_mtimes(workspace.path("topology")) == original_mtimes
    )
