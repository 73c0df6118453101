"""Tests for grid topology and meters that switch substations."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby

import pytest

from gridomen.execution import create_local_df
from gridomen.operators import switching, topology
from gridomen.operators.events import clean_names, events, parse_log
from tests.grids import make_event, make_log_df, march_date
from tests.support import rows_of


def make_placements(spark, rows):
    return topology.placements(clean_names(make_log_df(spark, rows)))


def test_placements_use_first_non_null_names_per_file(spark):
    first_file = [
        ("m1", "A", "P"),
        ("m1", "B", "P"),
        ("m2", None, "P"),
        ("m2", " A", "Q"),
    ]
    first_file += [("m3", "A", None), ("m4", None, "P"), (None, "C", "P")]
    log = [make_event(meter=meter, lv=lv, mv=mv) for meter, lv, mv in first_file]
    log += [
        make_event(meter="m1", lv="B", file="f2", ts=None),
        make_event(meter="m2", file="f2"),
    ]
    assert rows_of(topology.topology_from_placements(make_placements(spark, log))) == [
        ("m1", "A", "P", 3, 3),
        ("m1", "B", "P", 1, 3),
        ("m2", "A", "P", 3, 3),
    ]


def test_substations_from_placements_and_from_topology_match(spark):
    pairs = [("A", "P"), ("A", None), ("B", "Q"), ("Q", "R"), ("S", "S")]
    placements_df = make_placements(
        spark, [make_event(meter=str(p), lv=p[0], mv=p[1]) for p in pairs]
    )
    expected = [
        ("A", 2, None, True, False),
        ("B", 1, None, True, False),
        ("P", None, 1, False, True),
        ("Q", 1, 1, True, True),
        ("R", None, 1, False, True),
        ("S", 1, 1, False, False),
    ]
    assert rows_of(topology.substations_from_placements(placements_df)) == expected
    assert (
        rows_of(
            topology.substations_from_topology(
                topology.topology_from_placements(placements_df)
            )
        )
        == expected
    )


def brute_force_runs(log):
    events_by_meter = defaultdict(list)
    for position, (_, meter, lv, mv, ts, _) in enumerate(log):
        if meter and lv and mv and ts:
            events_by_meter[meter].append(
                (datetime.fromisoformat(ts), position, lv, mv)
            )
    for meter, rows in sorted(events_by_meter.items()):
        runs = [list(run) for _, run in groupby(sorted(rows), key=lambda row: row[2:])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            yield meter, run_number, *run[0][2:], run[0][0], end_time, len(run)


@pytest.mark.parametrize("hot", [[], ["restless", "settled", "stuck"], ["fixed"]])
def test_splitting_hot_keys_does_not_change_placement_runs(spark, hot):
    rng = random.Random(1)
    lvs_by_meter = {
        "restless": ["A", "B", None],
        "settled": ["A"] * 60 + ["B"],
        "fixed": ["A"],
    }
    log = [
        make_event(rng.randrange(40), meter=meter, lv=rng.choice(lvs))
        for meter, lvs in lvs_by_meter.items()
        for _ in range(400)
    ]
    log += [make_event(meter="stuck", mv=rng.choice("PPQ")) for _ in range(600)]
    log += [
        make_event(meter="once"),
        make_event(meter=None),
        make_event(meter="timeless", ts=None),
    ]
    runs_df = switching.build_placement_runs(parse_log(make_log_df(spark, log)), hot)
    assert rows_of(runs_df) == list(brute_force_runs(log))


def test_switched_meter_counts_only_at_its_latest_substation(spark):
    log = [
        make_event(1),
        make_event(1, meter="m2"),
        make_event(3),
        make_event(3, mv="Q"),
        make_event(5, meter="m2", mv="R"),
    ]
    log += [make_event(5, meter="m2", mv="Q")]
    events_df = events(parse_log(make_log_df(spark, log)), "mv")
    assert rows_of(switching.average_per_current_meter(events_df, "mv")) == [
        ("P", march_date(1), 2, 2, 1.0),
        ("P", march_date(3), 1, 1, 1.0),
        ("Q", march_date(3), 1, 1, 1.0),
        ("Q", march_date(5), 1, 2, 0.5),
        ("R", march_date(5), 1, 0, None),
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)]
    edges += [("hub", f"h{i}") for i in range(200)] + [
        ("loop", "loop"),
        ("loose", None),
    ]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    components = {}
    for node, peer in edges:
        merged = components.get(node, {node}) | components.get(peer, {peer or node})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    edges_df = create_local_df(spark, edges, "node string, peer string")
    assert rows_of(switching.find_connected_components(edges_df)) == expected
