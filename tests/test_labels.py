"""Tests for deriving labels from outage registers and suggesting corrections for unmatched names."""

import random
from datetime import datetime

from gridomen.execution import create_local_df
from gridomen.functions.edits import SHORT_LENGTH
from gridomen.operators.label_reports import suggest_names
from gridomen.plans import Run, labelling, sql
from tests.grids import (
    make_event,
    march_date,
    make_outage,
    make_text_outage,
    write_tables,
)
from tests.support import connect_duckdb, rows_of, sample_folder


def test_first_matching_cause_list_determines_class_and_target(spark, tmp_path):
    expected = {
        None: ("Unknown", "Unknown"),
        "": ("", "Outage Expected"),
        "Other": ("Unknown", "Unknown"),
        "Random": ("Random", "Random"),
        "Rust": ("Rust", "Outage Expected"),
        "Storm": ("Random_UnPredictable", "Random"),
        "Theft": ("Predictable", "Outage Not Expected"),
        "Tree": ("Predictable", "Random"),
        "Wear": ("Predictable", "Outage Expected"),
        "theft": ("theft", "Outage Expected"),
    }
    input_dir = write_tables(
        tmp_path, older=[make_outage(1, cause=cause) for cause in expected]
    )
    actual = rows_of(
        labelling.classify_outages(spark, input_dir), "cause", "cause_class", "target"
    )
    assert actual == [
        (cause, *classification) for cause, classification in expected.items()
    ]


def test_label_period_bounds_are_exclusive(spark, tmp_path):
    timestamps = [
        datetime(2018, 1, 10),
        datetime(2018, 1, 10, 0, 0, 1),
        datetime(2019, 7, 1),
        None,
    ]
    older_register = [("A", ts, "Wear", 1) for ts in timestamps]
    newer_register = [
        ("A", f"2019-07-01 {time}+03:00", "Wear", 1)
        for time in ("02:59:59", "03:00:00")
    ]
    classified_df = labelling.classify_outages(
        spark, write_tables(tmp_path, [], older_register, newer_register)
    )
    assert rows_of(classified_df, "src_index", "src_seq") == [(1, 2), (2, 1)]


def test_labels_require_name_to_match_exactly_one_level(spark, tmp_path):
    events = [make_event(meter=lv, lv=lv, mv=mv) for lv, mv in ("AP", "BQ", "QR", "SS")]
    outages = [make_outage(1, name) for name in (" A", "P", "Q", "S", "Z", "a", None)]
    labels_df = Run(spark, write_tables(tmp_path, events, outages)).labels
    assert rows_of(labels_df, "substation", "lv", "mv") == [
        ("A", "A", None),
        ("P", None, "P"),
    ]


def test_labels_keep_first_record_per_day_and_drop_chained_recurrences(spark, tmp_path):
    older_register = [
        make_outage(1, cause="Theft", hour=18),
        make_outage(1, hour=6),
        make_outage(8),
        make_outage(15),
    ]
    newer_register = [
        make_text_outage(1),
        make_text_outage(20, cause="Storm"),
        make_text_outage(23),
    ]
    labels_df = Run(
        spark, write_tables(tmp_path, [make_event()], older_register, newer_register)
    ).labels
    assert rows_of(labels_df, "outage_date", "cause") == [
        (march_date(1), "Theft"),
        (march_date(23), "Wear"),
    ]


def test_labels_are_written_as_csv_sorted_by_date(spark, tmp_path):
    outages = [make_outage(day) for day in (50, 10, 30)] + [make_outage(20, "P")]
    labelling.prepare_labels(
        spark, write_tables(tmp_path, [make_event()], outages), f"{tmp_path}/out"
    )
    (part_file,) = (tmp_path / "out" / "labels.csv").glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert header == "substation,outage_date,cause,cause_class,target,on_mv,on_lv,lv,mv"
    assert [line.split(",")[1] for line in lines] == [
        str(march_date(day)) for day in (10, 20, 30, 50)
    ]


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def find_nearest_name(name, known_names):
    distance, nearest = min(
        (edit_distance(name.lower(), candidate.lower()), candidate)
        for candidate in known_names
    )
    return (name, nearest, distance) if distance <= 2 else (name, None, None)


def test_suggest_names_finds_matches_within_two_edits_at_any_length(spark):
    rng = random.Random(6)
    alphabet = "abAÄäΣİ😀"
    lengths = [1, 2, 3, 5, 9, 120, *range(SHORT_LENGTH - 2, SHORT_LENGTH + 4)]
    known_names = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(3)
    }

    def misspell(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet[:4]])
                + name[pos + rng.randrange(2) :]
            )
        return name

    input_names = {misspell(name) for name in sorted(known_names) for _ in range(8)} - {
        ""
    }
    suggestions_df = suggest_names(
        create_local_df(spark, [(name,) for name in input_names], "substation string"),
        create_local_df(spark, [(name,) for name in known_names], "substation string"),
    )
    assert rows_of(suggestions_df) == [
        find_nearest_name(name, known_names) for name in sorted(input_names)
    ]


def test_suggestions_for_sample_registers_match_brute_force(spark):
    input_dir = sample_folder("sf0.01")
    conn = connect_duckdb(input_dir)
    names_query = "SELECT DISTINCT unnest([lv, mv]) FROM $build_topology WHERE lv != mv"
    known_names = [
        name for (name,) in conn.sql(sql.expand_subqueries(names_query)).fetchall()
    ]
    unmatched_query = """
        SELECT substation, count(*) FROM $match_outage_levels
        WHERE status = 'none' AND substation IS NOT NULL GROUP BY ALL
    """
    unmatched_counts = sorted(
        conn.sql(sql.expand_subqueries(unmatched_query)).fetchall()
    )
    suggestions_df = labelling.suggest_substation_names(spark, input_dir)
    assert rows_of(
        suggestions_df, "substation", "suggestion", "distance", "outages"
    ) == [
        (*find_nearest_name(name, known_names), outage_count)
        for name, outage_count in unmatched_counts
    ]
