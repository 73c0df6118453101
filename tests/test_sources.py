"""Tests for source readers and table writers. All malformed files and lines are synthetic."""

import gzip
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, raise_error

from gridomen import InputError, Inputs
from gridomen.execution import create_local_df
from gridomen.plans import grid, ingest
from gridomen.settings import LogColumns, LogSource, RegisterSource
from gridomen.sources import code_matrices, tables
from gridomen.sources.files import FileSystem
from gridomen.sources.logs import read_log
from gridomen.sources.registers import read_registers
from gridomen.sources.versioned import VersionedTable
from gridomen.sources.workspace import Workspace
from tests.grids import make_event, make_log_df, march_date, write_tables
from tests.support import assert_same_rows, rows_of

HEADER = "meter,lv,mv,ts,code"
NOON = "2018-03-01 14:00:00+02:00"


def write_files(folder, contents):
    for name, text in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', "a,b", "a\nb", "a\r\nb", "a\r"]
    texts += ["\\", '\\"', "#", "\t"]
    df = create_local_df(
        spark, [(t, n, t) for n, t in enumerate(texts)], "a string, n int, z string"
    )
    tables.save_csv(df, f"{tmp_path}/t")
    assert_same_rows(tables.read_csv(spark, f"{tmp_path}/t", df.schema), df)


def test_target_partitions_are_overwritten_even_without_new_rows(spark, tmp_path):
    names = ["", "007", "a/b c=d%25", "jõgi[1]*{x}", "kept"]
    path = f"{tmp_path}/[t]"
    schema = "name string, run int"
    tables.save_partitions(
        create_local_df(spark, [(n, 1) for n in names], schema), path, "name", names
    )
    rerun_df = create_local_df(spark, [("007", 2)], schema)
    stored_df = tables.save_partitions(rerun_df, path, "name", names[:4])
    assert rows_of(stored_df) == [("007", 2), ("kept", 1)]


def test_versioned_table_replaces_partitions_and_survives_failed_write(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, value int")

    table = VersionedTable(spark, str(tmp_path), col("key"))
    with pytest.raises(InputError, match="nothing is stored"):
        table.read()
    table.replace(make_df(("a", 1), ("b", 1), ("c", 1)), step=1)
    first_version_df = table.read()
    table.replace(make_df(("a", 2)), ["a", "b"], step=2)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            make_df(("c", 3)).withColumn("value", raise_error("disk full").cast("int"))
        )
    assert rows_of(table.read()) == [("a", 2), ("c", 1)]
    assert rows_of(table.read(["c", "d"])) == [("c", 1)]
    assert (table.version, table.note, first_version_df.count()) == (2, {"step": 2}, 3)
    assert table.superseded_folders() == []
    table.replace(make_df(), ["c"])
    assert any("/00000001-" in folder for folder in table.superseded_folders())
    assert not any("/00000002-" in folder for folder in table.superseded_folders())


def test_code_column_names_are_case_insensitively_unique_and_reversible():
    codes = ["8.1", "8.10", "8_1", "8_2e_1", "x.a", "x.A", "6.1 ", "😀`"]
    columns = [code_matrices.column_of(code) for code in codes]
    assert len({name.lower() for name in columns}) == len(codes)
    assert all(name.isidentifier() for name in columns)
    assert [code_matrices.decode_column_name(name) for name in columns] == codes


def test_csv_logs_are_filtered_by_filename_and_parsed_by_header(spark, tmp_path):
    exported_csv = (
        f'\ufeffdevice,lv,mv,ts,code,why\r\nm1,A,P,{NOON},8.10,"x\n""y"","\r\n'
    )
    folder = write_files(
        tmp_path / "my logs",
        {
            "a+b 100%[ü].csv": exported_csv,
            "b.csv.gz": 'code,"ts",mv,lv,device\n8.1,,Q,B,m2\n',
            "sub/c.csv": "device,lv,mv,ts,code\nm3,C,R,,\n",
            "d.CSV": "not a log",
        },
    )
    source = LogSource(folder, columns=LogColumns(meter="device"))
    columns = "src_file", "meter", "lv", "mv", "event_ts", "code"
    top_level_rows = [
        ("a+b 100%[ü].csv", "m1", "A", "P", datetime(2018, 3, 1, 12), "8.10"),
        ("b.csv.gz", "m2", "B", "Q", None, "8.1"),
    ]
    assert rows_of(read_log(spark, source), *columns) == top_level_rows
    recursive_df = read_log(spark, replace(source, recursive=True))
    assert rows_of(recursive_df, *columns) == [
        *top_level_rows,
        ("sub/c.csv", "m3", "C", "R", None, None),
    ]
    with pytest.raises(InputError, match="exactly once: meter"):
        read_log(spark, LogSource(folder))
    with pytest.raises(InputError, match="'.tsv' in its name"):
        read_log(spark, replace(source, name_contains=".tsv"))


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    lines = [HEADER, *(f"{number},A,P,{NOON},1" for number in range(2000))]
    folder = write_files(tmp_path, {"log.csv": "\n".join(lines)})
    log_df = read_log(spark, LogSource(folder))
    assert len(log_df.inputFiles()) > 5
    assert [int(meter) for _, meter in rows_of(log_df, "src_seq", "meter")] == list(
        range(2000)
    )
    audit_df = ingest.audit_folder(spark, LogSource(folder))
    assert rows_of(audit_df) == [("log.csv", True, 2000, 0, 0, 2000)]


def test_unclosed_quote_quarantines_one_line_and_multiline_fields_load(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    reasons = {
        10: '"never closed',
        20: '"a\n\n""b"",c\n,,,x,,\nd"',
        21: '"a\n"',
        22: '"\n' + "long\n" * 900 + '"',
    }
    lines = [
        f"{HEADER},reason",
        *(f"{n},A,P,{NOON},1,{reasons.get(n, '')}" for n in range(1000)),
    ]
    workspace = Workspace(spark, f"{tmp_path}/out")
    log_df = read_log(
        spark,
        LogSource(write_files(tmp_path / "in", {"log.csv": "\n".join(lines)})),
        workspace,
    )
    assert [int(meter) for _, meter in rows_of(log_df, "src_seq", "meter")] == [
        n for n in range(1000) if n != 10
    ]
    assert rows_of(spark.read.parquet(workspace.path("quarantine", "lines"))) == [
        ("bad_shape", lines[11], 1, "log.csv")
    ]


def test_workspace_reparses_only_changed_files(spark, tmp_path):
    workspace = Workspace(spark, f"{tmp_path}/out")
    source = LogSource(
        write_files(
            tmp_path / "in",
            {name: f"{HEADER}\nm,A,P,,1" for name in ("a.csv", "b.csv")},
        )
    )
    initial_files = set(read_log(spark, source, workspace).inputFiles())
    assert set(read_log(spark, source, workspace).inputFiles()) == initial_files
    write_files(tmp_path / "in", {"b.csv": f"{HEADER}\nm,A,P,soon,22"})
    log_df = read_log(spark, source, workspace)
    assert len(initial_files & set(log_df.inputFiles())) == 1
    assert rows_of(log_df, "src_file", "code", "unreadable_ts") == [
        ("a.csv", "1", None),
        ("b.csv", "22", "soon"),
    ]


def test_ingestion_handles_unusual_filenames_and_skips_unreadable_files(
    spark, tmp_path, monkeypatch
):
    def mock_first_line(fs, path, original=FileSystem.first_line):
        return original(fs, path.replace("locked", "gone"))

    names = [".c.csv", "12:00.csv", "_b.csv", "plain.csv.gz"]
    for name in [*names, "locked.csv"]:
        (tmp_path / name).write_text(f"{HEADER}\nm,A,P,{NOON},1\n")
    monkeypatch.setattr(FileSystem, "first_line", mock_first_line)
    source = LogSource(str(tmp_path))
    assert rows_of(ingest.ingest_folder(spark, source), "file_path") == [
        (name,) for name in names
    ]
    expected_audit = [
        ("locked.csv", False, 0, 0, 0, 0),
        *((name, True, 1, 0, 0, 1) for name in names),
    ]
    assert rows_of(ingest.audit_folder(spark, source)) == sorted(expected_audit)


def test_logs_and_registers_support_additional_timestamp_formats(spark, tmp_path):
    texts = [
        NOON,
        "2018-03-01T12:00:00Z",
        "2018-03-01T15:00:00.5+03:00",
        "01.03.2018 12:00",
        "soon",
    ]
    formats = ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "dd.MM.yyyy HH:mm")
    folder = write_files(
        tmp_path, {"a.csv": "\n".join([HEADER, *(f"m,A,P,{text},1" for text in texts)])}
    )
    noon = datetime(2018, 3, 1, 12)
    expected = [noon, noon, noon.replace(microsecond=500_000), noon, None]
    register = RegisterSource(
        f"{folder}/a.csv", "ts", "code", "lv", "mv", time_formats=formats
    )
    for df, column, timestamps in (
        (
            read_log(spark, LogSource(folder, time_formats=formats)),
            "event_ts",
            expected,
        ),
        (
            read_log(spark, LogSource(folder)),
            "event_ts",
            [noon, None, None, None, None],
        ),
        (read_registers(spark, [register]), "outage_ts", expected),
    ):
        assert [ts for _, ts in rows_of(df, "src_seq", column)] == timestamps


@pytest.fixture
def inbox(tmp_path):
    valid_line = f'"m ""1""", A ,"",{NOON},8.10'
    invalid_lines = ["m,A,P", "m,A,P", f'm"x,A,P,{NOON},1', " ", "m,A,P,soon,1", HEADER]
    contents = {
        "north.csv": "\n".join(
            [HEADER, valid_line, "", valid_line, ",,,,", *invalid_lines]
        ),
        "south.csv.1": f'code,,"ts",mv,lv,meter\n1,x,{NOON},P,B,m2\n',
        "bare.csv": f"{HEADER}\n",
        "twice.csv": f"{HEADER},lv\na\n\nb\n",
        "headless.csv": "\nline\n",
        "void.csv": "",
    }
    return LogSource(write_files(tmp_path / "inbox", contents))


def test_ingestion_quarantines_with_reasons_and_is_idempotent(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "out")
    noon = datetime(2018, 3, 1, 12)
    for _ in range(2):
        assert rows_of(ingest.ingest_folder(spark, inbox, output_dir)) == [
            ("north.csv", None, None, None, None, None, None),
            ("north.csv", 'm"1"', "A", None, noon, march_date(1), "8.10"),
            ("north.csv", 'm"1"', "A", None, noon, march_date(1), "8.10"),
            ("south.csv.1", "m2", "B", "P", noon, march_date(1), "1"),
        ]
    assert rows_of(
        spark.read.parquet(f"{output_dir}/quarantine/lines").drop("file_path")
    ) == [
        ("bad_shape", " ", 1),
        ("bad_shape", f'm"x,A,P,{NOON},1', 1),
        ("bad_shape", "m,A,P", 2),
        ("bad_time", "m,A,P,soon,1", 1),
        ("bad_time", HEADER, 1),
    ]
    assert rows_of(
        spark.read.parquet(f"{output_dir}/quarantine/files"), "file_path", "reason"
    ) == [
        ("headless.csv", "there is no header"),
        ("twice.csv", "the header does not name exactly once: lv"),
        ("void.csv", "there is no header"),
    ]


def test_downstream_jobs_can_read_ingested_table(spark, tmp_path):
    folder = write_files(
        tmp_path / "inbox", {"a.csv": f"{HEADER}\nm,,P,,1\nm,Z,Q,,1\nm,A,Q,,1"}
    )
    ingest.ingest_folder(spark, LogSource(folder), str(tmp_path))
    staged_inputs = Inputs(LogSource(f"{tmp_path}/ingested_log", format="staged"))
    assert rows_of(grid.meter_first_parent(spark, staged_inputs)) == [
        ("a.csv", "m", "Z", "P")
    ]


def test_parquet_log_supports_timestamp_type(spark, tmp_path):
    timestamp = expr("TIMESTAMP '2018-11-04 04:00:00.5Z'")
    make_log_df(spark, [make_event()]).withColumn("ts", timestamp).write.parquet(
        f"{tmp_path}/log"
    )
    log_df = read_log(spark, LogSource(f"{tmp_path}/log", format="parquet"))
    assert rows_of(log_df, "src_seq", "ts") == [(1, "2018-11-04 04:00:00")]


def test_folder_audit_includes_line_counts_for_rejected_files(spark, inbox):
    assert rows_of(ingest.audit_folder(spark, inbox)) == [
        ("bare.csv", True, 0, 0, 0, 0),
        ("headless.csv", False, 1, 0, 0, 0),
        ("north.csv", True, 9, 4, 2, 3),
        ("south.csv.1", True, 1, 0, 0, 1),
        ("twice.csv", False, 2, 0, 0, 0),
        ("void.csv", False, 0, 0, 0, 0),
    ]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert ingest.ingest_folder(spark, LogSource(str(tmp_path))).count() == 0
    assert ingest.audit_folder(spark, LogSource(str(tmp_path))).count() == 0


def test_staging_reports_unparseable_timestamps_and_is_idempotent(spark, tmp_path):
    folder = write_tables(
        tmp_path, [make_event(ts=text) for text in (NOON, "", None, "soon")]
    )
    for _ in range(2):
        assert ingest.stage_meter_log(spark, folder, f"{tmp_path}/out").count() == 4
    unparseable_df = spark.read.parquet(f"{tmp_path}/out/unreadable_log_times")
    assert rows_of(unparseable_df) == [(4, "f1", "soon")]


def test_errors_identify_missing_columns_and_tables(spark, empty_grid):
    inputs = Inputs.in_folder(empty_grid)
    with pytest.raises(InputError, match=r"lacks the column\(s\): event_id"):
        read_log(spark, replace(inputs.log, columns=LogColumns(code="event_id")))
    with pytest.raises(
        InputError, match=r"register_2018.parquet lacks the column\(s\): why"
    ):
        read_registers(spark, [replace(inputs.registers[0], cause="why")])
    with pytest.raises(InputError, match="the meter log is missing"):
        ingest.stage_meter_log(spark, f"{empty_grid}/nowhere")


def test_csv_register_does_not_require_order_column(spark, tmp_path):
    text = f"Why?,Start time,No.,Name\nWear,{NOON},3, A\n,x,few,B"
    folder = write_files(tmp_path, {"r.csv": text})
    source = RegisterSource(f"{folder}/r.csv", "Start time", "No.", "Name", "Why?")
    inputs = Inputs(LogSource(folder), registers=(source,))
    assert rows_of(ingest.read_outage_registers(spark, inputs, f"{folder}/out")) == [
        (1, 0, datetime(2018, 3, 1, 12), 3, " A", "Wear"),
        (1, 1, None, None, "B", None),
    ]
    unparseable_df = spark.read.parquet(f"{folder}/out/unreadable_outage_times")
    assert rows_of(unparseable_df, "src_seq", "unreadable_ts") == [(1, "x")]


def test_csv_copy_matches_stored_topology(spark, odd_grid, tmp_path):
    stored_df = grid.build_topology(spark, odd_grid, str(tmp_path))
    assert_same_rows(Workspace(spark, str(tmp_path)).topology_copy(), stored_df)


def test_failed_csv_write_preserves_both_copies_of_previous_topology(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(spark, f"{tmp_path}/out")
    grid.build_topology(
        spark, write_tables(tmp_path / "old", [make_event()]), workspace.root
    )
    monkeypatch.setattr(tables, "save_csv", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        grid.build_topology(
            spark, write_tables(tmp_path / "new", [make_event(lv="B")]), workspace.root
        )
    assert (
        rows_of(workspace.topology())
        == rows_of(workspace.topology_copy())
        == [("m1", "A", "P", 1, 1)]
    )
