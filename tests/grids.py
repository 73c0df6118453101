"""Builders for small test input tables. All names, timestamps and causes are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SAG_A = "6.1"
SAG_B = "6.2"
SUPPLY_LOST = "7.1"
CLOCK_SET = "9.9"
CODES = [
    (SUPPLY_LOST, "power_cycle"),
    ("5.1", "overvoltage"),
    ("5.10", "voltage_resume"),
    (SAG_A, "undervoltage"),
    (SAG_B, "undervoltage"),
    ("6.3", "undervoltage"),
    ("2.1", "phase_loss"),
    ("1.4", "neutral_fault"),
    ("3.7", "overheat"),
    ("8.8", "not_a_feature"),
    (CLOCK_SET, None),
]
CAUSES = [
    ("Wear", "predictable"),
    ("Tree", "predictable"),
    ("Tree", "random"),
    ("Theft", "random"),
    ("Theft", "synthetic_good"),
    ("Storm", "random"),
    ("Storm", "random"),
    ("Other", "unknown"),
    (None, "synthetic_good"),
    ("Rust", "no such list"),
]
TREES = [
    (1, "undervoltage__d7", -1.203, "power_cycle__d7", -1.307, -3.0, -1.0, 0.5, 2.5),
    (2, "phase_loss__d7", -0.901, "undervoltage__d7", -0.403, -1.0, 0.25, 0.125, 1.25),
]

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_SCHEMAS = {
    "meter_log": {"src_seq": _LONG}
    | dict.fromkeys(["src_file", "meter", "lv", "mv", "ts", "code"], _TEXT),
    "register_2018": {
        "row_no": _LONG,
        "station": _TEXT,
        "started_at": pa.timestamp("us"),
    }
    | {"fault_cause": _TEXT, "customers_off": _LONG},
    "register_2019": {"entry_no": _LONG, "object_name": _TEXT, "begin_time": _TEXT}
    | {"cause_text": _TEXT, "consumers_hit": pa.int32()},
    "arrivals_2018": {"row_no": _LONG, "arrived_at": pa.timestamp("us")},
    "arrivals_2019": {"entry_no": _LONG, "arrived_at": pa.timestamp("us")},
    "event_codes": {"code": _TEXT, "feature": _TEXT},
    "cause_lists": {"cause": _TEXT, "list_name": _TEXT},
    "model_trees": {
        "tree_id": _LONG,
        "feature_a": _TEXT,
        "cut_a": _DOUBLE,
        "feature_b": _TEXT,
    }
    | dict.fromkeys(["cut_b", "leaf_ll", "leaf_lh", "leaf_hl", "leaf_hh"], _DOUBLE),
}


def march_date(day: int) -> date:
    """Return the given day of March 2018. Out-of-range days roll over into other months."""
    return date(2018, 3, 1) + timedelta(day - 1)


def make_event(
    day=1, code=SAG_A, meter="m1", lv="A", mv="P", file="f1", ts=...
) -> tuple:
    """Build a log row. ``ts`` defaults to noon on ``march_date(day)``."""
    return file, meter, lv, mv, f"{march_date(day)} 12:00:00" if ts is ... else ts, code


def make_outage(day: int, name="A", cause="Wear", hour=9, customers=5) -> tuple:
    """Build a 2018 register entry dated ``march_date(day)``."""
    return (
        name,
        datetime.fromisoformat(f"{march_date(day)} {hour:02}:00"),
        cause,
        customers,
    )


def make_text_outage(day: int, name="A", cause="Wear") -> tuple:
    """Build a 2019 register entry, which stores its timestamp as a string."""
    return name, f"{march_date(day)} 11:00:00+02:00", cause, 5


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table using the schema of the named input."""
    schema = pa.schema(_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def with_row_numbers(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, start)]


def make_log_df(
    spark: SparkSession, rows: Iterable[tuple], start: int = 1
) -> DataFrame:
    """Build a raw log DataFrame from ``make_event`` rows."""
    return spark.createDataFrame(table("meter_log", with_row_numbers(rows, start)))


def write_tables(folder: Path, log=(), older=(), newer=(), trees=TREES) -> str:
    """Write all inputs in the standard layout and return the folder."""
    rows_by_table = {
        "meter_log": with_row_numbers(log),
        "register_2018": with_row_numbers(older),
        "register_2019": with_row_numbers(newer),
        "arrivals_2018": with_row_numbers((started_at,) for _, started_at, *_ in older),
        "arrivals_2019": [],
        "event_codes": CODES,
        "cause_lists": CAUSES,
        "model_trees": trees,
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        shuffled = random.Random(0).sample(list(rows), len(rows))
        pq.write_table(table(name, shuffled), folder / f"{name}.parquet")
    return str(folder)


def write_dirty_grid(folder: Path) -> str:
    """Write a grid dataset where voltage sags precede real faults, including deliberately malformed rows."""
    rng = random.Random(5)
    lvs = [f"Väli TP {lv_index}" for lv_index in range(20)] + [
        "väli TP 1",
        "Tab\tTP",
        'Q"uo,te',
        "😀",
    ]
    files = ["", "2018/04 100%.csv", "jõgi=[3].csv", "z"]
    codes = [code for code, _ in CODES if code != "3.7"] + ["x.a", "x.A", "6.1 ", "x`y"]
    offsets = ["", "+02:00", "+18:00", "-09:30", "-18:00", "+00:00"]

    def make_noisy_event(day: int, lv_index: int, code: str) -> tuple:
        time_of_day = (
            f"{rng.randrange(24):02}:{rng.choice([0, 30]):02}:00{rng.choice(offsets)}"
        )
        file_index = min(day // 50 + (rng.random() < 0.05), 3)
        parent_index = lv_index if rng.random() < 0.97 else rng.randrange(8)
        mv = {17: lvs[17], 18: lvs[0], 19: None}.get(
            parent_index, f"MS {parent_index % 4}"
        )
        meter = f"M {lv_index}-{rng.randrange(1 + lv_index % 3)}"
        row = list(
            make_event(
                day,
                code,
                meter,
                lvs[parent_index],
                mv,
                files[file_index],
                f"{march_date(day)} {time_of_day}",
            )
        )
        if rng.random() < 0.1:
            row[rng.randrange(1, 6)] = rng.choice([None, "", " "])
        return tuple(row)

    log = [
        make_noisy_event(rng.randrange(200), rng.randrange(24), rng.choice(codes))
        for _ in range(5000)
    ]
    older, newer = [], []
    causes = [
        "Wear",
        "Wear",
        "Theft",
        "Theft",
        "Tree",
        "Other",
        None,
        "",
        "we ar",
        "Random",
    ]
    causes += ["Rust", ' odd,\r\n"cause" ']
    for _ in range(330):
        day, lv_index, cause = (
            rng.randrange(8, 200),
            rng.randrange(24),
            rng.choice(causes),
        )
        if cause != "Theft":
            log += [
                make_noisy_event(day - rng.randrange(2, 6), lv_index, SAG_B)
                for _ in range(8)
            ]
        name = rng.choice(
            [lvs[lv_index]] * 6 + [f" MS  {lv_index % 4}", "VÄLI TP 3x", None, " "]
        )
        if rng.random() < 0.6:
            older.append(
                make_outage(
                    day, name, cause, rng.randrange(24), rng.choice([None, 3, 40])
                )
            )
        else:
            newer.append(make_text_outage(day, name, cause))
    invalid_timestamps = [
        "2018-02-30 10:00:00",
        "2018-03-05T10:00:00",
        "2099-01-01 24:00:00",
        "never",
    ]
    log += [make_event(lv=lvs[2], file="z", ts=ts) for ts in invalid_timestamps]
    log += [make_event(lv=lvs[2], file="z", ts="1500-01-01 00:30:00+01:00")]
    log += [
        make_event(file="no events", ts=None),
        make_event(file="one day", lv="Lone"),
    ]
    log += rng.sample(log, 200)
    newer += [(lvs[2], ts, "Wear", None) for ts in [*invalid_timestamps, "", None]]
    older += [
        (lvs[2], None, "Wear", 1),
        (lvs[3], datetime(2018, 3, 11, 2, 30), "Wear", 1),
    ]
    rng.shuffle(log)
    return write_tables(folder, log, older, newer)
