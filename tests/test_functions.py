"""Tests comparing column expressions with Python reference implementations. Malformed inputs are synthetic."""

import re
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from gridomen.execution import create_local_df
from gridomen.functions.numeric import percentage, row_total
from gridomen.functions.text import clean_name, split_csv_fields, csv_value
from gridomen.functions.times import (
    parse_timestamp,
    parse_day,
    parse_time,
    to_utc_date,
    week_end,
)
from tests.grids import march_date
from tests.support import rows_of


def evaluate(spark, texts, *expr_builders):
    df = create_local_df(spark, enumerate(texts), "position int, text string")
    columns = (
        build_expr(F.col("text")).alias(f"c{i}")
        for i, build_expr in enumerate(expr_builders)
    )
    return [row[1:] for row in rows_of(df.select("position", *columns))]


def reference_parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:[0-5]\d)?", text or "", re.ASCII
    ):
        return None
    try:
        parsed = datetime.strptime(f"{text}+00:00"[:25], "%Y-%m-%d %H:%M:%S%z")
    except ValueError:
        return None
    if abs(parsed.utcoffset()) > timedelta(hours=18):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None)


def test_timestamp_and_date_parsing_matches_python_reference(spark):
    dates = [
        "2018-03-11",
        "2018-11-04",
        "2020-02-29",
        "2019-02-29",
        "2018-13-01",
        "2018-12-31",
    ]
    dates += ["1969-12-31", "1582-10-10", "0000-01-01", "2018-3-11", "2018-04-00"]
    times = [
        "00:00:00",
        "02:30:00",
        "02:59:59",
        "03:00:00",
        "23:59:59",
        "24:00:00",
        "10:00:60",
    ]
    offsets = [
        "",
        "+00:00",
        "-00:00",
        "+03:00",
        "+02:31",
        "-05:30",
        "+18:00",
        "-18:00",
        "+18:01",
    ]
    offsets += ["+02:60", "Z", "+0300", ".5", " ", "\n"]
    texts = [
        f"{date} {time}{offset}"
        for date, time, offset in product(dates, times, offsets)
    ]
    texts += [
        None,
        "",
        "now",
        "epoch",
        "2018-03-11",
        "2018-03-11T10:00:00",
        "２018-03-11 10:00:00",
    ]
    actual = evaluate(
        spark, texts, parse_time, parse_day, lambda col: to_utc_date(parse_time(col))
    )
    for text, row in zip(texts, actual, strict=True):
        expected_ts = reference_parse_timestamp(text)
        assert row == (expected_ts, *[expected_ts and expected_ts.date()] * 2), text


def test_timestamp_ntz_is_treated_as_utc_even_in_dst_gap(spark):
    naive_ts = datetime(2018, 3, 11, 2, 30, 0, 123456)
    df = spark.createDataFrame(pa.table({"time": [naive_ts]}), "time timestamp_ntz")
    parsed_col = parse_timestamp(F.col("time"), df.schema["time"].dataType)
    assert rows_of(df.select(parsed_col)) == [(naive_ts,)]


def test_weeks_end_on_sunday(spark):
    dates = [str(march_date(day)) for day in (4, 5, 10, 11)]
    actual = evaluate(spark, dates, lambda col: week_end(col.cast("date")))
    assert actual == [
        (march_date(4),),
        (march_date(11),),
        (march_date(11),),
        (march_date(11),),
    ]


def test_clean_name_removes_only_ascii_spaces(spark):
    names = [" T P 1 ", "tp\t1", "TP\u00a01", "  ", "", None]
    expected = ["TP1", "tp\t1", "TP\u00a01", None, None, None]
    assert [name for (name,) in evaluate(spark, names, clean_name)] == expected


def reference_split_csv(line):
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ",":
            fields.append(field or None)
            state, field = "start", ""
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return fields if state == "start" else None


def test_csv_splitting_matches_strict_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('ä," ', repeat=length)
    ]
    lines += ['a,"' + 'x""' * 20_000 + '"', "," * 5_000 + '""', '"' + "y" * 50_000]
    actual = evaluate(
        spark, lines, lambda col: transform(split_csv_fields(col), csv_value)
    )
    assert [fields for (fields,) in actual] == [
        reference_split_csv(line) for line in lines
    ]


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        (part, whole) for whole in (7, 800, 20_000) for part in range(min(whole, 300))
    ]
    pairs.append((10**13 // 800 + 1, 10**13))
    df = create_local_df(spark, pairs, "part bigint, whole bigint")
    actual = rows_of(df.withColumn("pct", percentage(F.col("part"), F.col("whole"))))
    assert actual == sorted(
        (*pair, float(round(100 * Fraction(*pair), 2))) for pair in pairs
    )


def test_row_total_ignores_nulls_across_many_columns(spark):
    column_names = [f"c{i}" for i in range(600)]
    df = create_local_df(
        spark, [[None] + [1] * 599], ", ".join(f"{name} int" for name in column_names)
    )
    assert rows_of(df.select(row_total(column_names).alias("total"))) == [(599,)]
