"""Parse raw log text into typed rows and filter them to valid events.

The three cleaning functions differ in how much they parse. Each returns a staged log unchanged.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    when,
)

from gridomen.functions.text import clean_name, empty_to_null
from gridomen.functions.times import parse_day, parse_time, to_utc_date
from gridomen.settings import LEVELS

STAGED_COLUMNS = [
    "src_seq",
    "src_file",
    "meter",
    "lv",
    "mv",
    "event_ts",
    "event_day",
    "code",
]

_MAX_FILE_BOUNDS = 24


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however many downstream filters and joins use it.

    Catalyst inlines a projected expression into every predicate it pushes down, but cannot push
    these through a generator. Parsing dominates the log scan, so repeating it would double the cost.
    """
    return explode(array(expr))


def clean_names(log: DataFrame) -> DataFrame:
    """Normalize device names. Sufficient for jobs that ignore timestamps and codes."""
    if _is_staged(log):
        return log
    return log.withColumns({level: clean_name(level) for level in LEVELS})


def parse_log_dates(log: DataFrame) -> DataFrame:
    """Clean names and codes, and add the UTC date as ``event_day``.

    No rows are dropped. Unparseable timestamp strings are kept in ``unreadable_ts``.
    """
    if _is_staged(log):
        return log
    event_day = evaluate_once(parse_day(col("ts")))
    return _finalise_parsed_log(clean_names(log).withColumn("event_day", event_day))


def parse_log(log: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse like ``parse_log_dates`` and add the UTC timestamp ``event_ts``, at about twice the cost."""
    if _is_staged(log):
        return log
    parsed = clean_names(log).withColumn(
        "event_ts", evaluate_once(parse_time(col("ts"), time_formats))
    )
    return _finalise_parsed_log(parsed.withColumn("event_day", to_utc_date("event_ts")))


def prefilter_since(log: DataFrame, start_date: Column) -> DataFrame:
    """Keep rows on or after ``start_date`` (UTC) without parsing; some earlier rows may also pass.

    Valid timestamp strings sort by their date prefix, which is within one day of the UTC date.
    """
    return log.filter(_prefilter_condition(log, start_date))


def prefilter_since_per_file(
    log: DataFrame, start_days: Mapping[str, int]
) -> DataFrame:
    """Filter like ``prefilter_since`` with an epoch day per file, using literals for Parquet pushdown.

    To keep the predicate small, files are grouped and each group uses its earliest start day.
    """
    files = sorted(start_days, key=start_days.get)
    predicates = (
        col("src_file").isin(*group)
        & _prefilter_condition(log, date_from_unix_date(lit(start_days[group[0]])))
        for group in batched(files, max(1, math.ceil(len(files) / _MAX_FILE_BOUNDS)))
    )
    return log.filter(reduce(operator.or_, predicates, lit(False)))


def find_unparseable_timestamps(parsed: DataFrame) -> DataFrame:
    """Return the source location and raw text of each unparseable timestamp."""
    return parsed.filter("unreadable_ts IS NOT NULL").select(
        "src_seq", "src_file", "unreadable_ts"
    )


def is_event(level: str) -> Column:
    """Check that a row is a valid event at ``level``: its meter, device, day and code are non-null."""
    required_columns = dict.fromkeys(["meter", level, "event_day", "code"])
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def events(parsed: DataFrame, level: str) -> DataFrame:
    """Return the rows that are valid events at ``level``."""
    return parsed.filter(is_event(level))


def _prefilter_condition(log: DataFrame, start_date: Column) -> Column:
    if _is_staged(log):
        return col("event_day") >= start_date
    return col("ts") >= date_sub(start_date, 1).cast("string")


def _is_staged(log: DataFrame) -> bool:
    return "ts" not in log.columns


def _finalise_parsed_log(parsed: DataFrame) -> DataFrame:
    unparseable_ts = when(col("event_day").isNull(), empty_to_null("ts"))
    return parsed.withColumns(
        {"code": empty_to_null("code"), "unreadable_ts": unparseable_ts}
    )
