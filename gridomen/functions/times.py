"""UTC timestamp and date expressions, independent of the session and system time zones."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    octet_length,
    substring,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# Default format, always accepted: date, time to the second, and an optional UTC offset of up to 18 hours.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
    r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00|)\z"
)
LENGTH_WITHOUT_OFFSET = len("YYYY-MM-DD HH:MM:SS")
SECONDS_PER_DAY = 86_400


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp string, assuming UTC if it has no offset. Return null if invalid.

    Spark's cast validates dates but accepts many looser formats, so the regex is checked first.
    Other strings fall back to the Spark datetime patterns in ``formats``. Each is first tried with
    a zero offset appended, which fails for a matching string only if it specifies a different offset.
    """
    zoned_text = when(_has_no_offset(text), concat(text, lit("Z"))).otherwise(text)
    candidates = [when(text.rlike(TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp"))]
    for pattern in formats:
        candidates.append(
            try_to_timestamp(concat(text, lit(" +00:00")), lit(f"{pattern} XXX"))
        )
        candidates.append(try_to_timestamp(text, lit(pattern)))
    return coalesce(*candidates)


def parse_day(text: Column) -> Column:
    """Return the UTC date of ``parse_time(text)``, avoiding a timestamp cast in most cases.

    For positive offsets, this is the local date, or the previous day if the local time is less than
    the offset. Both are formatted as HH:MM, so they can be compared as bytes.
    """
    local_date = text.try_cast("date")
    raw_bytes = text.cast("binary")
    local_time = substring(raw_bytes, 12, 5)
    offset = substring(raw_bytes, 21, 5)
    utc_date = (
        when(_has_no_offset(text), local_date)
        .when(
            text.contains("+"), date_sub(local_date, (local_time < offset).cast("int"))
        )
        .otherwise(to_utc_date(text.try_cast("timestamp")))
    )
    return when(text.rlike(TIMESTAMP_PATTERN), utc_date)


def parse_timestamp(
    column: Column, dtype: DataType, formats: Sequence[str] = ()
) -> Column:
    """Convert a column of type ``dtype`` to a timestamp, assuming UTC if it has no time zone."""
    if isinstance(dtype, TimestampType):
        return column
    if isinstance(dtype, (TimestampNTZType, DateType)):
        wall_clock = column.cast("timestamp_ntz").cast("string")
        return concat(wall_clock, lit("Z")).try_cast("timestamp")
    return parse_time(column.cast("string"), formats)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string with second precision."""
    since_epoch = unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(day, 6 - weekday(day))


def _has_no_offset(text: Column) -> Column:
    return octet_length(text) == LENGTH_WITHOUT_OFFSET
