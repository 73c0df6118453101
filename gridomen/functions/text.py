"""Name normalisation and strict CSV line parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on fields that are kilobytes long.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE = rf"{CSV_FIELD}(?:,{CSV_FIELD})*+"

# Multiline records: match lines that end, both start and end, or only start inside a quoted field.
_QUOTED = r'(?:[^"]++|"")*+'
OPENS_FIELD = rf'\A(?:{CSV_FIELD},)*+"{_QUOTED}\z'
WITHIN_FIELD = rf'\A{_QUOTED}(?:",(?:{CSV_FIELD},)*+"{_QUOTED})?\z'
CLOSES_FIELD = rf'\A{_QUOTED}"(?:,{CSV_FIELD})*+\z'


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def remove_spaces(text: Column | str) -> Column:
    """Remove ASCII spaces, preserving tabs and non-breaking spaces."""
    return replace(text, lit(" "))


def clean_name(name: Column | str) -> Column:
    """Normalise a device name for comparison by removing spaces, returning null if empty.

    The branch is non-nullable, so the optimizer can reduce a null check to the cheap condition.
    """
    return when(ltrim(name) != "", remove_spaces(coalesce(name, lit(""))))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{CSV_LINE}\z"), quoted_fields
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from ``split_csv_fields``, returning null if empty."""
    inner = substring(field, 2, length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))
