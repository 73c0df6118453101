"""Numeric column expressions shared by features and reports."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, log1p, when

# Smaller differences are treated as floating-point error and ignored in comparisons.
TOLERANCE = 1e-9


def box_cox(value: Column, power: float) -> Column:
    """Apply the Box-Cox transform to ``1 + value`` to reduce right skew."""
    return log1p(value) if power == 0 else (F.pow(value + 1, power) - 1) / power


def denoised(value: Column) -> Column:
    """Replace values whose magnitude is below ``TOLERANCE`` with zero."""
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def row_total(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as zero."""
    return expr(_pairwise_sum([f"coalesce(`{name}`, 0)" for name in columns]))


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two decimal places.

    The remainder uses integer arithmetic because floating-point division can hide exact ties.
    """
    remainder = part * 10_000 % total
    basis_points = F.round((part * 10_000 - remainder) / total)
    round_up = (2 * remainder > total) | (
        (2 * remainder == total) & (basis_points % 2 == 1)
    )
    return (basis_points + round_up.cast("int")) / 100


def literal_structs(records: Iterable[Mapping[str, object]], fields: str) -> Column:
    """Build an array of structs that is constant-folded into one literal regardless of length."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{fields}>>")


def _pairwise_sum(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum so the expression tree stays shallow with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_pairwise_sum(terms[:middle])} + {_pairwise_sum(terms[middle:])})"
