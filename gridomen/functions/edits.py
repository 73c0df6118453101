"""Blocking keys for fuzzy joins. Names within edit distance 2 are guaranteed to share a key.

Short names use deletion neighbourhoods: two such names become equal after deleting at most two
characters from each (Bocek, Hunt and Stiller, 2007). These keys stay selective when thousands of
names share a stem, but their count is quadratic in the name length. Long names are therefore
split into three segments, at least one of which is unchanged by two edits (Li et al., 2011).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    flatten,
    floor,
    lit,
    overlay,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
SHORT_LENGTH = 48


def name_index_keys(name: Column) -> Column:
    """Return the blocking keys used to index a correctly spelt name."""
    length = F.length(name)
    segment_keys = _segment_keys(name, length, lit(0))
    return when(length <= SHORT_LENGTH, _deletion_keys(name)).otherwise(segment_keys)


def name_lookup_keys(name: Column) -> Column:
    """Return the blocking keys used to look up a possibly misspelt name."""
    length = F.length(name)
    deltas = sequence(lit(-MAX_EDITS), lit(MAX_EDITS))

    def build_shifted_keys(length_delta: Column) -> Column:
        return flatten(
            transform(
                deltas, lambda shift: _segment_keys(name, length + length_delta, shift)
            )
        )

    segment_keys = flatten(transform(deltas, build_shifted_keys))
    return array_union(
        when(length - MAX_EDITS <= SHORT_LENGTH, _deletion_keys(name)).otherwise(
            array()
        ),
        when(length + MAX_EDITS > SHORT_LENGTH, segment_keys).otherwise(array()),
    )


def _deletion_keys(name: Column) -> Column:
    """Hash each variant of the name with up to two deletions. Deleting past the end is a no-op."""
    past_end = F.length(name) + 1

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, 1)

    def hash_second_deletions(variant: Column, index: Column) -> Column:
        positions = sequence(index + 1, F.length(variant) + 1)
        return transform(
            positions, lambda position: xxhash64(delete_char(variant, position))
        )

    single_deletions = transform(
        sequence(lit(1), past_end), lambda position: delete_char(name, position)
    )
    return array_distinct(flatten(transform(single_deletions, hash_second_deletions)))


def _segment_keys(name: Column, length: Column, shift: Column) -> Column:
    """Hash each segment, using the boundaries for a name of the given ``length`` offset by ``shift``."""
    width = floor(length / SEGMENTS).cast("int")
    return transform(
        sequence(lit(0), lit(SEGMENTS - 1)),
        lambda index: xxhash64(
            length, index, substr(name, index * width + 1 + shift, width)
        ),
    )
