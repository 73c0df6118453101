"""SimHash fingerprinting and Hamming radius search, using only built-in DataFrame functions.

See Charikar (2002), "Similarity Estimation Techniques from Rounding Algorithms", and Manku, Jain
and Das Sarma (2007), "Detecting Near-Duplicates for Web Crawling".
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    expr,
    forall,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)

from gridomen.errors import SettingsError
from gridomen.execution import hint_join_by_size
from gridomen.llm.runtime import stored

BITS = 64
MAX_TERM_WEIGHT = 64
BUCKET_ROWS = 1024


def compute_fingerprints(texts: DataFrame, *keys: str, words: int = 5) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of ``text``, grouped by the ``keys`` columns.

    Terms are shingles of ``words`` lower-cased words; a shorter text is a single term. Each occurrence
    adds or subtracts its weight at every bit position according to its hash. The weight is the term's
    byte length, capped, so runs of short stop words count for less than runs of rare words. A bit is
    set if its weighted sum is positive; a tie leaves it unset.

    Texts that are null or have no words produce 0. Null is a valid key. Rows with the same keys are
    aggregated, so duplicate rows produce one row with the same fingerprint. Other columns are ignored.
    """
    if words < 1:
        raise SettingsError("a term needs at least one word")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    tokens = regexp_extract_all(lower(coalesce("text", lit(""))), lit(r"\S+"), 0)
    num_terms = greatest(size("words") - words + 1, lit(1))
    terms = arrays_zip(
        *(F.slice("words", i + 1, num_terms).alias(f"word_{i}") for i in range(words))
    )
    word_cols = [col(f"word_{i}") for i in range(words)]
    term_bytes = sum(coalesce(octet_length(word_col), lit(0)) for word_col in word_cols)
    weighted_hashes = (
        texts.select(*keys, tokens)
        .toDF(*key_aliases, "words")
        .select(*key_aliases, inline_outer(terms))
        .select(
            *key_aliases,
            xxhash64(*word_cols).alias("hash"),
            least(term_bytes, lit(MAX_TERM_WEIGHT)).alias("weight"),
        )
    )
    bit_exprs = [
        f"if(2 * sum((shiftright(hash, {bit}) & 1) * weight) > sum(weight), shiftleft(1L, {bit}), 0)"
        for bit in range(BITS)
    ]
    return (
        weighted_hashes.groupBy(*key_aliases)
        .agg(expr(" | ".join(bit_exprs)))
        .toDF(*keys, "fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def find_near_fingerprint_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Returns one (fingerprint, other, distance) row per pair, with the smaller value first. Nulls are
    dropped and fingerprints are deduplicated, so duplicates are never expanded into pairs.

    The bits are split into blocks, of which at most ``radius`` can differ. One table is keyed by each
    combination of the remaining blocks, equivalent to permuting them to the front. Larger inputs use
    more blocks and therefore longer keys. Skewed buckets are salted to spread them across tasks.
    """
    if not 0 <= radius < BITS // 4:
        raise SettingsError(f"the radius must be from 0 to {BITS // 4 - 1}")
    distinct_fingerprints = stored(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    tables = _block_tables(radius, distinct_fingerprints.count().bit_length())
    masks = _long_array_literal([mask for mask, _ in tables])
    skipped_blocks = array(*(_long_array_literal(blocks) for _, blocks in tables))
    entries = distinct_fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        "table", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )
    skewed_buckets = stored(
        entries.groupBy("table", "key")
        .agg(ceil(count("*") / BUCKET_ROWS).alias("parts"))
        .filter("parts > 1")
    )
    with_salt_counts = entries.join(
        hint_join_by_size(skewed_buckets), ["table", "key"], "left"
    ).fillna({"parts": 1})
    left = with_salt_counts.selectExpr(
        "table", "key", "pmod(xxhash64(fingerprint), parts) AS part", "fingerprint"
    )
    right = with_salt_counts.selectExpr(
        "table",
        "key",
        "explode(sequence(0, parts - 1)) AS part",
        "fingerprint AS other",
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    # Avoid duplicate pairs: a pair that matches on a block this table skips is found in an earlier table.
    is_first_match = forall(
        skipped_blocks[col("table")], lambda block: diff_bits.bitwiseAND(block) != 0
    )
    return (
        left.join(right, ["table", "key", "part"])
        .filter(
            (col("fingerprint") < col("other"))
            & (bit_count(diff_bits) <= radius)
            & is_first_match
        )
        .select("fingerprint", "other", bit_count(diff_bits).alias("distance"))
    )


def summarise_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Aggregate the (doc_id, fingerprint) rows within Hamming distance ``radius`` of each ``fingerprint``.

    ``n_near`` counts the other rows in range. ``first_near_id`` is the minimum id, including the row's own.
    """
    groups = stored(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("rows"), F.min("doc_id").alias("doc_id")
        )
    )
    neighbours = find_near_fingerprint_pairs(groups, radius).selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (centre, fingerprint)"
    )
    return (
        neighbours.join(groups, "fingerprint")
        .selectExpr("centre AS fingerprint", "rows", "doc_id")
        .unionByName(groups)
        .groupBy("fingerprint")
        .agg(
            (F.sum("rows") - 1).alias("n_near"), F.min("doc_id").alias("first_near_id")
        )
    )


def _block_tables(radius: int, key_bits: int) -> list[tuple[int, list[int]]]:
    """Return each table's key mask and the masks of the blocks it skips before its last key block."""
    num_key_blocks = 2
    while BITS * num_key_blocks < key_bits * (num_key_blocks + radius):
        num_key_blocks += 1
    num_blocks = num_key_blocks + radius
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]
    return [
        (
            sum(key_blocks),
            [
                block
                for block in blocks
                if block < key_blocks[-1] and block not in key_blocks
            ],
        )
        for key_blocks in combinations(blocks, num_key_blocks)
    ]


def _long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (BITS - 1) << BITS)).cast("long")


def _long_array_literal(masks: list[int]) -> Column:
    return array(*map(_long_literal, masks)).cast("array<long>")
