"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

For each of several hash functions, the Cartesian tree of a text's shingles groups its subsequences
into compact windows that share a min-hash. Each window is matched only with the earliest text that
has the same min-hash, so the number of matches is linear rather than quadratic in the number of
texts sharing a passage. Where enough windows with the same source text overlap, the candidate pair
is verified shingle by shingle.

The earliest text may contain only a fragment of a passage. Passages whose remaining words could still
be part of a duplicate are therefore compared with the other texts that contain their shingles.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from gridomen.errors import SettingsError
from gridomen.execution import fits_broadcast, with_join_hint, hint_join_by_size
from gridomen.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    first_occurrence_mask,
    mix64,
    spans_with_min_coverage,
    segment_ids,
    concat_ranges,
    run_bounds,
    stable_argsort,
)
from gridomen.llm.cartesian import compact_windows
from gridomen.llm.corpus import DistinctTexts, Records, SharedKeys, join_text_results
from gridomen.llm.parcels import Route, group_batches_by_key
from gridomen.llm.runtime import (
    Batches,
    Store,
    map_batches,
    map_texts,
    scratch_space,
    iter_slices,
    stored,
    text_bytes,
)
from gridomen.llm.words import WordSpans
from gridomen.operators.events import evaluate_once

LANE_HOLDERS = 256
BLOCK_BYTES = 2 << 20
TILE_SOURCES = 2048
PASS_HOLDERS = 1 << 25

_RANK_COLUMNS = ["first_id", "tie", "text_id"]
_FAMILY_KEYS = ["source", "lanes"]
_ABSENT, _SEVERAL = -1, -2
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_TOKEN_BYTES = 4
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity thresholds and MinHash settings for duplicate passage detection.

    Two passages of at least ``min_words`` words are duplicates if their shingles, matched in order,
    reach a Jaccard similarity of ``threshold``. A pair is compared if ``agreeing`` of ``hashes``
    min-hashes are equal. With the defaults, recall is 99% at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise SettingsError(
                "a passage must hold at least one shingle of at least one word"
            )
        if not (0 < self.threshold <= 1 and 1 <= self.agreeing <= self.hashes):
            raise SettingsError(
                "the threshold and the share of agreeing hashes must be in (0, 1]"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_common(self) -> int:
        """The minimum number of shingles a duplicate shares with its source."""
        return math.ceil(self.threshold * self.width - _ROUNDING_TOLERANCE)


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed_words`` and ``removed``.

    Each passage is kept in the document with the smallest id. Words are split on ASCII whitespace and
    compared by hash after lowercasing A-Z. ``removed`` contains half-open spans of word indices.
    Exact duplicates are always found. Near duplicates are searched for in all earlier texts, provided
    that enough of their min-hashes are shared. Passages repeated only within one document are kept.

    Null and short texts are unchanged. A later exact copy of a text with at least ``min_words`` words
    becomes empty. Duplicate rows get the same result. Ties between different texts with the same id
    are broken by a hash of the text, and null ids sort last.
    """
    spark = documents.sparkSession
    with scratch_space(spark) as store:
        texts, suspects, shared_shingles = _find_candidates_and_shingles(
            documents, search, store
        )
        verified = store(
            _verified(_explode_candidate_passages(suspects), suspects, search)
        )
        spans = store(
            _select_inexact_spans(verified).unionByName(
                _find_missed_exact_repeats(suspects, verified, search)
            )
        )
        spans = _add_repeats_from_other_sources(
            spans, shared_shingles, suspects, search, store
        )
        removals = stored(
            texts.join(_spans_per_text(spans), "text_id", "left").where(
                "copies > 1 OR spans IS NOT NULL"
            )
        )
    is_copy = col("copies").isNotNull() & ~col("document.doc_id").eqNullSafe(
        col("first_id")
    )
    removal_result = map_texts(
        spark,
        partial(_remove_spans, search),
        f"struct<text: binary, n_words: long, n_removed_words: long, removed: {_SPANS_TYPE}>",
        text_bytes("document.text"),
        coalesce("spans", array()),
        is_copy,
    )
    text = coalesce(col("cut.text").cast("string"), "document.text")
    document = col("document").withField("text", text)
    for name in "n_words", "n_removed_words", "removed":
        document = document.withField(name, col("cut")[name])
    deduplicated = join_text_results(documents, removals).select(
        "document", evaluate_once(removal_result).alias("cut")
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def deduplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input columns and dropping documents it empties.

    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    deduplicated = remove_repeated_passages(
        documents.select("doc_id", "text", struct("*").alias("row")), search
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = char_length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_removed_words") > 0, length).otherwise(col("row.n_chars")),
        )
    return (
        deduplicated.where("n_removed_words < greatest(n_words, 1)")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_candidates_and_shingles(
    documents: DataFrame, search: PassageSearchConfig, store: Store
) -> tuple[DataFrame, ...]:
    """Materialize the distinct text ids, the candidate texts (``suspects``) and their shared shingles.

    Both texts in a duplicate pair are candidates, so only candidates' shingles are counted. Each
    intermediate copy of the text data is released as soon as its keys have been counted.
    """
    spark = documents.sparkSession
    with scratch_space(spark) as store_candidates:
        with scratch_space(spark) as store_corpus:
            texts = DistinctTexts(documents, store_corpus)
            suspects = store(
                texts.with_shared_keys(
                    partial(_minhash_signatures, search),
                    partial(_join_intervals, search),
                    f"text_id long, first_id long, tie long, tokens binary, shared {_SPANS_TYPE},"
                    " candidates array<struct<start: long, end: long, source: long,"
                    " source_start: long, source_end: long, shift: long>>",
                )
            )
            texts = texts.only(suspects, store_candidates)
        shared_shingles = texts.with_shared_keys(
            partial(_labelled_shingles, search),
            partial(_shared_shingles, search),
            "text_id long, first_id long, tie long, shingles"
            " array<struct<position: long, key: long, holders: long, source: long, place: long, run: long>>",
        )
        return (
            store(texts.table.select("text_id", "digest", "first_id", "copies")),
            suspects,
            store(shared_shingles),
        )


class _Sketch:
    """Shingles and compact windows for a batch of texts, concatenated with a separator between texts."""

    def __init__(self, batch: pa.RecordBatch, search: PassageSearchConfig) -> None:
        words = WordSpans(batch["text"], fold_case=True)
        shingles, self.counts = words.shingles(search.shingle_words)
        self.bounds = lengths_to_offsets(self.counts + 1) + 1
        self.shingles = np.zeros(self.bounds[-1], np.int64)
        self.shingles[concat_ranges(self.bounds[:-1], self.counts)] = shingles
        self.tokens = self.shingles.astype(np.uint32)
        self.ties = np.add.reduceat(self.shingles, self.bounds[:-1] - 1) & 0xFFFF
        gaps = concat_ranges(
            self.bounds - 1,
            np.append(1 + self.counts * (words.counts < search.min_words), 1),
        )
        windows_per_hash = []
        for salt in mix64(np.arange(1, search.hashes + 1)):
            values = self.tokens * (salt | 1).astype(np.uint32) | 1
            values[gaps] = 0
            windows = compact_windows(values, search.width)
            windows_per_hash.append(
                (
                    self.shingles[windows.centre] + salt,
                    windows.centre,
                    *windows.starts(search.width),
                )
            )
        self.keys, self.centres, self.firsts, self.lasts = map(
            np.concatenate, zip(*windows_per_hash)
        )
        self.owner = self.text_at(self.centres)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _minhash_signatures(search: PassageSearchConfig, batch: pa.RecordBatch) -> Records:
    """Return each text's min-hashes, with labels that sort the earliest occurrence first."""
    sketch = _Sketch(batch, search)
    is_first = first_occurrence_mask(sketch.keys, sketch.owner)
    text_idx = sketch.owner[is_first]
    return (
        sketch.keys[is_first],
        batch["first_id"].to_numpy()[text_idx],
        sketch.ties[text_idx],
        batch["text_id"].to_numpy()[text_idx],
        sketch.centres[is_first] - sketch.bounds[text_idx],
    )


def _join_intervals(
    search: PassageSearchConfig, batch: pa.RecordBatch, shared: SharedKeys
) -> Batches:
    """Yield texts in which enough shared windows overlap, along with their candidate passages.

    The ``shared`` column lists the start positions of subsequences whose min-hashes all occur in other texts.
    """
    sketch = _Sketch(batch, search)
    window_idx, key_idx = shared.find(sketch.keys)
    firsts = sketch.firsts[window_idx]
    lasts = sketch.lasts[window_idx]
    window_text_idx = sketch.owner[window_idx]
    candidate_idx = np.unique(
        sketch.text_at(spans_with_min_coverage(firsts, lasts, search.agreeing)[0])
    )
    if not len(candidate_idx):
        return

    def group_spans_by_text(
        starts: np.ndarray, ends: np.ndarray, **extra_fields: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(starts, kind="stable")
        text_idx = sketch.text_at(starts[order])
        fields = {
            "start": starts[order] - sketch.bounds[text_idx],
            "end": ends[order] - sketch.bounds[text_idx],
        }
        fields |= {name: values[order] for name, values in extra_fields.items()}
        return _build_struct_lists(
            np.append(np.searchsorted(text_idx, candidate_idx), len(text_idx)), **fields
        )

    *_, source, source_centre = (label[key_idx] for label in shared.labels)
    shift = source_centre - (
        sketch.centres[window_idx] - sketch.bounds[window_text_idx]
    )
    from_other_text = source != batch["text_id"].to_numpy()[window_text_idx]
    sources, source_idx = np.unique(source[from_other_text], return_inverse=True)
    # Offset each source's windows into a disjoint range so that one sweep merges the intervals of all sources.
    stride = sketch.bounds[-1] + search.width
    offset_firsts, offset_lasts = (
        source_idx * stride + edge[from_other_text] for edge in (firsts, lasts)
    )
    starts, ends = spans_with_min_coverage(offset_firsts, offset_lasts, search.agreeing)
    starts, ends = spans_with_min_coverage(starts, ends + search.width - 1)
    passage_idx = np.searchsorted(starts, offset_lasts) - 1
    in_passage = offset_firsts <= np.append(ends, 0)[passage_idx] - search.width
    passage_idx = passage_idx[in_passage]
    shift = shift[from_other_text][in_passage]
    order = np.lexsort((shift, passage_idx))
    runs = run_bounds(passage_idx[order])
    shift = shift[order]
    source_idx, starts, ends = starts // stride, starts % stride, ends % stride
    text_offsets = sketch.bounds[sketch.text_at(starts)]
    yield pa.record_batch(
        {
            "text_id": batch["text_id"].take(candidate_idx),
            "first_id": batch["first_id"].take(candidate_idx),
            "tie": sketch.ties[candidate_idx],
            "tokens": [
                sketch.tokens[sketch.bounds[i] : sketch.bounds[i + 1] - 1].tobytes()
                for i in candidate_idx
            ],
            "shared": group_spans_by_text(
                *spans_with_min_coverage(firsts, lasts, search.hashes)
            ),
            "candidates": group_spans_by_text(
                starts,
                ends,
                source=sources[source_idx],
                source_start=np.maximum(
                    starts - text_offsets + shift[runs[:-1]] - search.width, 0
                ),
                source_end=ends - text_offsets + shift[runs[1:] - 1] + search.width,
                shift=shift[(runs[:-1] + runs[1:]) // 2],
            ),
        }
    )


def _token_slice_sql(start: str, end: str) -> str:
    return f"substring(tokens, {_TOKEN_BYTES} * {start} + 1, {_TOKEN_BYTES} * ({end} - {start}))"


def _explode_candidate_passages(suspects: DataFrame) -> DataFrame:
    return suspects.selectExpr(
        "text_id",
        f"inline(transform(candidates, c -> struct(c, {_token_slice_sql('c.start', 'c.end')} AS passage)))",
    ).select("text_id", "passage", "c.*")


def _select_inexact_spans(verified: DataFrame) -> DataFrame:
    return verified.where("NOT verbatim").select("text_id", "start", "end")


def _verified(
    passages: DataFrame, suspects: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return word spans that duplicate their source, plus ``verbatim`` rows marking where exact duplicates start."""
    pairs = passages.join(
        suspects.selectExpr("text_id AS source", "tokens"), "source"
    ).selectExpr(
        "text_id",
        "start",
        "start + shift - source_start AS shift",
        f"octet_length(passage) div {_TOKEN_BYTES} AS length",
        f"concat(passage, {_token_slice_sql('source_start', 'source_end')}) AS tokens",
    )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["tokens"]):
                yield _verify_passage_pairs(batch[row_slice], search)

    return map_batches(
        pairs, verify_batches, "text_id long, start long, end long, verbatim boolean"
    )


def _verify_passage_pairs(
    pairs: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Align each passage with its source and check the similarity of spans of any length between two matches."""
    tokens, bounds = _unpack_tokens(pairs["tokens"])
    lengths = pairs["length"].to_numpy()
    passage_pos = concat_ranges(bounds[:-1], lengths)
    source_pos = concat_ranges(bounds[:-1] + lengths, np.diff(bounds) - lengths)
    pair_idx = segment_ids(lengths)

    low = (bounds[:-1] + lengths)[pair_idx]
    high = bounds[1:][pair_idx]
    expected_pos = passage_pos + (lengths + pairs["shift"].to_numpy())[pair_idx]
    match = _nearest(
        _build_token_index(tokens[source_pos], source_pos),
        tokens[passage_pos],
        expected_pos,
        low,
        high,
    )
    is_matched = (match >= low) & (match < high)
    passage_pos = passage_pos[is_matched]
    match = match[is_matched]
    pair_idx = pair_idx[is_matched]

    chain_ids = _assign_chain_ids(match, pair_idx)
    last = np.searchsorted(passage_pos, passage_pos + search.width - 1)
    first = np.flatnonzero(np.append(chain_ids, -1)[last] == chain_ids)
    last = last[first]
    intersection = last - first + 1
    union = (
        passage_pos[last]
        - passage_pos[first]
        + match[last]
        - match[first]
        + 2
        - intersection
    )
    is_exact = intersection == union
    spans = _find_similar_spans(
        passage_pos, match, chain_ids, search.width, search.threshold
    )
    verbatim = spans_with_min_coverage(
        passage_pos[first[is_exact]], passage_pos[first[is_exact]] + 1
    )
    starts = np.concatenate((spans[0], verbatim[0]))
    ends = np.concatenate((spans[1] + search.shingle_words - 1, verbatim[1]))
    pair_idx = np.searchsorted(bounds, starts, "right") - 1
    text_offsets = (bounds[:-1] - pairs["start"].to_numpy())[pair_idx]
    return pa.record_batch(
        {
            "text_id": pairs["text_id"].take(pair_idx),
            "start": starts - text_offsets,
            "end": ends - text_offsets,
            "verbatim": np.arange(len(starts)) >= len(spans[0]),
        }
    )


def _build_token_index(tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.sort(np.append(tokens << 31 | places, [-1, np.iinfo(np.int64).max]))


def _nearest(
    index: np.ndarray,
    tokens: np.ndarray,
    expected: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return each token's position in [low, high) closest to ``expected``, or an out-of-range value if absent."""
    key_prefix = tokens << 31
    expected = np.clip(expected, low, high - 1)
    after = np.searchsorted(index, key_prefix | expected)
    before, after = (index[idx] - key_prefix for idx in (after - 1, after))
    return np.where(
        (before < low) | ((after < high) & (after - expected <= expected - before)),
        after,
        before,
    )


def _assign_chain_ids(match: np.ndarray, pair_idx: np.ndarray) -> np.ndarray:
    """Assign an id to each chain: a run of matches in the same order on both sides of a pair."""
    is_chain_start = np.ones(len(match), bool)
    is_chain_start[1:] = (match[1:] <= match[:-1]) | (pair_idx[1:] != pair_idx[:-1])
    return np.cumsum(is_chain_start)


def _find_similar_spans(
    positions: np.ndarray,
    match: np.ndarray,
    chain_ids: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Return the merged spans of ``positions`` that reach ``min_length`` and ``threshold`` within one chain.

    Between two matches, intersection - threshold * union equals the increase in ``score`` plus 1 - threshold.
    The suffix maximum of ``score`` therefore determines how far a span can extend from each match.
    """
    if not len(positions):
        return positions, positions
    # Extending a span along a contiguous run of matches never lowers its score, so only run endpoints are needed.
    runs = run_bounds(
        positions - np.arange(len(positions)), positions - match, chain_ids
    )
    endpoints = np.column_stack((runs[:-1], runs[1:] - 1)).ravel()
    positions, match, chain_ids = (
        positions[endpoints],
        match[endpoints],
        chain_ids[endpoints],
    )
    bounds = run_bounds(chain_ids)
    chain_starts, chain_ids = bounds[:-1], segment_ids(np.diff(bounds))
    endpoints, covered = (
        values - values[chain_starts][chain_ids]
        for values in (endpoints, positions + match)
    )
    score = endpoints - threshold * (covered - endpoints)
    # Shift each chain's scores below those of all earlier chains so that no span crosses a chain boundary.
    high, low = (
        ufunc.reduceat(score, chain_starts) for ufunc in (np.maximum, np.minimum)
    )
    score -= (low + np.cumsum(high - low + 2))[chain_ids]
    suffix_max = np.maximum.accumulate(score[::-1])
    last = (
        len(positions)
        - 1
        - np.searchsorted(suffix_max, score - (1 - threshold) - _ROUNDING_TOLERANCE)
    )
    is_long_enough = positions[last] - positions + 1 >= min_length
    return spans_with_min_coverage(
        positions[is_long_enough], positions[last[is_long_enough]] + 1
    )


def _find_missed_exact_repeats(
    suspects: DataFrame, verified: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find exact duplicates that were missed because an even earlier text contains only part of them.

    The windows of such a duplicate point to that text instead of the true source. All of its min-hashes
    are still shared, so only unresolved subsequences with fully shared min-hashes need to be compared.
    Each one is kept in the earliest text that contains it and removed from the others.
    """

    def find_first_occurrences(batches: Batches) -> Batches:
        for batch, _, text_idx, _, keys in _iter_unresolved_subsequences(
            batches, search.width
        ):
            sort_keys = batch.select(["first_id", "tie", "text_id"])
            rank = np.argsort(
                np.lexsort(
                    [column.to_numpy() for column in reversed(sort_keys.columns)]
                )
            )
            order = np.lexsort((rank[text_idx], keys))
            earliest = order[run_bounds(keys[order])[:-1]]
            yield sort_keys.take(text_idx[earliest]).append_column(
                "key", keys[earliest]
            )

    def find_duplicate_spans(batches: Batches) -> Batches:
        for batch, bounds, text_idx, starts, keys in _iter_unresolved_subsequences(
            batches, search.width
        ):
            owner_idx = segment_ids(
                batch["owned"].value_lengths().fill_null(0).to_numpy()
            )
            is_duplicate = ~np.isin(
                keys + text_idx * GOLDEN_GAMMA,
                batch["owned"].flatten().to_numpy() + owner_idx * GOLDEN_GAMMA,
            )
            starts, ends = spans_with_min_coverage(
                starts[is_duplicate], starts[is_duplicate] + 1
            )
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            spans = {
                "start": starts - bounds[text_idx],
                "end": ends - bounds[text_idx] + search.min_words - 1,
            }
            yield pa.record_batch({"text_id": batch["text_id"].take(text_idx), **spans})

    texts = _with_spans(
        suspects.where("size(shared) > 0").drop("candidates"),
        verified.where("verbatim"),
    )
    first_occurrences = (
        map_batches(
            texts,
            find_first_occurrences,
            "first_id long, tie long, text_id long, key long",
        )
        .groupBy("key")
        .agg(F.min(struct("first_id", "tie", "text_id"))["text_id"].alias("text_id"))
        .groupBy("text_id")
        .agg(collect_list("key").alias("owned"))
    )
    return map_batches(
        texts.join(first_occurrences, "text_id", "left"),
        find_duplicate_spans,
        "text_id long, start long, end long",
    )


def _iter_unresolved_subsequences(batches: Batches, width: int) -> Iterator[tuple]:
    """Yield each slice's rows and token bounds, and the text index, start and hash of its unresolved subsequences."""
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["tokens"])
    ):
        tokens, bounds = _unpack_tokens(batch["tokens"])
        is_unresolved = np.zeros(len(tokens), bool)
        for name, value in ("shared", True), ("spans", False):
            starts, ends = _flatten_spans(batch[name], bounds)
            is_unresolved[concat_ranges(starts, ends - starts)] = value
        starts = np.flatnonzero(is_unresolved)
        keys = np.zeros(len(starts), np.int64)
        for offset in range(width):
            keys = keys * GOLDEN_GAMMA + tokens[starts + offset]
        yield batch, bounds, np.searchsorted(
            bounds, starts, "right"
        ) - 1, starts, mix64(keys)


def _add_repeats_from_other_sources(
    spans: DataFrame,
    held: DataFrame,
    suspects: DataFrame,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    """Extend ``spans`` with duplicates whose source is not the earliest text containing their min-hashes.

    Unresolved passages are first compared with the earliest text containing each probe shingle, which
    resolves most of a near-duplicate cluster. The rest are compared with all earlier texts containing a probe.
    """
    texts, probes = held, None
    for find_duplicates in _match_earliest_sources, partial(
        _match_earlier_sources, held
    ):
        if probes is not None:
            texts = held.join(
                hint_join_by_size(store(probes.select("text_id").distinct())),
                "text_id",
                "semi",
            )
        probes = store(
            map_batches(
                _with_spans(texts, spans),
                partial(_select_probes, search, LANE_HOLDERS),
                "text_id long, first_id long, tie long, start long, end long,"
                " position long, key long, holders long, source long, place long, lanes long",
            )
        )
        if probes.isEmpty():
            break
        spans = spans.unionByName(find_duplicates(probes, suspects, search, store))
    return spans


def _extract_shingles(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each shingle's hash, text index and position, and each text's tie-breaker (as in ``_Sketch``)."""
    keys, counts = WordSpans(batch["text"], fold_case=True).shingles(
        search.shingle_words
    )
    return (
        keys,
        segment_ids(counts),
        concat_ranges(0, counts),
        np.diff(lengths_to_offsets(keys)[lengths_to_offsets(counts)]) & 0xFFFF,
    )


def _labelled_shingles(search: PassageSearchConfig, batch: pa.RecordBatch) -> Records:
    """Return each text's distinct shingles, labelled as in ``_minhash_signatures``."""
    keys, text_idx, positions, tie_breakers = _extract_shingles(batch, search)
    is_first = first_occurrence_mask(keys, text_idx)
    labels = batch["first_id"].to_numpy(), tie_breakers, batch["text_id"].to_numpy()
    return (
        keys[is_first],
        *(label[text_idx[is_first]] for label in labels),
        positions[is_first],
    )


def _shared_shingles(
    search: PassageSearchConfig, batch: pa.RecordBatch, shared: SharedKeys
) -> Batches:
    """Yield each text's shared shingles with their document frequency, earliest source and position in it.

    Both sides of a duplicate lie in runs made up mostly of shared shingles, so shingles outside such runs
    are dropped. ``run`` is a hash of the whole run: texts with the same hash are interchangeable as sources.
    """
    keys, text_idx, positions, tie_breakers = _extract_shingles(batch, search)
    shingle_idx, key_idx = shared.find(keys)
    starts, ends = _find_similar_spans(
        shingle_idx,
        np.arange(len(shingle_idx)),
        text_idx[shingle_idx],
        search.least_common,
        search.threshold,
    )
    if not len(starts):
        return
    firsts, stops = np.searchsorted(shingle_idx, (starts, ends))
    shingle_idx, key_idx = (
        values[concat_ranges(firsts, stops - firsts)]
        for values in (shingle_idx, key_idx)
    )
    # Adjacent spans were merged even across text boundaries, so split them by text again.
    runs = run_bounds(segment_ids(stops - firsts), text_idx[shingle_idx])
    run, firsts = segment_ids(np.diff(runs)), runs[:-1]
    run = np.add.reduceat(
        mix64(
            keys[shingle_idx] + (shingle_idx - shingle_idx[firsts][run]) * GOLDEN_GAMMA
        ),
        firsts,
    )[run]
    bounds = run_bounds(text_idx[shingle_idx])
    row_idx = text_idx[shingle_idx][bounds[:-1]]
    *_, source, source_pos = (label[key_idx] for label in shared.labels)
    fields = {
        "position": positions[shingle_idx],
        "key": keys[shingle_idx],
        "holders": shared.counts[key_idx],
    }
    shingles = _build_struct_lists(
        bounds, **fields, source=source, place=source_pos, run=run
    )
    ids = {name: batch[name].take(row_idx) for name in ("text_id", "first_id")}
    yield pa.record_batch({**ids, "tie": tie_breakers[row_idx], "shingles": shingles})


def _select_probes(
    search: PassageSearchConfig, lane_holders: int, batches: Batches
) -> Batches:
    """Yield probe shingles for unresolved passages. Any source that would remove more words contains a probe.

    A passage is unresolved if it has words remaining and would be a duplicate if a single source contained
    all of its shingles that occur in earlier texts. This excludes a frequent line surrounded by new text.
    """
    for batch in batches:
        shingles = pa.RecordBatch.from_struct_array(
            batch["shingles"].flatten()
        ).drop_columns("run")
        position, key, doc_freqs, source, _ = (
            column.to_numpy() for column in shingles.columns
        )
        counts = batch["shingles"].value_lengths().to_numpy()
        text_idx = segment_ids(counts)
        offsets = lengths_to_offsets(
            position[np.cumsum(counts) - 1] + search.shingle_words + 1
        )
        seen_idx = np.flatnonzero(source != batch["text_id"].to_numpy()[text_idx])
        seen_pos = offsets[text_idx[seen_idx]] + position[seen_idx]
        is_retained = np.ones(offsets[-1], bool)
        starts, ends = spans_with_min_coverage(*_flatten_spans(batch["spans"], offsets))
        is_retained[concat_ranges(starts, ends - starts)] = False
        retained_cumsum = lengths_to_offsets(is_retained)
        starts, ends = _find_similar_spans(
            seen_pos,
            np.arange(len(seen_pos)),
            text_idx[seen_idx],
            search.width,
            search.threshold,
        )
        is_unresolved = (
            retained_cumsum[ends + search.shingle_words - 1] > retained_cumsum[starts]
        )
        has_retained_word = (
            retained_cumsum[seen_pos + search.shingle_words] > retained_cumsum[seen_pos]
        )
        is_probe = np.zeros(len(seen_pos), bool)
        for start, end in zip(starts[is_unresolved], ends[is_unresolved]):
            span = slice(*np.searchsorted(seen_pos, (start, end)))
            costs = doc_freqs[seen_idx[span]]
            is_probe[span] = _rarest_shingle_mask(seen_pos[span] - start, costs, search)
            # Unless they lie between removed words, remaining words can only be removed by matching
            # a shingle that contains one of them.
            removed_pos = np.flatnonzero(
                ~is_retained[start : end + search.shingle_words - 1]
            )
            if (np.diff(removed_pos) == 1).all() and costs[
                has_retained_word[span]
            ].sum() < costs[is_probe[span]].sum():
                is_probe[span] = has_retained_word[span]
        rows, passage_idx = (
            seen_idx[is_probe],
            np.searchsorted(starts, seen_pos[is_probe], "right") - 1,
        )
        is_first = first_occurrence_mask(key[rows], passage_idx)
        rows, passage_idx = rows[is_first], passage_idx[is_first]
        probe_text_idx = text_idx[rows]
        yield pa.record_batch(
            {
                name: batch[name].take(probe_text_idx)
                for name in ("text_id", "first_id", "tie")
            }
            | {
                "start": starts[passage_idx] - offsets[probe_text_idx],
                "end": ends[passage_idx] - offsets[probe_text_idx],
            }
            | {name: shingles[name].take(rows) for name in shingles.schema.names}
            | {"lanes": _salt_bucket_counts(doc_freqs[rows], lane_holders)}
        )


def _salt_bucket_counts(holders: np.ndarray, lane_holders: int) -> np.ndarray:
    """Return the number of salt buckets for each shingle's document frequency, rounded up to a power of two."""
    return np.int64(1) << np.frexp((holders - 1) // lane_holders)[1]


def _rarest_shingle_mask(
    positions: np.ndarray, holders: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Mark the ``max_missing + 1`` rarest shingles in each minimum-length window (prefix filtering).

    Every duplicate has a segment shorter than ``2 * width`` of which the source contains at least a
    ``threshold`` fraction. In either the first or the last window of that segment, at most ``max_missing``
    shingles are missing from the source.
    """
    max_missing = int(
        2 * search.width * (1 - search.threshold) / (2 - search.threshold)
        + _ROUNDING_TOLERANCE
    )
    costs = np.zeros(positions[-1] + 1, np.int64)
    costs[positions] = holders
    ranks = np.argsort(np.argsort(costs, kind="stable"))
    is_selected = np.zeros(len(ranks), bool)
    is_selected[
        np.sort(sliding_window_view(ranks, search.width))[:, : max_missing + 1]
    ] = True
    return is_selected[ranks[positions]]


def _with_passage(spans: DataFrame, suspects: DataFrame) -> DataFrame:
    with_tokens = spans.join(suspects.select("text_id", "tokens"), "text_id")
    return with_tokens.withColumn(
        "passage", expr(_token_slice_sql("start", "end"))
    ).drop("tokens")


def _match_earliest_sources(
    probes: DataFrame, suspects: DataFrame, search: PassageSearchConfig, store: Store
) -> DataFrame:
    """Find spans of unresolved passages that duplicate the earliest text containing each probe."""
    search_radius = ceil((col("end") - col("start")) / search.threshold)
    pairs = probes.groupBy("text_id", "start", "end", "source").agg(
        greatest(F.min("place") - search_radius, lit(0)).alias("source_start"),
        (F.max("place") + search_radius).alias("source_end"),
        expr("min_by(place - position, position)").alias("shift"),
    )
    return store(
        _select_inexact_spans(
            _verified(_with_passage(pairs, suspects), suspects, search)
        ).distinct()
    )


def _match_earlier_sources(
    held: DataFrame,
    probes: DataFrame,
    suspects: DataFrame,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    """Find spans of unresolved passages that duplicate any earlier text containing one of their probes.

    There are too many pairs to materialize, so similar passages are grouped into blocks, and a source is
    sent once to each block that probes one of its shingles. If this replication would take much more space
    than the posting lists themselves, the blocks are processed in several passes. Identical runs are
    deduplicated to the earliest, and the postings of frequent shingles are salted to limit skew.

    A family is a set of shingles with the same earliest source and salt bucket count (``lanes``). Near
    duplicates share hundreds of shingles but few families, so blocks are joined to their sources by family.
    """
    spark = held.sparkSession
    rank = struct(*_RANK_COLUMNS)
    with scratch_space(spark) as store_temp:
        blocks = store_temp(_assign_blocks(probes, suspects, store_temp))
        block_probes = store_temp(
            blocks.select("block", rank.alias("rank"), inline("shingles"))
            .groupBy("block", *_FAMILY_KEYS)
            .agg(
                F.max("rank").alias("latest"),
                collect_set("key").alias("asked"),
                avg("holders").alias("holders"),
            )
        )
        posting_count = size("asked") * col("holders")
        families = store_temp(
            block_probes.groupBy(*_FAMILY_KEYS).agg(
                F.max(posting_count).alias("once"), F.sum(posting_count).alias("in_all")
            )
        )
        base_count, replicated_count = families.agg(
            F.sum("once"), F.sum("in_all")
        ).first()
        n_passes = math.ceil(replicated_count / max(base_count, PASS_HOLDERS))
        schema = (
            "first_id long, tie long, text_id long, source long, lanes long, run long"
        )
        postings = (
            map_batches(
                held,
                partial(_family_position_ranges, LANE_HOLDERS),
                f"{schema}, keys array<long>, places array<int>",
            )
            .join(
                hint_join_by_size(families.select(*_FAMILY_KEYS)), _FAMILY_KEYS, "semi"
            )
            .groupBy(*_FAMILY_KEYS, "run")
            .agg(
                min_by(struct(rank.alias("holder"), "keys", "places"), rank).alias(
                    "first"
                )
            )
            .select(*_FAMILY_KEYS, pmod("run", "lanes").alias("lane"), "first.*")
        )
        postings, pass_results = store_temp(postings) if n_passes > 1 else postings, []
        schema = "block long, text_id long, places array<struct<key: long, place: long, last_place: long>>"
        for pass_idx in range(n_passes):
            candidate_sources = (
                block_probes.where(pmod(xxhash64("block"), lit(n_passes)) == pass_idx)
                .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
                .join(postings.hint("merge"), [*_FAMILY_KEYS, "lane"])
                .where("holder < latest")
                .select("block", "holder.text_id", "asked", "keys", "places")
            )
            sources = (
                map_batches(candidate_sources, _filter_requested_positions, schema)
                .groupBy("block", "text_id")
                .agg(flatten(collect_list("places")).alias("places"))
            )
            with scratch_space(spark) as store_pass:
                pass_results.append(
                    store(
                        _compared_in_tiles(
                            blocks, store_pass(sources), suspects, search, store_pass
                        )
                    )
                )
    return reduce(DataFrame.unionByName, pass_results)


def _family_position_ranges(lane_holders: int, batches: Batches) -> Batches:
    """Yield the first and last position of each shingle, grouped by text, run and family."""
    for batch in batches:
        key, position, doc_freqs, source, run = _flatten_struct_fields(
            batch["shingles"], "key", "position", "holders", "source", "run"
        )
        text_idx, bucket_counts = segment_ids(
            batch["shingles"].value_lengths().to_numpy()
        ), _salt_bucket_counts(doc_freqs, lane_holders)
        group_ids, _ = pd.factorize(
            mix64(mix64(run + text_idx) + source) + bucket_counts
        )
        selected_idx = np.flatnonzero(
            first_occurrence_mask(key, group_ids)
            | first_occurrence_mask(key[::-1], group_ids[::-1])[::-1]
        )
        selected_idx = selected_idx[stable_argsort(group_ids[selected_idx])]
        bounds = run_bounds(group_ids[selected_idx])
        first_idx = selected_idx[bounds[:-1]]
        list_columns = {
            "keys": key[selected_idx],
            "places": position[selected_idx].astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(text_idx[first_idx]) for name in _RANK_COLUMNS}
            | {
                "source": source[first_idx],
                "lanes": bucket_counts[first_idx],
                "run": run[first_idx],
            }
            | {
                name: pa.ListArray.from_arrays(bounds, values)
                for name, values in list_columns.items()
            }
        )


def _filter_requested_positions(batches: Batches) -> Batches:
    """Keep only the source positions of shingles that the block probes, dropping rows with no match."""
    for batch in batches:
        probe_keys, keys, positions = (
            batch[name].flatten().to_numpy() for name in ("asked", "keys", "places")
        )
        probe_rows, key_rows = (
            segment_ids(batch[name].value_lengths().to_numpy())
            for name in ("asked", "keys")
        )
        is_requested = (
            pd.Series(keys + key_rows * GOLDEN_GAMMA, copy=False)
            .isin(probe_keys + probe_rows * GOLDEN_GAMMA)
            .to_numpy()
        )
        key_rows = key_rows[is_requested]
        positions = positions[is_requested].astype(np.int64)
        bounds = run_bounds(key_rows)
        pairs = batch.select(["block", "text_id"]).take(key_rows[bounds[:-1]])
        yield pairs.append_column(
            "places",
            _build_struct_lists(
                bounds, key=keys[is_requested], place=positions, last_place=positions
            ),
        )


def _assign_blocks(probes: DataFrame, suspects: DataFrame, store: Store) -> DataFrame:
    """Assign each unresolved passage, with its probes, to a ``block`` of passages likely to share sources.

    Passages are bucketed by the log2 document frequency of their most frequent probe. Oversized blocks are
    split by that probe's earliest source, then by passage id. Blocks are split only on size, because each
    additional block needs another copy of its sources.
    """
    spans = store(
        probes.groupBy(*_RANK_COLUMNS, "start", "end").agg(
            collect_list(struct("key", "position", "holders", *_FAMILY_KEYS)).alias(
                "shingles"
            ),
            F.max(struct("holders", "source")).alias("commonest"),
        )
    ).withColumn("block", floor(log2("commonest.holders")))
    size_bytes = F.sum(col("end") - col("start")) * _TOKEN_BYTES
    for max_bytes, split_columns in (BLOCK_BYTES / 2, ["commonest.source"]), (
        BLOCK_BYTES,
        ["text_id", "start"],
    ):
        split_counts = store(
            spans.groupBy("block").agg(ceil(size_bytes / max_bytes).alias("pieces"))
        )
        sub_block = xxhash64("block", pmod(xxhash64(*split_columns), col("pieces")))
        spans = (
            spans.join(hint_join_by_size(split_counts), "block")
            .withColumn("block", sub_block)
            .drop("pieces")
        )
    return _with_passage(spans, suspects).select(
        "block", *_RANK_COLUMNS, "start", "passage", "shingles"
    )


def _compared_in_tiles(
    blocks: DataFrame,
    sources: DataFrame,
    suspects: DataFrame,
    search: PassageSearchConfig,
    store: Store,
) -> DataFrame:
    """Return duplicate word spans. Each task keeps one block in memory and streams a subset of its sources."""

    def compare_tiles(batches: Batches) -> Batches:
        for _, tile in group_batches_by_key(batches):
            for is_source, rows in group_batches_by_key(tile, "is_source"):
                if not is_source:
                    block = _PassageBlock(pa.concat_batches(list(rows)), search)
                    continue
                for batch in rows:
                    block.meet(batch)
                yield block.repeats()

    tile_counts = store(
        sources.groupBy("block").agg(ceil(count("*") / TILE_SOURCES).alias("tiles"))
    )
    (n_tiles,), tile_counts = tile_counts.agg(
        F.sum("tiles")
    ).first(), hint_join_by_size(tile_counts)
    passage_rows = blocks.join(tile_counts, "block").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS tile", "0 AS is_source"
    )
    source_rows = sources.join(tile_counts, "block").join(
        suspects.select(*_RANK_COLUMNS, "tokens"), "text_id"
    )
    source_rows = source_rows.selectExpr(
        "*", "pmod(xxhash64(text_id), tiles) AS tile", "1 AS is_source"
    )
    combined = passage_rows.unionByName(
        source_rows, allowMissingColumns=True
    ).withColumn("address", xxhash64("block", "tile"))
    partitioned = Route(n_tiles or 1).gather(combined, "is_source", *_RANK_COLUMNS)
    return map_batches(
        partitioned, compare_tiles, "text_id long, start long, end long"
    ).distinct()


class _PassageBlock:
    """Unresolved passages, concatenated in text rank order with separators, and their duplicate spans so far.

    Only the two endpoints of a run of identical shingles are indexed. If both match the same source
    position, so do the shingles between them, which therefore cannot be part of a similar span. Passages
    that are fully removed are skipped for subsequent sources.
    """

    def __init__(self, rows: pa.RecordBatch, search: PassageSearchConfig) -> None:
        self.rows = rows
        self.search = search
        self.ranks = _ranks(rows)
        tokens, bounds = _unpack_tokens(rows["passage"])
        passage_idx = segment_ids(np.diff(bounds))
        runs = (
            run_bounds(tokens, passage_idx)
            if search.width > 1
            else np.arange(len(tokens) + 1)
        )
        endpoints = np.union1d(runs[:-1], runs[1:] - 1)
        self.owner = passage_idx[endpoints]
        self.positions = endpoints + passage_idx[endpoints]
        self.bounds = np.searchsorted(endpoints, bounds)
        self.unlisted = np.diff(endpoints, append=len(tokens)) - 1
        self.codes, self.tokens = pd.Index(tokens[endpoints]).factorize()
        self.place_of = np.full(len(self.tokens), _ABSENT)
        self.origins = bounds[:-1] + np.arange(len(rows))
        self.offsets = self.origins - rows["start"].to_numpy()
        self.reach = np.ceil(np.diff(bounds) / search.threshold).astype(np.int64)
        self.edges = np.zeros(len(tokens) + len(rows), np.int64)
        self.lengths = np.diff(bounds)
        self.gone = np.zeros(len(rows), bool)
        self.recent_matches = 0

        keys, positions = _flatten_struct_fields(rows["shingles"], "key", "position")
        order = np.argsort(keys)
        self.probes = keys[order]
        self.askers = segment_ids(rows["shingles"].value_lengths().to_numpy())[order]
        self.asked_at = positions[order]

    def meet(self, sources: pa.RecordBatch) -> None:
        """Compare each source with the later passages that probe one of its shingles."""
        tokens, bounds = _unpack_tokens(sources["tokens"])
        codes = self.tokens.get_indexer(tokens)
        keys, positions, last_positions = _flatten_struct_fields(
            sources["places"], "key", "place", "last_place"
        )
        probe_starts = np.searchsorted(self.probes, keys)
        counts = np.searchsorted(self.probes, keys, "right") - probe_starts
        key_bounds = lengths_to_offsets(sources["places"].value_lengths().to_numpy())
        shared_counts = np.diff(np.searchsorted(np.flatnonzero(codes >= 0), bounds))
        for rank, n_shared, (start, end), (a, b) in zip(
            _ranks(sources), shared_counts, pairwise(bounds), pairwise(key_bounds)
        ):
            if n_shared < self.search.least_common:
                continue
            probe_idx = concat_ranges(probe_starts[a:b], counts[a:b])
            source_pos = positions[a:b].repeat(counts[a:b])
            probe_passages = self.askers[probe_idx]
            high = np.full(len(self.rows), _ABSENT)
            np.maximum.at(high, probe_passages, last_positions[a:b].repeat(counts[a:b]))
            high[: bisect_right(self.ranks, rank)] = high[self.gone] = _ABSENT
            (passages,) = (high != _ABSENT).nonzero()
            if not len(passages):
                continue
            low, first_match = np.full((2, len(self.rows)), np.iinfo(np.int64).max)
            np.minimum.at(low, probe_passages, source_pos)
            np.minimum.at(
                first_match, probe_passages, self.asked_at[probe_idx] << 31 | source_pos
            )
            shift = (first_match & (1 << 31) - 1) - (first_match >> 31) - self.offsets
            window = np.maximum(low - self.reach, 0), np.minimum(
                high + self.reach, end - start
            )
            passage_pos, match, passage_idx = self._matches(
                passages, codes[start:end], shift, *window
            )
            if np.bincount(passage_idx).max(initial=0) < self.search.least_common:
                continue
            chain_ids = _assign_chain_ids(match, passage_idx)
            (valid_idx,) = (np.bincount(chain_ids) >= self.search.least_common)[
                chain_ids
            ].nonzero()
            passage_pos = passage_pos[valid_idx]
            match = match[valid_idx]
            chain_ids = chain_ids[valid_idx]
            starts, ends = _find_similar_spans(
                passage_pos, match, chain_ids, self.search.width, self.search.threshold
            )
            self.edges[starts] += 1
            self.edges[ends] -= 1
            self.recent_matches += len(passage_pos)
            if self.recent_matches > len(self.edges):
                removed_counts = np.add.reduceat(
                    np.cumsum(self.edges) > 0, self.origins, dtype=np.int64
                )
                self.gone, self.recent_matches = removed_counts == self.lengths, 0

    def repeats(self) -> pa.RecordBatch:
        """Return the word spans that duplicate any source compared so far."""
        edges = np.flatnonzero(np.diff(np.cumsum(self.edges) > 0, prepend=False))
        passage_idx = np.searchsorted(self.origins, edges[::2], "right") - 1
        starts = edges[::2] - self.offsets[passage_idx]
        ends = edges[1::2] - self.offsets[passage_idx]
        spans = {"start": starts, "end": ends + self.search.shingle_words - 1}
        return pa.record_batch(
            {"text_id": self.rows["text_id"].take(passage_idx), **spans}
        )

    def _matches(
        self,
        passages: np.ndarray,
        source: np.ndarray,
        shift: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Align ``passages`` with one source; return each match's block position, source position and passage index."""
        source_pos = np.flatnonzero(source >= 0)
        codes = source[source_pos]
        position_by_code = self.place_of
        position_by_code[codes] = source_pos
        position_by_code[codes[position_by_code[codes] != source_pos]] = _SEVERAL
        entry_idx = concat_ranges(
            self.bounds[passages], self.bounds[passages + 1] - self.bounds[passages]
        )
        match = position_by_code[self.codes[entry_idx]]
        position_by_code[codes] = _ABSENT
        (present_idx,) = (match != _ABSENT).nonzero()
        entry_idx, match = entry_idx[present_idx], match[present_idx]
        passage_pos, passage_idx, ambiguous_idx = (
            self.positions[entry_idx],
            self.owner[entry_idx],
            np.flatnonzero(match == _SEVERAL),
        )
        if len(ambiguous_idx):
            index = _build_token_index(codes, source_pos)

            def find_nearest(
                match_idx: np.ndarray, positions: np.ndarray
            ) -> np.ndarray:
                row_idx = passage_idx[match_idx]
                return _nearest(
                    index,
                    self.codes[entry_idx[match_idx]],
                    positions + shift[row_idx],
                    low[row_idx],
                    high[row_idx],
                )

            match[ambiguous_idx] = find_nearest(
                ambiguous_idx, passage_pos[ambiguous_idx]
            )
            runs = ambiguous_idx[self.unlisted[entry_idx[ambiguous_idx]] > 0]
            runs = runs[match[runs] != match[runs + 1]]
            if len(runs):
                counts = self.unlisted[entry_idx[runs]]
                interior_matches = find_nearest(
                    np.repeat(runs, counts),
                    concat_ranges(passage_pos[runs] + 1, counts),
                )
                n_copies = np.ones(len(passage_pos), np.int64)
                n_copies[runs] += counts
                passage_pos, match, passage_idx = (
                    concat_ranges(passage_pos, n_copies),
                    np.repeat(match, n_copies),
                    np.repeat(passage_idx, n_copies),
                )
                match[concat_ranges(lengths_to_offsets(n_copies)[runs] + 1, counts)] = (
                    interior_matches
                )
        is_matched = (match >= low[passage_idx]) & (match < high[passage_idx])
        return passage_pos[is_matched], match[is_matched], passage_idx[is_matched]


def _flatten_struct_fields(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    return [lists.flatten().field(name).to_numpy() for name in names]


def _ranks(texts: pa.RecordBatch) -> list[tuple[int, ...]]:
    return list(zip(*(texts[name].to_pylist() for name in _RANK_COLUMNS)))


def _remove_spans(
    search: PassageSearchConfig, texts: pa.Array, spans: pa.ListArray, is_copy: pa.Array
) -> pa.StructArray:
    """Remove each span and its trailing whitespace. The ``text`` field is null for unchanged texts."""
    words = WordSpans(texts)
    copy_idx = np.flatnonzero(
        is_copy.to_numpy(zero_copy_only=False) & (words.counts >= search.min_words)
    )
    offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = _flatten_spans(spans, offsets)
    starts, ends = spans_with_min_coverage(
        np.append(starts, offsets[copy_idx]), np.append(ends, offsets[copy_idx + 1] - 1)
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    text_ends = words.texts.starts + words.texts.lengths
    byte_starts = words.starts[starts - text_idx]
    byte_ends = np.minimum(
        np.append(words.starts, text_ends[-1])[ends - text_idx], text_ends[text_idx]
    )
    cleaned_texts = [None] * len(texts)
    for i, (a, b) in enumerate(pairwise(bounds)):
        if a < b:
            retained_ranges = zip(
                [words.texts.starts[i], *byte_ends[a:b]],
                [*byte_starts[a:b], text_ends[i]],
            )
            cleaned_texts[i] = b"".join(
                words.texts.data[start:end] for start, end in retained_ranges
            )
    return pa.record_batch(
        {
            "text": pa.array(cleaned_texts, pa.binary()),
            "n_words": words.counts,
            "n_removed_words": np.diff(lengths_to_offsets(ends - starts)[bounds]),
            "removed": _build_struct_lists(
                bounds, start=starts - offsets[text_idx], end=ends - offsets[text_idx]
            ),
        }
    ).to_struct_array()


def _spans_per_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("text_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join materialized spans, broadcast if their measured size allows, to avoid shuffling the much larger texts."""
    return texts.join(
        with_join_hint(_spans_per_text(spans), fits_broadcast(spans)), "text_id", "left"
    )


def _unpack_tokens(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = packed.to_pylist()
    tokens = np.frombuffer(b"".join(values), np.uint32).astype(np.int64)
    return tokens, lengths_to_offsets([len(value) // _TOKEN_BYTES for value in values])


def _flatten_spans(
    spans: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    span_offsets = np.repeat(
        text_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return span_offsets + starts.to_numpy(), span_offsets + ends.to_numpy()


def _build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())
