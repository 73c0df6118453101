"""An n-gram language model with interpolated modified Kneser-Ney smoothing, stored in sharded tables.

The smoothing follows Chen and Goodman (1998), "An Empirical Study of Smoothing Techniques for
Language Modeling". The model is stored in additive form: an n-gram's weight is its increment to the
log-probability of its last token, plus its log backoff weight as a context for the next token.
The log-probability of a text is then the sum of the weights of all its n-grams, of every order,
with unseen n-grams contributing zero. Scoring is therefore a single join and a sum.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    rint,
    when,
    xxhash64,
)

from gridomen.errors import SettingsError
from gridomen.execution import collect_bounded
from gridomen.llm.arrays import (
    GOLDEN_GAMMA,
    lexicographic_argsort,
    mix64,
    segment_ids,
    run_bounds,
)
from gridomen.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    group_batches_by_key,
    unpack_messages,
    pack_columns,
    unpack_columns,
)
from gridomen.llm.runtime import (
    Batches,
    Store,
    map_batches,
    scratch_space,
    stored,
    text_bytes,
)
from gridomen.llm.vocabulary import END, FIRST_WORD_ID, START, WordEncoder, Vocabulary

SHARD_GRAMS = 1 << 19
MIN_SHARDS = 12
TASK_BYTES = 128 << 20
SUMMED_BYTES = 32 << 20
TRAINING_PARTS = 6
PART_GRAMS = 1 << 22

NGrams = Sequence[np.ndarray]
Discounts = dict[int, np.ndarray]

_WEIGHT_SCALE = 1 << 20
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SMALL_COUNTS = (1, 2, 3, 4)
_LOW_BITS_MASK = 0x7FFFFFFF
_BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class NgramModel:
    """Model weights: words in ``vocabulary``, other unigrams in ``non_words``, and longer n-grams in ``parts``.

    N-grams are sharded by their last two tokens, which co-locates them with their suffixes. Each table in
    ``parts`` holds the packed messages for an equal-sized range of shards.
    Weights are fixed-point integers, so their sums do not depend on summation order.
    """

    order: int
    vocabulary: Vocabulary
    non_words: np.ndarray
    shards: int
    parts: list[DataFrame]

    @classmethod
    def train(
        cls, corpus: DataFrame, order: int = 3, min_word_count: int = 3
    ) -> "NgramModel":
        """Train the model on the ``text`` column, without pruning.

        The vocabulary contains every word that occurs at least ``min_word_count`` times, with no size limit.
        An empty corpus gives a uniform distribution over tokens.

        N-grams are counted in shards that hold complete contexts. They are then shuffled, with their context
        totals, to the shards that hold their suffixes, where weights are computed. Large models run that shuffle
        in partitions, several per n-gram order, so only one partition's shuffle files are on disk at a time.
        """
        if order < 2 or min_word_count < 1:
            raise SettingsError(
                "the order must be at least 2, and the count of a word at least 1"
            )
        spark = corpus.sparkSession
        texts = _select_keyed_texts(corpus)
        with scratch_space(spark) as store:
            vocabulary = Vocabulary.of(texts, min_word_count, store)
            with scratch_space(spark) as store_temp:
                encoded = _encode_texts(texts, vocabulary, order, store_temp)
                ngram_count = (
                    encoded.select(inline("texts")).agg(F.sum("tokens")).first()[0] or 0
                )
                n_parts = min(
                    TRAINING_PARTS * (order - 1), 1 + ngram_count // PART_GRAMS
                )
                route = Route(
                    n_parts
                    * math.ceil(max(MIN_SHARDS, ngram_count / SHARD_GRAMS) / n_parts)
                )
                counts = store(_count_ngrams(encoded, order, route))
            with scratch_space(spark) as store_temp:
                shard_stats = store_temp(_token_bigram_stats(counts, route))
                token_stats = store_temp(
                    shard_stats.groupBy("token").agg(
                        *(F.sum(name).alias(name) for name in shard_stats.columns[2:])
                    )
                )
                discounts = _discounts_by_length(token_stats, counts, order)
                unigram_probs = store(
                    _unigram_probabilities(token_stats, vocabulary.size, discounts)
                )
                shard_unigrams = store(
                    shard_stats.select("address", "token").join(unigram_probs, "token")
                )
            parts = [
                stored(
                    _compute_partition_weights(
                        counts, shard_unigrams, discounts, route, n, n_parts
                    )
                )
                for n in range(n_parts)
            ]
            weight = rint(
                expr("ln(chance) + nvl(ln(try_divide(spare, total)), 0)")
                * _WEIGHT_SCALE
            )
            unigrams = unigram_probs.select("token", weight.cast("int").alias("weight"))
            words = stored(vocabulary.table.join(unigrams, "token"))
            non_words = np.zeros(FIRST_WORD_ID, np.int64)
            for token, value in collect_bounded(
                unigrams.where(col("token") < FIRST_WORD_ID), FIRST_WORD_ID, "shapes"
            ):
                non_words[token] = value
        return cls(
            order, Vocabulary(words, vocabulary.size), non_words, route.size, parts
        )

    @property
    def weights(self) -> DataFrame:
        """One row per n-gram of order 2 or more: its zero-padded tokens, last first (``t0``), and ``weight``."""
        return _explode_ngrams(_union_by_name(self.parts), self.order)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return a materialized table of ``n_tokens`` and ``perplexity`` per distinct text, keyed by ``text_key``.

        The end-of-text marker counts as a token, so a null or empty text has one token. Texts are tokenized
        once. Each model partition is then joined with only the n-grams in its shard range, and its
        shuffle files are released before the next partition starts.
        """
        log_prob = (
            F.sum(col("weight").cast("decimal(38, 0)")).cast("double") / _WEIGHT_SCALE
        )
        log_prob += F.sum("rows") * self._opening()
        agg_exprs = (
            "max(text_key) AS text_key",
            "sum(tokens) AS tokens",
            "count(tokens) AS rows",
            "sum(weight) AS weight",
        )
        score_columns = (
            expr("sum(tokens) div sum(rows)").alias("n_tokens"),
            exp(-log_prob / F.sum("tokens")).alias("perplexity"),
        )
        with scratch_space(documents.sparkSession) as store:
            encoded = _encode_texts(
                _select_keyed_texts(documents),
                self.vocabulary,
                self.order,
                store,
                self.non_words,
            )
            part_bytes = (encoded.agg(F.sum("size")).first()[0] or 1) / len(self.parts)
            return_route = Route(math.ceil(part_bytes / SUMMED_BYTES))
            partial_sums = _union_by_name(
                [
                    store(self._sums(encoded, part_bytes, part, return_route))
                    for part in range(len(self.parts))
                ]
            )
            ngram_sums = map_batches(
                return_route.gather(partial_sums),
                _sum_weights_to_rows,
                "sender long, text long, weight long",
            )
            unigram_sums = encoded.selectExpr(
                "sender", "posexplode(texts) AS (text, own)"
            ).select("sender", "text", "own.*")
            text_totals = (
                _union_by_name([unigram_sums, ngram_sums])
                .groupBy("sender", "text")
                .agg(*map(expr, agg_exprs))
            )
            return stored(text_totals.groupBy("text_key").agg(*score_columns))

    def _sums(
        self, encoded: DataFrame, size: float, part: int, back: Route
    ) -> DataFrame:
        """Return messages with each text's weight from one model partition, keyed by text index and slice.

        Slices are spread over salt buckets, each with a replica of the shards, so that frequent
        n-grams do not skew a single task. A text gets a partial sum from each shard.
        """
        order = self.order
        total_shards = self.shards
        part_shards = self.shards // len(self.parts)
        n_salts = math.ceil(size / TASK_BYTES / part_shards)
        lookup_route = Route(part_shards * n_salts)

        def emit_lookups(batches: Batches) -> Batches:
            for sender, (text_ends, _, sequence) in _unpack_by_sender(batches):
                shard = _shard_of_pair(sequence[:-1], sequence[1:], total_shards)
                shard -= part * part_shards
                ngram_ends = 1 + np.flatnonzero(
                    (shard >= 0) & (shard < part_shards) & (sequence[1:] != START)
                )
                ngrams = [
                    _downcast_tokens(sequence[ngram_ends - offset])
                    for offset in range(order)
                ]
                address = sender % n_salts * part_shards + shard[ngram_ends - 1]
                text_idx = np.searchsorted(text_ends, ngram_ends)
                yield lookup_route.send(
                    sender & _LOW_BITS_MASK,
                    address,
                    text_idx,
                    np.full_like(text_idx, sender),
                    *ngrams,
                )

        lookups = lookup_route.forward(
            map_batches(
                encoded.select("sender", "payload"), emit_lookups, MESSAGE_SCHEMA
            )
        )
        replicas = self.parts[part].withColumn(
            "lane", explode(F.sequence(lit(0), lit(n_salts - 1)))
        )
        model = replicas.select(
            (col("lane") * part_shards + col("address") % part_shards).alias("address"),
            "payload",
        )
        join_input = model.withColumn("is_text", lit(0)).unionByName(
            lookups.withColumn("is_text", lit(1))
        )
        partial_sums = map_batches(
            lookup_route.gather(join_input, "is_text"),
            partial(_join_shards, back),
            MESSAGE_SCHEMA,
        )
        return map_batches(
            back.gather(back.forward(partial_sums)),
            _sum_weights_to_messages,
            MESSAGE_SCHEMA,
        )

    def _opening(self) -> float:
        """Return the summed log backoff weights of the start-of-text contexts."""
        (shard,) = _shard_of_pair(
            np.array([START]), np.array([START]), self.shards
        ).tolist()
        messages = self.parts[shard * len(self.parts) // self.shards].where(
            col("address") == shard
        )
        ngram_weight = (
            _explode_ngrams(messages, self.order)
            .where(col("t0") == START)
            .agg(F.sum("weight"))
            .first()[0]
        )
        return (int(self.non_words[START]) + (ngram_weight or 0)) / _WEIGHT_SCALE


def text_key() -> Column:
    """Return the 64-bit hash of ``text`` used as the join key for scores."""
    return xxhash64(text_bytes())


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        text_bytes().alias("text"),
        text_key().alias("key"),
        xxhash64("doc_id", "text").alias("row"),
    )


def _explode_ngrams(messages: DataFrame, order: int) -> DataFrame:
    """Unpack model messages into one row per n-gram."""
    token_columns = [f"t{offset}" for offset in range(order)]

    def unpack_rows(batches: Batches) -> Batches:
        for *ngrams, weights in _unpack_records(batches):
            yield from pa.table(
                [*ngrams, weights.astype(np.int32)], [*token_columns, "weight"]
            ).to_batches(_BATCH_ROWS)

    return map_batches(
        messages,
        unpack_rows,
        "".join(f"{name} long, " for name in token_columns) + "weight int",
    )


def _hash_ngrams(ngrams: NGrams) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, ignoring zero padding."""
    hashes = mix64(ngrams[0])
    for tokens in ngrams[1:]:
        hashes = np.where(tokens > 0, mix64(hashes + tokens * GOLDEN_GAMMA), hashes)
    return hashes


def _shard_of_pair(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each bigram.

    Bigrams are sharded by their rarer word, so that few shards need that word. If both words are frequent
    enough to cause skew, they are hashed together. Word ids are assigned in descending order of frequency.
    """
    rarer = np.maximum(first, second)
    shard_key = np.minimum(first, second)
    shard_key *= rarer < FIRST_WORD_ID + 16 * n_shards
    shard_key <<= 32
    shard_key += rarer
    return (shard_key * GOLDEN_GAMMA >> 33 & _LOW_BITS_MASK) * n_shards >> 31


def _downcast_tokens(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.min_scalar_type(tokens.max(initial=0)))


def _unpack_by_sender(batches: Batches) -> Iterator[tuple[int, list[np.ndarray]]]:
    for batch in batches:
        for sender, payload in zip(batch["sender"], batch["payload"]):
            yield sender.as_py(), unpack_columns(payload.as_py())


def _unpack_records(messages: Batches) -> Iterator[list[np.ndarray]]:
    return (
        unpack_columns(payload.as_py())[1:]
        for batch in messages
        for payload in batch["payload"]
    )


def _sum_by_ngram(ngrams: NGrams, values: np.ndarray) -> tuple[NGrams, np.ndarray]:
    """Return the sorted distinct n-grams and the sum of the values for each."""
    sort_idx = lexicographic_argsort(*ngrams)
    ngrams = [tokens[sort_idx] for tokens in ngrams]
    run_starts = run_bounds(*ngrams)[:-1]
    return [tokens[run_starts] for tokens in ngrams], np.add.reduceat(
        values[sort_idx], run_starts
    )


def _aggregate_messages(messages: Batches) -> tuple[NGrams, np.ndarray]:
    """Sum the last column by key incrementally, to avoid buffering common keys once per sender."""

    def merge_chunks(chunks: list[NGrams]) -> tuple[NGrams, np.ndarray]:
        *ngrams, counts = map(np.concatenate, zip(*chunks))
        chunks.clear()
        return _sum_by_ngram(ngrams, counts)

    buffer, remaining_capacity = [], 2 * SHARD_GRAMS
    for columns in _unpack_records(messages):
        if remaining_capacity < 0:
            ngrams, counts = merge_chunks(buffer)
            buffer = [[*ngrams, counts]]
            remaining_capacity = max(len(counts), SHARD_GRAMS)
        buffer.append(columns)
        remaining_capacity -= len(columns[0])
    return merge_chunks(buffer)


def _join_shards(back: Route, batches: Batches) -> Batches:
    """Hash join each model shard with one salt bucket's streamed n-grams, and send per-text sums via ``back``."""

    def send_partial_sums(address: int, chunks: list[NGrams]) -> pa.RecordBatch:
        text_idx, sender, sums = map(np.concatenate, zip(*chunks))
        (text_idx, sender), sums = _sum_by_ngram([text_idx, sender], sums)
        return back.send(address, sender % back.size, text_idx, sender, sums)

    for address, shard_batches in group_batches_by_key(batches):
        index, weights, buffer, buffered_rows = (
            pd.Index([], dtype=np.int64),
            np.zeros(1, np.int64),
            [],
            0,
        )
        for is_text, messages in group_batches_by_key(shard_batches, "is_text"):
            if not is_text:
                *ngrams, values = unpack_messages(messages)
                index, weights = pd.Index(_hash_ngrams(ngrams)), np.append(
                    values.astype(np.int32), 0
                )
                continue
            for text_idx, sender, *ngrams in _unpack_records(messages):
                if buffered_rows > SHARD_GRAMS:
                    yield send_partial_sums(address, buffer)
                    buffer, buffered_rows = [], 0
                matched_weights = (
                    weights[index.get_indexer(_hash_ngrams(ngrams[:n]))]
                    for n in range(2, len(ngrams) + 1)
                )
                run_starts = run_bounds(text_idx, sender)[:-1]
                buffer.append(
                    [
                        text_idx[run_starts],
                        sender[run_starts],
                        np.add.reduceat(sum(matched_weights), run_starts),
                    ]
                )
                buffered_rows += len(run_starts)
            yield send_partial_sums(address, buffer)


def _sum_weights_to_messages(batches: Batches) -> Batches:
    for address, messages in group_batches_by_key(batches):
        keys, weights = _aggregate_messages(messages)
        payload = pack_columns([np.full_like(weights, address), *keys, weights])
        yield pa.record_batch({"address": [address], "payload": [payload]})


def _sum_weights_to_rows(batches: Batches) -> Batches:
    for _, messages in group_batches_by_key(batches):
        (text_idx, sender), weights = _aggregate_messages(messages)
        yield pa.record_batch({"sender": sender, "text": text_idx, "weight": weights})


def _encode_texts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    store: Store,
    non_words: np.ndarray | None = None,
) -> DataFrame:
    """Materialize each slice of the texts as one row of token ids, which are much smaller than the raw words.

    ``sender`` is a hash of the slice's rows. The ``texts`` column holds each text's token count and, if
    ``non_words`` weights are given, the sum of its unigram weights.
    """

    def encode(batch: pa.RecordBatch, tokens: WordEncoder) -> pa.RecordBatch:
        sequence = tokens.sequence(batch["text"], order)
        row_hashes = batch["row"].to_numpy()
        text_ends = np.flatnonzero(sequence == END)
        weight_sums = np.zeros_like(row_hashes)
        lengths = np.diff(text_ends, prepend=-1) - order + 1
        if non_words is not None:
            unigram_weights = np.append(non_words, tokens.entries["weight"].to_numpy())[
                tokens.index.get_indexer(sequence)
            ]
            weight_sums = np.diff(
                np.cumsum(unigram_weights * (sequence != START))[text_ends], prepend=0
            )
        totals = pa.record_batch(
            {"text_key": batch["key"], "tokens": lengths, "weight": weight_sums}
        )
        return pa.record_batch(
            {
                "sender": [
                    int(mix64(row_hashes + np.arange(len(row_hashes))).sum()) % 2**63
                ],
                "size": [batch["text"].nbytes],
                "payload": [
                    pack_columns([text_ends, lengths, _downcast_tokens(sequence)])
                ],
                "texts": pa.ListArray.from_arrays(
                    [0, len(row_hashes)], totals.to_struct_array()
                ),
            }
        )

    schema = "sender long, size long, payload binary, texts array<struct<text_key: long, tokens: long, weight: long>>"
    return vocabulary.map_slices(texts, encode, schema, store)


def _count_ngrams(encoded: DataFrame, order: int, route: Route) -> DataFrame:
    """Count the highest-order n-grams, returning one packed row per shard with tokens in reading order.

    N-grams are sharded by the two tokens before the last, so counts and context totals for orders of
    three or more can be computed within a shard. ``small`` holds their counts of counts.
    """

    def emit_partial_counts(batches: Batches) -> Batches:
        for sender, (*_, sequence) in _unpack_by_sender(batches):
            ngram_ends = np.flatnonzero(sequence != START)
            ngrams, counts = _sum_by_ngram(
                [sequence[ngram_ends - offset] for offset in reversed(range(order))],
                np.ones_like(ngram_ends),
            )
            shard = _shard_of_pair(*ngrams[-3:][:2], route.size)
            yield route.send(
                sender & _LOW_BITS_MASK, shard, *map(_downcast_tokens, ngrams), counts
            )

    def merge_counts(batches: Batches) -> Batches:
        for shard, messages in group_batches_by_key(batches):
            ngrams, counts = _aggregate_messages(messages)
            counts_of_counts = [
                [int((level == n).sum()) for n in _SMALL_COUNTS]
                for _, level in _iter_complete_levels(ngrams, counts)
            ]
            payload = pack_columns(
                [np.full_like(counts, shard), *map(_downcast_tokens, ngrams), counts]
            )
            yield pa.record_batch(
                {"sender": [shard], "payload": [payload], "small": [counts_of_counts]}
            )

    shuffled = route.gather(
        route.forward(
            map_batches(
                encoded.select("sender", "payload"), emit_partial_counts, MESSAGE_SCHEMA
            )
        )
    )
    return map_batches(
        shuffled, merge_counts, "sender long, payload binary, small array<array<long>>"
    )


def _iter_ngram_levels(
    ngrams: NGrams, counts: np.ndarray
) -> Iterator[tuple[NGrams, np.ndarray]]:
    """Yield a shard's n-grams from the highest order down to bigrams. Lower orders use continuation counts."""
    yield ngrams, counts
    while len(ngrams) > 2:
        ngrams, counts = _sum_by_ngram(ngrams[1:], np.ones_like(counts))
        yield ngrams, counts


def _iter_complete_levels(
    ngrams: NGrams, counts: np.ndarray
) -> Iterator[tuple[NGrams, np.ndarray]]:
    """Iterate over the levels whose counts are complete within this shard."""
    return islice(_iter_ngram_levels(ngrams, counts), max(1, len(ngrams) - 2))


def _token_bigram_stats(counts: DataFrame, route: Route) -> DataFrame:
    """For each bigram shard and token, count the bigrams that end with the token and those that start with it."""
    column_names = [
        "address",
        "token",
        "endings",
        "followers",
        "total",
        *(f"n{n}" for n in _SMALL_COUNTS),
    ]

    def emit_bigram_counts(batches: Batches) -> Batches:
        for sender, (_, *ngrams, occurrences) in _unpack_by_sender(batches):
            *_, (bigrams, partial_counts) = _iter_ngram_levels(ngrams, occurrences)
            yield route.send(
                sender,
                _shard_of_pair(*bigrams, route.size),
                *map(_downcast_tokens, bigrams),
                partial_counts,
            )

    def aggregate_by_token(batches: Batches) -> Batches:
        for shard, messages in group_batches_by_key(batches):
            bigrams, count = _aggregate_messages(messages)
            codes, tokens = pd.factorize(np.concatenate(bigrams), sort=True)
            first_idx, last_idx = np.split(codes, 2)
            summands = [
                (last_idx, None),
                (first_idx, None),
                (first_idx, count),
                *((first_idx, count == n) for n in _SMALL_COUNTS),
            ]
            sums = (
                np.bincount(*summand, len(tokens)).astype(np.int64)
                for summand in summands
            )
            yield pa.record_batch(
                [np.full_like(tokens, shard), tokens, *sums], column_names
            )

    shuffled = route.gather(
        route.forward(map_batches(counts, emit_bigram_counts, MESSAGE_SCHEMA))
    )
    return map_batches(
        shuffled, aggregate_by_token, ", ".join(f"{name} long" for name in column_names)
    )


def _compute_partition_weights(
    counts: DataFrame,
    tokens: DataFrame,
    discounts: Discounts,
    route: Route,
    part: int,
    n_parts: int,
) -> DataFrame:
    """Return one model partition's n-gram weights as messages. ``tokens`` holds the unigrams each shard needs.

    Each n-gram is shuffled with its count and context totals; each context with a count of 0 and its own totals.
    """
    order = max(discounts)
    part_shards = route.size // n_parts
    first_shard = part * part_shards

    def send_to_shards(
        sender: int, ngrams: NGrams, *values: np.ndarray
    ) -> pa.RecordBatch:
        shard = _shard_of_pair(*ngrams[-2:], route.size)
        rows = np.flatnonzero(
            (shard >= first_shard) & (shard < first_shard + part_shards)
        )
        padded = [_downcast_tokens(column[rows]) for column in ngrams] + [
            np.zeros_like(rows)
        ] * (order - len(ngrams))
        return route.send(
            sender, shard[rows], *padded, *(column[rows] for column in values)
        )

    def emit_ngram_stats(batches: Batches) -> Batches:
        for sender, (_, *max_order_ngrams, occurrences) in _unpack_by_sender(batches):
            for ngrams, count in _iter_complete_levels(max_order_ngrams, occurrences):
                bounds = run_bounds(*ngrams[:-1])
                run_starts, context_idx = bounds[:-1], segment_ids(np.diff(bounds))
                total = np.add.reduceat(count, run_starts)
                discount_mass = np.add.reduceat(
                    discounts[len(ngrams)].take(count, mode="clip"), run_starts
                ).view(np.int64)
                # No higher order interpolates with the longest n-grams, so they need no context total.
                yield send_to_shards(
                    sender,
                    ngrams,
                    count,
                    discount_mass[context_idx],
                    total[context_idx] * (len(ngrams) < order),
                )
                if len(ngrams) > 2:
                    yield send_to_shards(
                        sender,
                        [column[run_starts] for column in ngrams[:-1]],
                        np.zeros_like(total),
                        discount_mass,
                        total,
                    )

    def estimate_weights(batches: Batches) -> Batches:
        for shard, shard_batches in group_batches_by_key(batches):
            rows = pa.Table.from_batches(shard_batches)
            n_messages = rows["token"].null_count
            for ngrams, weights in _compute_shard_weights(
                unpack_messages(rows[:n_messages].to_batches()),
                rows[n_messages:],
                discounts,
            ):
                padded = [
                    *map(_downcast_tokens, ngrams),
                    *[np.zeros_like(ngrams[0])] * (order - len(ngrams)),
                ]
                fixed_point_weights = (
                    np.rint(weights * _WEIGHT_SCALE).astype(np.int32).view(np.uint32)
                )
                payload = pack_columns(
                    [np.full_like(ngrams[0], shard), *padded, fixed_point_weights]
                )
                yield pa.record_batch({"address": [shard], "payload": [payload]})

    part_unigrams = tokens.where(
        col("address").between(first_shard, first_shard + part_shards - 1)
    )
    shard_input = _union_by_name(
        [
            route.forward(map_batches(counts, emit_ngram_stats, MESSAGE_SCHEMA)),
            part_unigrams,
        ]
    )
    return map_batches(
        Route(part_shards).gather(shard_input, "token"),
        estimate_weights,
        MESSAGE_SCHEMA,
    )


def _compute_shard_weights(
    records: NGrams, tokens: pa.Table, discounts: Discounts
) -> Iterator[tuple[NGrams, np.ndarray]]:
    """Yield the n-grams (last token first) and their weights for each order from 2 upwards."""
    *padded, count, discount_mass, total = records
    order = len(padded)
    discount_mass = discount_mass.view(np.float64)
    lengths = sum(column > 0 for column in padded)

    def select_sorted_ngrams(
        length: int, mask: np.ndarray
    ) -> tuple[np.ndarray, NGrams]:
        rows, reversed_columns = (
            np.flatnonzero((lengths == length) & mask),
            padded[length - 1 :: -1],
        )
        rows = rows[
            lexicographic_argsort(*(column[rows] for column in reversed_columns))
        ]
        return rows, [column[rows] for column in reversed_columns]

    levels = {
        length: select_sorted_ngrams(length, count > 0)
        for length in range(min(order, 3), order + 1)
    }
    rows, ngrams = levels[min(levels)]
    ngrams, counts = _sum_by_ngram(
        ngrams[:2], count[rows] if order == 2 else np.ones_like(rows)
    )
    last_idx, first_idx = (
        np.searchsorted(tokens["token"].to_numpy(), column) for column in ngrams
    )
    lower_order_probs = tokens["chance"].to_numpy()[last_idx]
    discount_masses, totals = (
        tokens[name].to_numpy()[first_idx] for name in ("spare", "total")
    )
    for length in range(2, order + 1):
        discounted_counts = counts - discounts[length].take(counts, mode="clip")
        weights = np.log1p(discounted_counts / (discount_masses * lower_order_probs))
        if length == order:
            yield ngrams, weights
            return
        rows, contexts = select_sorted_ngrams(length, count == 0)
        yield _sum_by_ngram(
            list(map(np.append, ngrams, contexts)),
            np.append(weights, np.log(discount_mass[rows] / total[rows])),
        )
        # Both levels are sorted, and every n-gram is the suffix of one contiguous run of longer n-grams.
        rows, ngrams = levels[length + 1]
        lower_order_probs = np.repeat(
            (discounted_counts + discount_masses * lower_order_probs) / totals,
            np.diff(run_bounds(*ngrams[:-1])),
        )
        counts = count[rows]
        discount_masses = discount_mass[rows]
        totals = total[rows]


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4.

    Falls back to conventional values when the counts of counts are too sparse or irregular.
    """
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        n - (n + 1) * scale * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _discounts_by_length(
    token_stats: DataFrame, counts: DataFrame, order: int
) -> Discounts:
    """Return the discounts for counts of 0, 1, 2 and 3+, keyed by n-gram length."""
    unigram_histogram = array(*(count_if(col("endings") == n) for n in _SMALL_COUNTS))
    histograms = list(
        token_stats.agg(
            unigram_histogram, array(*(F.sum(f"n{n}") for n in _SMALL_COUNTS))
        ).first()
    )
    for length in range(3, order + 1):
        histograms += counts.agg(
            array(*(F.sum(col("small")[order - length][n - 1]) for n in _SMALL_COUNTS))
        ).first()
    return {
        length: np.array([0, *estimate_discounts(histogram)])
        for length, histogram in enumerate(histograms, 1)
    }


def _unigram_probabilities(
    token_stats: DataFrame, size: int, discounts: Discounts
) -> DataFrame:
    """Return each token's probability (``chance``), and its discount mass (``spare``) and ``total`` as a context.

    Probabilities come from continuation counts, interpolated with a uniform distribution over all predictable tokens.
    """
    token_stats = token_stats.withColumn(
        "discount", lit(discounts[1].tolist())[least("endings", lit(3))]
    )
    total, discount_mass = token_stats.agg(F.sum("endings"), F.sum("discount")).first()
    uniform_prob, (_, d1, d2, d3_plus) = 1 / (size - END), discounts[2].tolist()
    prob = (
        (expr("nvl(endings - discount, 0)") + discount_mass * uniform_prob) / total
        if total
        else lit(uniform_prob)
    )
    tokens = (
        token_stats.sparkSession.range(START, size)
        .toDF("token")
        .join(token_stats, "token", "left")
    )
    return tokens.select(
        "token",
        when(col("token") == START, 1.0).otherwise(prob).alias("chance"),
        (d1 * col("n1") + d2 * col("n2") + d3_plus * expr("followers - n1 - n2")).alias(
            "spare"
        ),
        "total",
    )
