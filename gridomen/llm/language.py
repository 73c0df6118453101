"""Language identification with hyperdimensional vectors.

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram vector is built by binding: the
letter vectors are rotated by position and multiplied element-wise. N-gram vectors are bundled (summed)
into text vectors, and text vectors into language prototypes. See Joshi, Halseth and Kanerva (2016),
"Language Geometry Using Random Indexing".
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from gridomen.errors import SettingsError
from gridomen.execution import collect_bounded
from gridomen.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    run_bounds,
    stable_argsort,
)
from gridomen.llm.runtime import (
    Batches,
    map_batches,
    map_texts,
    iter_slices,
    text_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_NGRAM_ORDER = 3
_LETTER_BITS = 21
_SPACE = 0x20
_TEXT_BATCH_SIZE = 1024
_NGRAM_BATCH_SIZE = 256
_WEIGHT_SCALE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one L2-normalised prototype vector per language, sorted by name."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def train(cls, labelled_df: DataFrame, dimensions: int = 2048) -> "LanguageModel":
        """Train on the ``text`` of all rows with a non-null ``lang``, weighting each row equally.

        Bundling is linear, so n-gram weights are aggregated per language first and converted to a
        vector once. Texts without letters are ignored, so the resulting model may be empty.
        """
        if dimensions < 64 or dimensions % 64:
            raise SettingsError("the dimensions must be a multiple of 64")

        def sum_language_vectors(batches: Batches) -> Batches:
            for batch in batches:
                languages = batch["lang"].dictionary_encode()
                sums = np.zeros((len(languages.dictionary), dimensions))
                ngram_idx, ngrams = pd.factorize(batch["gram"].to_numpy())
                _accumulate_vectors(
                    sums,
                    languages.indices.to_numpy(),
                    ngram_idx,
                    ngrams,
                    batch["weight"].to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary,
                        "vector": list(sums.astype(np.int64)),
                    }
                )

        texts_df = labelled_df.select(
            col("lang").cast("string"), text_bytes().alias("text")
        ).dropna()
        weights_df = map_batches(
            texts_df, _weights_per_language, "lang string, gram long, weight long"
        )
        totals_df = weights_df.groupBy("lang", "gram").agg(
            F.sum("weight").alias("weight")
        )
        vectors_df = (
            map_batches(
                totals_df, sum_language_vectors, "lang string, vector array<long>"
            )
            .select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
            .groupBy("lang")
            .agg(
                sort_array(collect_list(struct("pos", "value")))["value"].alias(
                    "vector"
                )
            )
        )
        rows = sorted(collect_bounded(vectors_df, MAX_LANGUAGES, "languages"))
        prototypes = np.array([row.vector for row in rows], float).reshape(
            -1, dimensions
        )
        return cls([row.lang for row in rows], _l2_normalise(prototypes))

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Add the predicted language of the full ``text`` (``lang_pred``) and its cosine similarity (``score``).

        Negative similarities are clipped to 0, and ties are broken by language name. Null text, text
        without letters, or an empty model yields ``und`` and 0. Rows are scored independently.
        """
        spark = documents_df.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        prediction = map_texts(
            spark,
            lambda texts: broadcast_model.value._nearest(texts),
            "struct<lang: string, score: double>",
            text_bytes(),
        )
        return documents_df.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        label_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXT_BATCH_SIZE):
            text_batch = texts[start : start + _TEXT_BATCH_SIZE]
            text_idx, ngram_idx, ngrams, weights = _extract_weighted_ngrams(text_batch)
            vectors = np.zeros((len(text_batch), self.prototypes.shape[1]), np.float32)
            _accumulate_vectors(vectors, text_idx, ngram_idx, ngrams, weights)
            nonempty_idx = text_idx[run_bounds(text_idx)[:-1]]
            similarities = (
                _l2_normalise(vectors[nonempty_idx].astype(float)) @ self.prototypes.T
            )
            label_idx[start + nonempty_idx], scores[start + nonempty_idx] = (
                similarities.argmax(axis=1),
                similarities.max(axis=1),
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.record_batch(
            {"lang": labels, "score": scores.clip(0, 1).round(9)}
        ).to_struct_array()


def ngram_vectors(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar vector for each n-gram, given as code points bit-packed into one integer.

    Letter vectors are hashed from the code point and stored as bits, so multiplication reduces to XOR.
    """
    lanes, bits = np.arange(dimensions // 64), 0
    for position in range(_NGRAM_ORDER):
        code_points = ngrams >> (_LETTER_BITS * position) & (1 << _LETTER_BITS) - 1
        bits ^= np.roll(
            mix64((code_points[:, None] << 32 | lanes) * GOLDEN_GAMMA), position, axis=1
        )
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)


def _accumulate_vectors(
    sums: np.ndarray,
    row_idx: np.ndarray,
    ngram_idx: np.ndarray,
    ngrams: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each weighted n-gram vector to its row of ``sums`` in place, using blocked matrix multiplication.

    N-grams are sorted by frequency, then by first occurrence, so a block of rare n-grams touches
    only a few rows.
    """
    frequency_order = stable_argsort(np.bincount(ngram_idx, minlength=len(ngrams)))
    block_ids, column_idx = np.divmod(np.argsort(frequency_order), _NGRAM_BATCH_SIZE)
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(len(ngrams) // _NGRAM_BATCH_SIZE))[
            ngram_idx
        ],
        kind="stable",
    )
    bounds = run_bounds(block_ids[ngram_idx[order]])
    for block_id in range(len(bounds) - 1):
        entries = order[bounds[block_id] : bounds[block_id + 1]]
        block_ngrams = ngrams[
            frequency_order[block_id * _NGRAM_BATCH_SIZE :][:_NGRAM_BATCH_SIZE]
        ]
        block_weights = np.zeros((len(sums), len(block_ngrams)), sums.dtype)
        block_weights[row_idx[entries], column_idx[ngram_idx[entries]]] = weights[
            entries
        ]
        nonzero_rows = np.flatnonzero(block_weights.any(axis=1))
        sums[nonzero_rows] += block_weights[nonzero_rows] @ ngram_vectors(
            block_ngrams, sums.shape[1]
        ).astype(sums.dtype)


def _extract_weighted_ngrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's distinct n-grams as (text_idx, ngram_idx, ngrams, weights).

    ``ngram_idx`` indexes into ``ngrams``. Each weight is the rounded square root of the count, so
    that frequently repeated words do not dominate. Runs of characters other than letters and
    combining marks are collapsed into a single space.
    """
    strings = [f" {value.decode(errors='replace')} " for value in texts.to_pylist()]
    strings = [string if any(map(str.isalpha, string)) else " " for string in strings]
    code_points = _alphabet()[
        np.frombuffer("\0".join(strings).encode("utf-32-le"), np.uint32)
    ]
    lengths = np.array([len(string) + 1 for string in strings])
    code_points[np.cumsum(lengths)[:-1] - 1] = 0
    is_space = code_points == _SPACE
    code_points = code_points[np.append(True, ~(is_space[1:] & is_space[:-1]))].astype(
        np.int64
    )
    num_windows = max(len(code_points) - _NGRAM_ORDER + 1, 0)
    ngram_keys = code_points[:num_windows].copy()
    is_valid = code_points[:num_windows] != 0
    for position in range(1, _NGRAM_ORDER):
        ngram_keys <<= _LETTER_BITS
        ngram_keys |= code_points[position : position + num_windows]
        is_valid &= code_points[position : position + num_windows] != 0
    text_idx = segment_ids(
        np.diff(np.flatnonzero(code_points == 0), prepend=0, append=len(code_points))
    )[:num_windows]
    ngram_idx, ngrams = pd.factorize(ngram_keys[is_valid])
    ngram_bits = len(ngrams).bit_length()
    composite_keys = np.sort(
        (text_idx[is_valid] << ngram_bits | ngram_idx).astype(
            np.min_scalar_type(max(len(texts) << ngram_bits, 1 << 16))
        )
    )
    bounds = run_bounds(composite_keys)
    composite_keys = composite_keys[bounds[:-1]].astype(np.int64)
    return (
        composite_keys >> ngram_bits,
        composite_keys & (1 << ngram_bits) - 1,
        ngrams,
        np.rint(np.sqrt(np.diff(bounds))),
    )


def _weights_per_language(batches: Batches) -> Batches:
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        text_idx, ngram_idx, ngrams, weights = _extract_weighted_ngrams(batch["text"])
        weights = np.rint(
            _WEIGHT_SCALE
            * weights
            / np.sqrt(np.bincount(text_idx, weights**2))[text_idx]
        )
        languages = batch["lang"].dictionary_encode()
        group_idx, composite_keys = pd.factorize(
            languages.indices.to_numpy().astype(np.int64)[text_idx] << 32 | ngram_idx
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(composite_keys >> 32),
                "gram": ngrams[composite_keys & 0xFFFFFFFF],
                "weight": np.bincount(group_idx, weights).astype(np.int64),
            }
        )


@cache
def _alphabet() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalised = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in characters
    )
    return np.fromiter(normalised, np.uint32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
