"""Encode text to token ids and decode it back, using byte-level BPE vocabularies in ``tokenizers`` format.

The words in each slice of texts are deduplicated, then encoded in one batch by ``merges``. The
``tokenizers`` library is used only for Unicode normalisation and pre-tokenization.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from gridomen.errors import InputError
from gridomen.llm.arrays import lengths_to_offsets
from gridomen.llm.merges import MergeTable
from gridomen.llm.runtime import map_texts

WORD_VOCABULARY = "word_bpe_49k.json"
ENCODING_SLICE_BYTES = 4 << 20

# In a vocabulary, printable bytes map to themselves and the rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + n)
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_CHAR_TO_BYTE = {ord(character): byte for byte, character in _BYTE_TO_CHAR.items()}

# Normalizers and pre-tokenizers of word-level vocabularies, in which tokens never span whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable ASCII except the apostrophe, plus Latin-1 letters.
_PLAIN_CHUNK = r"^[!-&(-~À-ÖØ-öø-ÿ]*$"


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode(documents: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without adding special tokens.

    Null text yields no tokens, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently.
    """
    ids = _apply_tokenizer(
        documents, vocabulary, Vocabulary.encode, "array<int>", valid_text()
    )
    return documents.withColumn("ids", ids)


def decode(encoded: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists are treated as empty; unknown ids are skipped."""
    ids = coalesce(col("ids").cast("array<int>"), array())
    return encoded.withColumn(
        "decoded",
        _apply_tokenizer(encoded, vocabulary, Vocabulary.decode, "string", ids),
    )


def round_trip(documents: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Run ``encode`` and then ``decode``, keeping the ids in Python between the two steps."""

    def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.record_batch(
            {"ids": ids, "decoded": vocabulary.decode(ids)}
        ).to_struct_array()

    result = _apply_tokenizer(
        documents,
        vocabulary,
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        valid_text(),
    )
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _apply_tokenizer(
    df: DataFrame,
    vocabulary: "Vocabulary",
    method: Callable,
    return_type: str,
    column: Column,
) -> Column:
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return map_texts(
        spark,
        lambda values: method(broadcast_vocab.value, values),
        return_type,
        column,
        slice_bytes=ENCODING_SLICE_BYTES,
    )


class Vocabulary:
    """A BPE vocabulary, loaded from a tokenizer file on the driver and broadcast to the executors."""

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = (
            model.get("type") != "BPE"
            or any(
                model.get(key)
                for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[key]
                for token in added_tokens
                for key in ("single_word", "lstrip", "rstrip")
            )
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        )
        if unsupported:
            raise InputError(f"{path} is not a plain byte-level BPE vocabulary")
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._added).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._table = MergeTable(
            np.array(
                [
                    token_to_id[_BYTE_TO_CHAR[byte] + end]
                    for end in ("", suffix)
                    for byte in range(256)
                ]
            ),
            np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merge_pairs
                ],
                np.int64,
            ).reshape(-1, 3),
            len(self._names),
        )
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._joins_bytes = bool(spec["decoder"])
        self._by_words = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._added))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_words:
            return self._encode_by_rules(texts)
        chunks = pc.ascii_split_whitespace(texts)
        distinct = chunks.flatten().dictionary_encode()
        is_plain = pc.and_not(
            pc.match_substring_regex(distinct.dictionary, _PLAIN_CHUNK),
            pc.match_substring_regex(distinct.dictionary, self._added_pattern),
        )
        encoded = pa.concat_arrays(
            [
                self._encode_plain(distinct.dictionary.filter(is_plain)),
                self._encode_by_rules(distinct.dictionary.filter(pc.invert(is_plain))),
            ]
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return _joined(
            encoded,
            encoded_indices[distinct.indices.to_numpy()],
            chunks.offsets.to_numpy(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids at the byte level, or join its tokens with spaces if there is no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._names)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._joins_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, "").to_pylist()
        return pa.array(
            [_chars_to_bytes(text).decode(errors="replace") for text in joined],
            pa.string(),
        )

    def _encode_plain(self, chunks: pa.Array) -> pa.ListArray:
        """Encode plain chunks, splitting them into letter runs, single digits and runs of other characters."""
        lowered = pc.utf8_lower(chunks)
        chunk_offsets = lengths_to_offsets(pc.binary_length(lowered).to_numpy())
        data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8, chunk_offsets[-1])
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
        )
        is_boundary[chunk_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary)
        return _joined(
            encoded,
            distinct.indices.to_numpy(),
            np.searchsorted(offsets, chunk_offsets),
        )

    def _encode_by_rules(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts by splitting on added tokens, then applying the configured normalizer and pre-tokenizer."""
        piece_to_index = {token: index for index, token in enumerate(self._added)}
        indices, offsets = [], [0]
        for text in texts.to_pylist():
            for i, part in enumerate(re.split(f"({self._added_pattern})", text)):
                if i % 2:
                    indices.append(piece_to_index[part])
                elif part:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words = self._splitter.pre_tokenize_str(normalized)
                    indices += [
                        piece_to_index.setdefault(
                            _chars_to_bytes(word), len(piece_to_index)
                        )
                        for word, _ in words
                    ]
            offsets.append(len(indices))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        words = self._encode_words(
            pa.array(list(piece_to_index)[len(added_ids) :], pa.large_binary())
        )
        return _joined(
            pa.concat_arrays([added_ids, words]),
            np.array(indices, np.int64),
            np.array(offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        symbols = np.frombuffer(
            words.buffers()[2] or b"", np.uint8, offsets[-1]
        ).astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        tokens, token_offsets = self._table.encode(symbols, offsets)
        return pa.ListArray.from_arrays(token_offsets, tokens.astype(np.int32))


def _joined(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _chars_to_bytes(characters: str) -> bytes:
    return characters.translate(_CHAR_TO_BYTE).encode("latin-1", "replace")
