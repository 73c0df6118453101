"""Shuffle large volumes of small integer records by batching thousands into each Spark row.

A corpus has about one shingle or n-gram per word. As individual Spark rows these would be several
times larger than the text, so each input slice sends one compressed message per destination address.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gridomen.llm.arrays import mix64, run_bounds
from gridomen.llm.runtime import MAX_TASKS, Batches, map_batches

MESSAGE_SCHEMA = "address long, payload binary"
FAN_OUT = 512
RELAY_RECORDS = 1 << 20

Sender = int | np.ndarray

_SCHEMA = pa.schema({"address": pa.int64(), "payload": pa.binary()})


def pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Serialise and compress integer columns.

    The first two are delta-encoded. The rest are dictionary-encoded if their values need more than
    16 bits, unless their dtype is ``uint32``.
    """
    buffers = []
    for column_idx, column in enumerate(columns):
        values = dictionary = column.astype(np.int64, copy=False)
        if column_idx < 2:
            values, dictionary = np.diff(values, prepend=0), values[:0]
        elif column.dtype != np.uint32 and values.view(np.uint64).max(initial=0) >> 16:
            values, dictionary = pd.factorize(values)
        else:
            dictionary = values[:0]
        for array in values, dictionary:
            byte_width = (
                int(array.view(np.uint64).max(initial=0)).bit_length() + 7
            ) // 8
            byte_matrix = (
                np.ascontiguousarray(array, "<i8").view(np.uint8).reshape(-1, 8)
            )
            buffers += [
                len(array).to_bytes(4),
                bytes([byte_width]),
                byte_matrix[:, :byte_width].T.tobytes(),
            ]
    return zstandard.compress(b"".join(buffers), 1)


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decode a ``pack_columns`` payload into 64-bit integer columns."""
    raw = zstandard.decompress(payload)
    arrays = []
    offset = 0
    while offset < len(raw):
        count = int.from_bytes(raw[offset : offset + 4])
        byte_width = raw[offset + 4]
        byte_matrix = np.zeros((count, 8), np.uint8)
        for byte_idx in range(byte_width):
            byte_matrix[:, byte_idx] = np.frombuffer(
                raw, np.uint8, count, offset + 5 + byte_idx * count
            )
        arrays.append(byte_matrix.view("<i8").ravel())
        offset += 5 + count * byte_width
    columns = [
        dictionary[codes] if len(dictionary) else codes
        for codes, dictionary in zip(arrays[::2], arrays[1::2])
    ]
    return [np.cumsum(column) for column in columns[:2]] + columns[2:]


def unpack_messages(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Decode all messages and concatenate their records per column, dropping the address column."""
    messages = [
        unpack_columns(payload)[1:]
        for batch in batches
        for payload in batch["payload"].to_pylist()
    ]
    return [np.concatenate(column) for column in zip(*messages)]


def group_batches_by_key(
    batches: Batches, key_column: str = "address"
) -> Iterator[tuple[int, Batches]]:
    """Yield (key, batches) for each value of an integer column. The input must be sorted by that column."""

    def iter_key_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_column].to_numpy()
            for start, stop in pairwise(run_bounds(keys)):
                yield int(keys[start]), batch[start:stop]

    for key, group in groupby(iter_key_runs(), lambda run: run[0]):
        yield key, (batch for _, batch in group)


@dataclass(frozen=True)
class Route:
    """Multi-stage shuffle that routes records to addresses 0 to ``size - 1``.

    Writing directly to millions of addresses would leave one record per message. Instead, each input
    slice emits at most ``fan_out`` messages, one per address range, and later shuffle stages merge the
    messages for a range and split them further. Routing depends only on a record's sender and
    address, so it is deterministic across task retries.
    """

    size: int
    fan_out: int = FAN_OUT

    def send(
        self, sender: Sender, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into messages. Compression is best when the first column is sorted."""
        return self._split(self._widths()[0], sender, [addresses, *columns])

    def forward(self, messages_df: DataFrame) -> DataFrame:
        """Shuffle and split messages until each contains records for a single address."""
        for range_width in self._widths()[1:]:
            messages_df = map_batches(
                self.gather(messages_df), self._relay(range_width), MESSAGE_SCHEMA
            )
        return messages_df

    def gather(self, df: DataFrame, *secondary_sort_columns: str) -> DataFrame:
        """Repartition and sort by address for ``group_batches_by_key``. A partition may hold several addresses."""
        return df.repartition(
            min(self.size, MAX_TASKS), "address"
        ).sortWithinPartitions("address", *secondary_sort_columns)

    def _widths(self) -> list[int]:
        range_widths = [1]
        while range_widths[0] * self.fan_out < self.size:
            range_widths.insert(0, range_widths[0] * self.fan_out)
        return range_widths

    def _split(
        self, range_width: int, sender: Sender, columns: list[np.ndarray]
    ) -> pa.RecordBatch:
        next_hops = columns[0]
        if range_width > 1:
            range_start = next_hops // range_width * range_width
            next_hops = range_start + mix64(
                range_start + sender * self.size
            ) % np.minimum(range_width, self.size - range_start)
        if (next_hops[1:] < next_hops[:-1]).any():
            order = np.argsort(
                next_hops.astype(np.min_scalar_type(self.size)), kind="stable"
            )
            next_hops, columns = next_hops[order], [column[order] for column in columns]
        bounds = run_bounds(next_hops)
        payloads = [
            pack_columns(column[start:stop] for column in columns)
            for start, stop in pairwise(bounds)
        ]
        return pa.record_batch([next_hops[bounds[:-1]], payloads], _SCHEMA)

    def _relay(self, range_width: int):
        def relay_messages(batches: Batches) -> Batches:
            for address, address_batches in group_batches_by_key(batches):
                buffer, num_records = [], 0
                for payload in (
                    p for batch in address_batches for p in batch["payload"].to_pylist()
                ):
                    if num_records >= RELAY_RECORDS:
                        yield self._split(
                            range_width,
                            address,
                            list(map(np.concatenate, zip(*buffer))),
                        )
                        buffer, num_records = [], 0
                    buffer.append(unpack_columns(payload))
                    num_records += len(buffer[-1][0])
                yield self._split(
                    range_width, address, list(map(np.concatenate, zip(*buffer)))
                )

        return relay_messages
