"""Shuffle numeric columns as compressed packets instead of individual rows.

Some operators shuffle an entry for nearly every word in the corpus. Stored as rows, these would
take several times the corpus size on disk. A packet holds one batch of entries from one task to
one `shard`. Its `kind` identifies the payload type, and its `total` is a value Spark can sum.

An entry's shard must be a deterministic function of the entry alone. A task retried after an
executor failure can then batch its entries differently and still deliver each one exactly once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from milekeeper.operators.reshape import union_all

Columns = dict[str, np.ndarray]

_PACKET_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.string(),
        "total": pa.int64(),
        "payload": pa.binary(),
    }
)
_ENTRIES_PER_PACKET = 2**16
_BYTES_PER_BATCH = 2**22


class Packet(NamedTuple):
    shard: int
    kind: str
    total: int
    payload: bytes


class Inbox:
    """The packets received by one shard, grouped by kind and decompressed lazily."""

    def __init__(self, packets: pa.Table) -> None:
        self._payloads = defaultdict(list)
        for kind, payload in zip(packets["kind"].to_pylist(), packets["payload"]):
            self._payloads[kind].append(payload.as_buffer())

    def __contains__(self, kind: str) -> bool:
        return bool(self._payloads[kind])

    def __getitem__(self, kind: str) -> Columns:
        """Return all entries of a kind. Order is preserved within packets but not across them."""
        return concat_columns(list(self.each(kind)))

    def each(self, kind: str) -> Iterator[Columns]:
        return map(_decode_payload, self._payloads[kind])


def make_packet(shard: int, kind: str, total: int = 0, **columns: np.ndarray) -> Packet:
    """Serialise equal-length columns into a packet. A column may be 2-D, with a row per entry."""
    arrays = {name: _to_arrow(values) for name, values in columns.items()}
    batch = pa.record_batch(arrays)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return Packet(int(shard), kind, int(total), sink.getvalue().to_pybytes())


def scatter(
    shard_ids: np.ndarray, kind: str, **columns: np.ndarray
) -> Iterator[Packet]:
    """Partition entries into packets by shard. Each packet's `total` is its entry count."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for row_indices in np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1):
        for start in range(0, len(row_indices), _ENTRIES_PER_PACKET):
            chunk = row_indices[start : start + _ENTRIES_PER_PACKET]
            yield make_packet(
                shard_ids[chunk[0]], kind, len(chunk), **take_rows(columns, chunk)
            )


def map_to_packets(
    df: DataFrame, mapper: Callable[[Iterator[pa.RecordBatch]], Iterable[Packet]]
) -> DataFrame:
    """Apply `mapper` to each partition and return the packets it emits."""
    return df.mapInArrow(
        lambda batches: _to_record_batches(mapper(batches)),
        from_arrow_schema(_PACKET_SCHEMA),
    )


def shuffle_and_reduce(
    num_shards: int,
    reducer: Callable[[int, Inbox], Iterable[Packet]],
    *packets: DataFrame,
) -> DataFrame:
    """Shuffle packets into one partition per shard and return the packets that `reducer` emits."""

    def reduce_shard(shard_packets: pa.Table) -> pa.Table:
        output_packets = reducer(
            shard_packets["shard"][0].as_py(), Inbox(shard_packets)
        )
        return pa.Table.from_batches(_to_record_batches(output_packets), _PACKET_SCHEMA)

    partitioned = union_all(packets).repartitionById(num_shards, "shard")
    return partitioned.groupBy("shard").applyInArrow(
        reduce_shard, from_arrow_schema(_PACKET_SCHEMA)
    )


def filter_by_kind(packets: DataFrame, *kinds: str) -> DataFrame:
    return packets.where(col("kind").isin(*kinds))


def packets_to_rows(packets: DataFrame, schema: str) -> DataFrame:
    """Decode packets into one row per entry.

    Stage the packets first, or each task needs two Python workers.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["payload"]:
                yield pa.record_batch(_decode_payload(payload.as_buffer()))

    return packets.select("payload").mapInArrow(decode_batches, schema)


def take_rows(columns: Columns, indexer: np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def concat_columns(chunks: list[Columns]) -> Columns:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _decode_payload(payload: pa.Buffer) -> Columns:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(payload, options=options).read_next_batch()
    return {
        name: _to_numpy(values)
        for name, values in zip(batch.schema.names, batch.columns)
    }


def _to_arrow(values: np.ndarray) -> pa.Array:
    """Convert to Arrow, byte-shuffling 1-D signed integers and floats for better compression."""
    if values.ndim > 1:
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
    if values.dtype.kind in "if":
        byte_matrix = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
        )
        values = byte_matrix.T.ravel().view(values.dtype)
    return pa.array(values)


def _to_numpy(encoded: pa.Array) -> np.ndarray:
    if pa.types.is_fixed_size_list(encoded.type):
        return encoded.flatten().to_numpy().reshape(-1, encoded.type.list_size)
    values = encoded.to_numpy(zero_copy_only=False)
    if values.dtype.kind in "if":
        byte_planes = values.view(np.uint8).reshape(values.itemsize, -1)
        values = np.zeros_like(values)
        # Much faster than transposing, and skips all-zero planes (the high bytes of small values).
        for byte_idx in np.flatnonzero(byte_planes.max(axis=1, initial=0)):
            values.view(np.uint8)[byte_idx :: values.itemsize] = byte_planes[byte_idx]
    return values


def _to_record_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for packet in packets:
        buffer.append(packet._asdict())
        buffered_bytes += len(packet.payload)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _PACKET_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _PACKET_SCHEMA)
    # Python workers are reused and would otherwise each retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
