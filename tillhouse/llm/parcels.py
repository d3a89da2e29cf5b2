"""Shuffle data as compressed columnar messages instead of individual rows.

One Spark row per bigram takes several times the space of the corpus text. A message holds all the data that one task
sends to one receiver, in columnar form, at a few bytes per bigram. When there are so many receivers that each message
would be tiny, messages are routed through intermediate receivers (hubs), which deserialize and rebatch them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "receiver long, kind int, sweep int, total long, content array<binary>"
# Number of message entries that a task processes per chunk.
LOAD = 1_000_000

_ARROW_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.binary()))
_TEXT_TYPE_TAG = b"txt"
_MESSAGES_PER_BATCH = 16

Values = np.ndarray | pa.Array


def _serialize(values: Values) -> bytes:
    """Compress words as newline-delimited text, and numbers by byte plane since the high bytes are mostly zero."""
    if isinstance(values, pa.Array):
        lines = pa.ListArray.from_arrays(
            [0, len(values) + 1], pa.concat_arrays([values, pa.array([b""])])
        )
        return _TEXT_TYPE_TAG + zstandard.compress(
            pc.binary_join(lines, b"\n")[0].as_buffer()
        )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=values.nbytes)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([values.dtype.str.encode(), *blocks, compressor.flush()])


def _deserialize(payload: bytes) -> Values:
    type_tag = payload[: len(_TEXT_TYPE_TAG)]
    raw = zstandard.decompress(payload[len(_TEXT_TYPE_TAG) :])
    if type_tag == _TEXT_TYPE_TAG:
        return pc.split_pattern(pa.array([raw]), b"\n").flatten()[:-1]
    dtype = np.dtype(type_tag.decode())
    return (
        np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, -1).T)
        .reshape(-1)
        .view(dtype)
    )


class Message(NamedTuple):
    """Serialized columns for one receiver. ``total`` is a statistic that Spark can sum without deserializing them."""

    receiver: int
    kind: int
    sweep: int
    total: int
    content: list[bytes]

    def open(self) -> list[Values]:
        return [_deserialize(payload) for payload in self.content]


def create_message(
    receiver: int, kind: int, *columns: Values, sweep: int = 0, total: int = 0
) -> Message:
    """Build a message from numeric NumPy arrays and Arrow word arrays. Words must be binary and contain no newlines."""
    return Message(
        int(receiver),
        int(kind),
        sweep,
        int(total),
        [_serialize(column) for column in columns],
    )


def group_by_receiver(
    receivers: np.ndarray, num_hubs: int | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct receiver with its indices in ``receivers``, in ascending order.

    If ``num_hubs`` is set, group by hub instead. A task sends to at most ``num_hubs`` hubs, each of which handles
    ``1 / num_hubs`` of the receivers for ``1 / num_hubs`` of the tasks.
    """
    if num_hubs:
        receivers = receivers % num_hubs + num_hubs * (
            TaskContext.get().partitionId() % num_hubs
        )
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max())), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(receivers[order])) + 1):
        yield receivers[indices[0]], indices


def deserialize_in_chunks(messages: Iterable[Message]) -> Iterator[list[list[Values]]]:
    """Deserialize messages in bounded chunks, ending each chunk once the sum of its totals reaches ``LOAD``."""
    chunk, size = [], 0
    for message in messages:
        chunk.append(message.open())
        size += message.total
        if size >= LOAD:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def to_record_batches(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    remaining = iter(messages)
    while batch := list(islice(remaining, _MESSAGES_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch, strict=True), _ARROW_TYPES)),
            names=Message._fields,
        )


def receive(
    messages_df: DataFrame,
    handler: Callable[[int, Iterator[Message]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by receiver and stream each receiver's messages through ``handler``, sorted by kind and sweep."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = (
            Message(*[value.as_py() for value in row])
            for batch in batches
            for row in zip(*batch.columns)
        )
        for receiver, group in groupby(messages, lambda message: message.receiver):
            yield from handler(receiver, group)

    # Set the partition count explicitly: messages take far more work than adaptive execution infers from their size.
    num_partitions = int(
        messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = messages_df.repartition(
        num_partitions, "receiver"
    ).sortWithinPartitions("receiver", "kind", "sweep")
    return sorted_df.mapInArrow(process_partition, schema)


def exchange_messages(
    messages_df: DataFrame,
    handler: Callable[[int, Iterator[Message]], Iterable[Message]],
) -> DataFrame:
    """Run ``receive`` with a handler that returns messages instead of record batches."""
    return receive(
        messages_df,
        lambda receiver, messages: to_record_batches(handler(receiver, messages)),
        MESSAGE_SCHEMA,
    )
