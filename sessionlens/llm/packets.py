"""Shuffle many small records by batching them into a few compressed rows (packets).

In an all-to-all shuffle, the packet count would grow quadratically with the data until each packet
held a single record. ``PacketRouter`` caps the number of packets per sender instead. When there are
more receivers than that cap, a packet covers a contiguous range of receivers and an additional
shuffle splits it among them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from sessionlens.llm.ragged import find_run_bounds

PACKET_SCHEMA = "receiver long, is_note boolean, texts binary, numbers binary"
_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int64(),
        "is_note": pa.bool_(),
        "texts": pa.binary(),
        "numbers": pa.binary(),
    }
)


@dataclass(frozen=True)
class PacketRouter:
    """Routes ``dtype`` records to ``n_receivers``, in at most ``fan_out`` packets per sender and hop.

    Each range of receivers has one relay per receiver, and senders are assigned to the relays
    round-robin. A relay therefore handles about as much data as a receiver, and a record's path
    depends only on its sender and receiver.
    """

    dtype: np.dtype
    n_receivers: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def spans(self) -> list[int]:
        """The number of receivers a packet covers in each shuffle. The last is always 1."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_receivers)
        radix = next(r for r in count(1) if r**n_hops >= self.n_receivers)
        return [radix**power for power in reversed(range(n_hops))]

    def send(self, records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
        """Build the first-hop packets that route ``records`` to their ``receivers``."""
        payloads = records.view(self._letter["body"])
        return self._forward(
            build_records(self._letter, payloads, sender, receivers), self.spans[0]
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Run any relay shuffles and group the packets by final receiver."""
        for span in self.spans[1:]:
            packets = packets.groupBy("receiver").applyInArrow(
                self._relay(span), PACKET_SCHEMA
            )
        return packets.groupBy("receiver")

    def receive(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return (records, senders) sorted by sender. Records sent together keep their order."""
        messages = self._opened(packets)
        order = np.argsort(messages["sender"], kind="stable")
        return messages["body"][order].view(self.dtype), messages["sender"][order]

    @property
    def _letter(self) -> np.dtype:
        return np.dtype(
            [("body", f"V{self.dtype.itemsize}"), ("sender", "u4"), ("receiver", "u4")]
        )

    def _relay(self, span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packets: pa.concat_tables(
            [self._forward(self._opened(packets), span), filter_state_packets(packets)]
        )

    def _forward(self, messages: np.ndarray, span: int) -> pa.Table:
        next_hops = messages["receiver"] // span * span + messages["sender"] % span
        order = np.argsort(next_hops, kind="stable")
        return _packed(
            messages.take(order),
            next_hops[order],
            _text_field_size(self.dtype),
            is_note=False,
        )

    def _opened(self, packets: pa.Table) -> np.ndarray:
        data_packets = packets.filter(~pc.field("is_note"))
        buffers = _unpack_packets(
            data_packets, self._letter.itemsize, _text_field_size(self.dtype)
        )
        return np.frombuffer(b"".join(buffers), self._letter)


def build_state_packet(records: np.ndarray, owner: int) -> pa.Table:
    """Build a state packet that ``owner`` sends to itself and every hop forwards unchanged."""
    return _packed(records, np.full(len(records), owner), 0, is_note=True)


def filter_state_packets(packets: pa.Table) -> pa.Table:
    """Return only the state packets, which are flagged by ``is_note``."""
    return packets.filter(pc.field("is_note"))


def read_state_packets(packets: pa.Table, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield the records of each state packet."""
    return (
        buffer.view(dtype)
        for buffer in _unpack_packets(filter_state_packets(packets), dtype.itemsize, 0)
    )


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field of ``dtype``."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _packed(
    records: np.ndarray, receivers: np.ndarray, text_bytes: int, is_note: bool
) -> pa.Table:
    """Build one compressed packet per run of consecutive ``records`` with the same receiver.

    The first ``text_bytes`` of each record are compressed as text. The remaining bytes are
    transposed to column-major order first, so that constant bytes compress to almost nothing.
    """
    compress = zstandard.ZstdCompressor().compress
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    texts, numbers = np.hsplit(rows, [text_bytes])
    bounds = find_run_bounds(receivers)
    runs = list(starmap(slice, pairwise(bounds.tolist())))
    columns = [
        receivers[bounds[:-1]].astype(np.int64),
        [is_note] * len(runs),
        [compress(texts[run].tobytes()) for run in runs],
        [compress(numbers[run].T.tobytes()) for run in runs],
    ]
    return pa.table(columns, _ARROW_SCHEMA)


def _unpack_packets(
    packets: pa.Table, record_bytes: int, text_bytes: int
) -> Iterator[np.ndarray]:
    """Decompress each packet and yield its records as raw bytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    for blobs in zip(
        packets["texts"].to_pylist(), packets["numbers"].to_pylist(), strict=True
    ):
        texts, numbers = (np.frombuffer(decompress(blob), np.uint8) for blob in blobs)
        numbers = numbers.reshape(record_bytes - text_bytes, -1).T
        yield np.hstack([texts.reshape(len(numbers), text_bytes), numbers]).ravel()


def _text_field_size(dtype: np.dtype) -> int:
    """Return the byte size of the first field if it is named ``text``, otherwise 0."""
    return dtype[0].itemsize if dtype.names and dtype.names[0] == "text" else 0
