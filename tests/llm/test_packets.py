"""PacketRouter delivers every record to its receiver, in order and in a bounded number of packets."""

import numpy as np
import pyarrow as pa
import pytest

from sessionlens.llm.packets import (
    PACKET_SCHEMA,
    PacketRouter,
    read_state_packets,
    build_state_packet,
)
from tests.compare import assert_rows_equal

RECORD_DTYPE = np.dtype("i8")
N_SENDERS, N_RECEIVERS = 11, 30


def generate_receivers(sender):
    """Return the receiver of each of a sender's records, indexed by zero-based record number."""
    return np.random.default_rng(sender).integers(N_RECEIVERS, size=40 * sender)


@pytest.mark.parametrize(("fan_out", "n_shuffles"), [(30, 1), (6, 2), (4, 3)])
def test_records_and_state_packets_arrive_in_order(spark, fan_out, n_shuffles):
    router = PacketRouter(RECORD_DTYPE, N_RECEIVERS, fan_out)
    receivers = [generate_receivers(sender) for sender in range(N_SENDERS)]

    def send(rows):
        sender = rows["id"][0].as_py()
        record_packets = router.send(
            np.arange(len(receivers[sender])), receivers[sender], sender
        )
        return pa.concat_tables(
            [record_packets, build_state_packet(np.array([sender]), sender)]
        )

    def receive(packets):
        records, senders = router.receive(packets)
        states = [state.item() for state in read_state_packets(packets, RECORD_DTYPE)]
        received = repr((list(zip(senders.tolist(), records.tolist())), states))
        return pa.table({"receiver": packets["receiver"][:1], "got": [received]})

    def build_expected_row(receiver):
        records = [
            (sender, record_idx)
            for sender in range(N_SENDERS)
            for record_idx in np.flatnonzero(receivers[sender] == receiver).tolist()
        ]
        return receiver, repr((records, [receiver] if receiver < N_SENDERS else []))

    packets = spark.range(N_SENDERS).groupBy("id").applyInArrow(send, PACKET_SCHEMA)
    received_df = router.deliver(packets).applyInArrow(
        receive, "receiver long, got string"
    )
    assert len(router.spans) == n_shuffles
    assert_rows_equal(
        received_df, [build_expected_row(receiver) for receiver in range(N_RECEIVERS)]
    )


@pytest.mark.parametrize("n_receivers", [1, 64, 65, 800, 4097, 25_000_000])
def test_packets_per_sender_are_bounded_by_fan_out(n_receivers):
    receivers = np.random.default_rng(1).integers(n_receivers, size=50_000)
    router = PacketRouter(RECORD_DTYPE, n_receivers, fan_out=64)
    assert len(router.send(receivers, receivers, sender=n_receivers - 1)) <= 64


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        PacketRouter(RECORD_DTYPE, N_RECEIVERS, fan_out=1)
