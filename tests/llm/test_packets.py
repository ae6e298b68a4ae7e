import numpy as np
import pyarrow as pa
import pytest

from milekeeper.llm.packets import Inbox, make_packet, scatter


@pytest.mark.parametrize("size", [0, 1, 200_000])
def test_scatter_partitions_entries_by_shard(size):
    rng = np.random.default_rng(0)
    columns = {
        "key": rng.integers(2**64, size=size, dtype=np.uint64),
        "count": rng.integers(-5, 2**40, size=2 * size)[::2],
        "weight": rng.random(size, np.float32),
        "bytes": rng.integers(256, size=(size, 3), dtype=np.uint8),
    }
    shards = rng.choice([0, 70_000], size)
    packets = [
        make_packet(
            70_000, "entries", **{name: values[:0] for name, values in columns.items()}
        )
    ]
    packets += scatter(shards, "entries", **columns)

    inbox = Inbox(
        pa.Table.from_pylist(
            [packet._asdict() for packet in packets if packet.shard == 70_000]
        )
    )
    assert "entries" in inbox and "others" not in inbox
    for name, values in inbox["entries"].items():
        np.testing.assert_array_equal(
            values, columns[name][shards == 70_000], strict=True
        )
