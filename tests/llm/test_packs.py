from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hemline.llm.kernels import repeats
from hemline.llm.kernels.packs import PackLayout

LAYOUT = PackLayout({"key": "S12", "row": "<i8"}, ("row",), buckets=100, fan_out=5)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_records_round_trip_through_all_shuffles_in_order(size):
    rng = np.random.default_rng(size)
    keys = np.frombuffer(rng.bytes(12 * size), "S12")
    rows = rng.integers(-(2**63), 2**63, size)
    records = LAYOUT.records(rng.integers(100, size=size), key=keys, row=rows)
    packs = pa.table(LAYOUT.pack(records))
    assert LAYOUT.widths == [25, 5, 1] and len(packs) <= 5
    for width in LAYOUT.widths[1:]:
        packs = pa.Table.from_batches(
            LAYOUT.repack(packs.to_batches(), width), packs.schema
        )
    assert LAYOUT.unpack(packs).tolist() == sorted(
        records.tolist(), key=lambda record: record[0]
    )


def test_hot_window_does_not_skew_buckets():
    layout = PackLayout(repeats.ANCHOR_FIELDS, ("row",), buckets=10, fan_out=10)
    texts = pa.record_batch({"number": range(1000), "text": ["la " * 27] * 1000})
    (packs,) = repeats.anchor_windows([texts], layout, block=18, chunk_bytes=1 << 20)
    assert sorted(packs["size"].to_pylist()) == [1000] * 9 + [1001]


def test_partitioning_is_deterministic_when_retry_reorders_records():
    records = LAYOUT.records(
        np.random.default_rng(0).integers(100, size=500), key=b"", row=np.arange(500)
    )
    original, retried = (LAYOUT.pack(ordering) for ordering in (records, records[::-1]))
    assert original.select(["part", "salt"]) == retried.select(["part", "salt"])
    for repacked, salt in zip(
        LAYOUT.repack([original], 5), original["salt"], strict=True
    ):
        assert set(repacked["salt"]) == {salt}


def test_window_repeated_in_every_chunk_is_combined_between_shuffles():
    layout = PackLayout(repeats.ANCHOR_FIELDS, ("row",), buckets=100, fan_out=10)
    texts = pa.record_batch(
        {"number": range(1000), "text": ["the same passage"] * 1000}
    )
    batches = list(repeats.anchor_windows([texts], layout, block=3, chunk_bytes=1))
    packs = pa.Table.from_batches(layout.repack(batches, 1, repeats.combine))
    assert len(batches) == 1000 and sorted(packs["size"].to_pylist()) == [100] * 9 + [
        101
    ]
