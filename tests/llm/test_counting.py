from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hemline.llm.kernels.counting import TreeAggregation


def group_packs_by_partition(tables) -> dict[int, pa.Table]:
    packs = pa.concat_tables(tables)
    return {
        partition: packs.filter(pc.field("part") == partition)
        for partition in set(packs["part"].to_pylist())
    }


def simulate_shuffle(
    aggregation: TreeAggregation, blocks: list[np.ndarray]
) -> tuple[list[np.ndarray], int]:
    """Return the global key counts for each block and the maximum number of records received by any bucket."""
    levels = [
        group_packs_by_partition(
            aggregation.send(n, keys, np.ones(len(keys)))
            for n, keys in enumerate(blocks)
        )
    ]
    for level in range(1, aggregation.levels):
        levels.append(
            group_packs_by_partition(
                aggregation.forward(packs, level) for packs in levels[-1].values()
            )
        )
    responses = {}
    for buckets in reversed(levels):
        responses = group_packs_by_partition(
            [
                aggregation.answer(packs[::-1], responses.get(partition))
                for partition, packs in buckets.items()
            ]
        )
    max_load = max(
        pc.sum(packs["size"]).as_py()
        for buckets in levels
        for packs in buckets.values()
    )
    return [aggregation.totals(responses[n]) for n in range(len(blocks))], max_load


@pytest.mark.parametrize(
    "counting",
    [
        TreeAggregation(1, 1),
        TreeAggregation(64, 1),
        TreeAggregation(8, 2),
        TreeAggregation(3, 4),
    ],
    ids=str,
)
def test_each_block_receives_global_counts_for_its_keys(counting):
    rng = np.random.default_rng(0)
    keys = np.append(
        rng.integers(2**64, size=500, dtype=np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    )
    blocks = [np.unique(rng.choice(keys, 200)) for _ in range(counting.blocks)]
    expected = Counter(np.concatenate(blocks))
    for block, totals in zip(blocks, simulate_shuffle(counting, blocks)[0]):
        assert totals.tolist() == [expected[key] for key in block]


def test_hot_key_bucket_load_is_bounded_by_fan_out():
    totals, max_load = simulate_shuffle(
        TreeAggregation(4, 4), [np.array([12345], np.uint64)] * 256
    )
    assert np.concatenate(totals).tolist() == [256] * 256 and max_load == 4
