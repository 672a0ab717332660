"""Tests that a search task does not hold all products or all probed cells in memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from hemline.kernels.vectors import CellIndex, read_broadcast_uncached, to_vectors, unit


def test_probing_all_cells_is_exact_and_loads_one_chunk_at_a_time():
    rng = np.random.default_rng(0)
    products, centroids, taste_vectors = (
        rng.normal(size=(count, 64)) for count in (40_000, 400, 200)
    )
    chunks = np.array_split(np.arange(len(products)), 37)
    codes = pa.array(np.arange(len(products)))
    index = CellIndex(
        codes,
        unit(centroids),
        lambda: ((chunk, chunk // 100, products[chunk]) for chunk in chunks),
    )
    users = pa.record_batch(
        {"owner": np.arange(len(taste_vectors)), "taste": to_vectors(taste_vectors)}
    )
    tracemalloc.start()
    actual = index.search(users, probes=len(centroids), k=10)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    expected = np.argsort(
        -np.rint(unit(taste_vectors) @ unit(products).T * 1e6), axis=1, kind="stable"
    )[:, :10]
    assert actual["product_code"].to_pylist() == expected.ravel().tolist()
    assert peak_bytes < products.nbytes / 4


def test_broadcast_value_is_not_cached_after_read(spark):
    broadcast = spark.sparkContext.broadcast(([1], [2]))
    assert read_broadcast_uncached(broadcast) == ([1], [2]) and read_broadcast_uncached(
        broadcast
    ) is not read_broadcast_uncached(broadcast)
