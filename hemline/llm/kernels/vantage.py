"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

A node splits its points by Hamming distance to a vantage point. By the triangle inequality, a query at a gap of ``g``
from the split boundary is at least ``g`` away from every point on the other side.

Distances over all 64 bits concentrate around 32, so these gaps are small and would rarely prune a subtree. Each node
therefore measures distance on one of seven bit bands. Hamming distance is the sum over the bands, so gaps crossed in
different bands add up. A query's *bounds* pack the largest gap crossed so far in each band, one byte per band. They
are 0 on the path to the query's own leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.tokens import iter_chunks

_BAND_MASKS = [
    np.uint64((1 << high) - (1 << low))
    for low, high in pairwise((0, 9, 18, 27, 36, 45, 54, 64))
]
_BYTE_LOW_BITS = 0x0101010101010101
_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 11
_EDGE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SplitNode:
    """Internal node. Points within ``radius`` of ``vantage`` on ``band`` go to ``inner``; children may be leaves."""

    band: int
    vantage: np.uint64
    radius: int
    inner: Any
    outer: Any


def build(
    points: np.ndarray,
    leaf_size: int,
    make_leaf: Callable[[np.ndarray], Any],
    first_band: int = 0,
) -> Any:
    """Build a tree over distinct points, using bands round-robin and skipping any that cannot split off a third."""
    if len(points) <= leaf_size:
        return make_leaf(points)
    vantage, splits = points[len(points) // 2], []
    for band in np.roll(np.arange(len(_BAND_MASKS)), -first_band).tolist():
        inner_counts = np.cumsum(np.bincount(_band_distances(points, vantage, band)))
        smaller_side = np.minimum(inner_counts, len(points) - inner_counts)
        splits.append((smaller_side.max(), band, int(smaller_side.argmax())))
        if 3 * smaller_side.max() >= len(points):
            break
    _, band, radius = max(splits)
    is_inner = _band_distances(points, vantage, band) <= radius
    children = [
        build(points[mask], leaf_size, make_leaf, band + 1)
        for mask in (is_inner, ~is_inner)
    ]
    return SplitNode(band, vantage, radius, *children)


def find_candidate_leaves(
    tree: Any, queries: np.ndarray, bounds: np.ndarray, distance: int
) -> Iterator[tuple]:
    """Yield each leaf with the queries that may have a neighbour within ``distance`` in it, and their bounds.

    When a node separates two points, only the inner one crosses the boundary, so each pair is compared once.
    """
    if not isinstance(tree, SplitNode):
        yield tree, queries, bounds
        return
    offset = (
        _band_distances(queries, tree.vantage, tree.band).astype(np.int64) - tree.radius
    )
    band_bound = bounds >> 8 * tree.band & 255
    for child, gap, may_cross in (
        (tree.inner, offset, bounds > 0),
        (tree.outer, 1 - offset, True),
    ):
        new_bounds = bounds + (np.maximum(gap - band_bound, 0) << 8 * tree.band)
        candidates = np.flatnonzero(
            (new_bounds * _BYTE_LOW_BITS >> 56 <= distance) & ((gap <= 0) | may_cross)
        )
        if len(candidates):
            yield from find_candidate_leaves(
                child, queries[candidates], new_bounds[candidates], distance
            )


def route(
    batches: Iterable[pa.RecordBatch], tree: Any, distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own shard and replicate it to shards within range. Leaves are shard ids."""
    for chunk in iter_chunks(
        (batch["fingerprint"].to_numpy() for batch in batches), _QUERY_BATCH_SIZE
    ):
        points = np.concatenate(chunk).view(np.uint64)
        for shard, routed, bounds in find_candidate_leaves(
            tree, points, np.zeros(len(points), np.int64), distance
        ):
            shards = np.full(len(routed), shard, np.int32)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "bounds": bounds,
                    "fingerprint": routed.view(np.int64),
                }
            )


def link_shard(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that form the same connected components as one shard's pairs within ``distance``.

    Rows must be sorted by bounds. The shard's local points come first and are indexed in a tree; points replicated
    from other shards follow and are streamed against it.
    """
    tree = None
    for is_local, parts in groupby(_iter_local_then_replicated(batches), itemgetter(0)):
        if is_local:
            parts = list(parts)
            tree = build(
                np.concatenate([points for _, points, _ in parts]),
                _LEAF_SIZE,
                lambda points: points,
            )
        for chunk in iter_chunks(parts, _QUERY_BATCH_SIZE, lambda part: len(part[1])):
            _, queries, bounds = zip(*chunk)
            pairs = _find_close_pairs(
                tree, np.concatenate(queries), np.concatenate(bounds), distance
            )
            for pair_chunk in iter_chunks(pairs, _EDGE_BATCH_SIZE):
                yield pa.record_batch(
                    _to_star_edges(np.concatenate(pair_chunk).view(np.int64)),
                    ["node", "other"],
                )


def _band_distances(points: np.ndarray, vantage: np.uint64, band: int) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & _BAND_MASKS[band])


def _iter_local_then_replicated(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        bounds = batch["bounds"].to_numpy()
        for is_local, mask in ((True, bounds == 0), (False, bounds > 0)):
            if mask.any():
                yield is_local, points[mask], bounds[mask]


def _find_close_pairs(
    tree: Any, queries: np.ndarray, bounds: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    for points, candidates, _ in find_candidate_leaves(tree, queries, bounds, distance):
        for start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
            batch = candidates[start : start + _COMPARISON_BATCH_SIZE]
            hamming = np.bitwise_count(batch[:, None] ^ points)
            query_idx, point_idx = np.divmod(
                np.flatnonzero((hamming <= distance) & (hamming > 0)), len(points)
            )
            if len(query_idx):
                yield np.column_stack([batch[query_idx], points[point_idx]])


def _to_star_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to one edge from each point to the smallest point in its connected component."""
    points, pairs = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(points))
    while len(pairs):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    non_roots = np.flatnonzero(points[roots] != points)
    return [points[non_roots], points[roots[non_roots]]]
