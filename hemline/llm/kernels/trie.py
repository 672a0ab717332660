"""Prefix-tree similarity join over the sorted shingle sets in one tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.shingles import SHINGLE
from hemline.llm.kernels.tokens import argsort_hashes, iter_chunks, run_starts

SCHEMA = "node long, other long, n_links long"
_ROW_BATCH_SIZE = 10_000


def join_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Run the similarity join within each tile. The input must be sorted by ``tile``.

    Each matched set is emitted once per tile, with a representative of its connected component (``other``) and the
    total weight of its matches (``n_links``).
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    tile_links = (
        _links(list(members), threshold)
        for _, members in groupby(rows, itemgetter("tile"))
    )
    for chunk in iter_chunks(tile_links, _ROW_BATCH_SIZE):
        yield pa.record_batch(
            list(np.concatenate(chunk).T), ["node", "other", "n_links"]
        )


def _links(members: list[dict], threshold: Fraction) -> np.ndarray:
    nodes, weights = (
        np.array([member[name] for member in members]) for name in ("node", "weight")
    )
    components = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for leaf, neighbors in PrefixTree(members, threshold).matches():
        n_links[leaf] += weights[neighbors].sum()
        n_links[neighbors] += weights[leaf]
        should_merge = np.zeros(len(members), bool)
        should_merge[components[neighbors]] = True
        components[should_merge[components]] = components[leaf]
    return np.column_stack([nodes, nodes[components], n_links])[n_links > 0]


class PrefixTree:
    """A trie of the ``indexed`` members, traversed in one vectorized pass by all members flagged as ``probes``.

    Each member has a set ``size``, its sorted ``shingles``, and the positions of the shingles ``owned`` by this tile.
    A pair is reported only if this tile owns its first common shingle, which prevents duplicates across tiles.

    Shingles are mapped to dense ranks, dropping those found in only one member. The trie is stored implicitly as the
    sorted paths and their longest common prefix (LCP) array: a node is a range of paths, and its edge label is their
    common prefix below the parent node.
    """

    def __init__(self, members: list[dict], threshold: Fraction):
        self._threshold, self.comparisons = threshold, 0
        self._sizes = np.array([member["size"] for member in members])
        lengths = np.array(
            [len(member["shingles"]) // SHINGLE.itemsize for member in members]
        )
        shingles = np.frombuffer(
            b"".join(member["shingles"] for member in members), f"S{SHINGLE.itemsize}"
        )
        ranks = _rank_repeated_values(shingles)
        offsets = np.cumsum(lengths) - lengths
        owned_ranks = ranks[
            np.concatenate(
                [offset + member["owned"] for offset, member in zip(offsets, members)]
            )
        ]
        member_ids = np.repeat(np.arange(len(members)), lengths)[ranks >= 0]
        ranks = ranks[ranks >= 0]

        # Store each set as a bitset, along with the number of its shingles that remain after each 64-bit word.
        n_words = ranks.max(initial=0) // 64 + 1
        self._bits = _to_bitset(
            member_ids * n_words * 64 + ranks, len(members) * n_words
        ).reshape(-1, n_words)
        self._owned = _to_bitset(np.unique(owned_ranks[owned_ranks >= 0]), n_words)
        self._lengths = np.bincount(member_ids, minlength=len(members)).astype(np.int32)
        self._beyond = self._lengths[:, None] - np.bitwise_count(self._bits).cumsum(
            axis=1, dtype=np.int32
        )

        self._paths = np.split(ranks, np.cumsum(self._lengths)[:-1])
        indexed_ids = (
            member_id for member_id, member in enumerate(members) if member["indexed"]
        )
        self._leaves = np.array(
            sorted(
                indexed_ids, key=lambda leaf: self._paths[leaf].astype(">u4").tobytes()
            ),
            int,
        )
        self._common = np.array(
            [
                _common_prefix_length(self._paths[a], self._paths[b])
                for a, b in pairwise(self._leaves)
            ]
        )
        self._probes = np.flatnonzero([member["probes"] for member in members])
        self._turns = np.full(len(members), -1)
        self._turns[self._leaves] = np.arange(len(self._leaves))

    def matches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed member that has matches, together with the probes that match it."""
        stack = (
            [(0, len(self._leaves), 0, self._probes, np.zeros(len(self._probes), int))]
            if len(self._leaves)
            else []
        )
        while stack:
            low, high, depth, probes, overlaps = stack.pop()
            leaves = self._leaves[low:high]
            path = self._paths[self._leaves[low]]
            end = (
                self._common[low : high - 1].min(initial=len(path))
                if high - low > 1
                else len(path)
            )
            # In a self-join, only the earlier member of a pair probes the other, so each pair is compared once.
            is_earlier = self._turns[probes] < high - 1
            probes, overlaps, remaining = self._follow(
                path[depth:end], probes[is_earlier], overlaps[is_earlier]
            )

            # Prune with an upper bound on Jaccard similarity: assume that the rest of the probe or of the subtree's
            # longest path matches in full, and use the subtree's smallest set size.
            max_overlap = overlaps + np.minimum(
                remaining, self._lengths[leaves].max() - end
            )
            min_union = self._sizes[probes] + self._sizes[leaves].min() - max_overlap
            is_candidate = (
                max_overlap * self._threshold.denominator
                >= min_union * self._threshold.numerator
            )
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(probes) and high - low == 1:
                yield leaves[0], probes
            elif len(probes):
                splits = low + 1 + np.flatnonzero(self._common[low : high - 1] == end)
                stack += [
                    (*child, end, probes, overlaps)
                    for child in pairwise([low, *splits.tolist(), high])
                ]

    def _follow(
        self, edge: np.ndarray, probes: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Advance the probes along ``edge``, dropping those whose first common shingle belongs to another tile.

        Return the surviving probes, their updated overlaps, and their remaining shingle counts after the edge.
        """
        if not len(edge):
            return probes, overlaps, self._lengths[probes] - overlaps
        self.comparisons += len(edge) * len(probes)
        first_word = edge[0] // 64
        last_word = edge[-1] // 64
        probe_bits = self._bits[probes, first_word : last_word + 1]
        common_bits = probe_bits & _to_bitset(
            edge - 64 * first_word, last_word + 1 - first_word
        )
        edge_overlaps = np.bitwise_count(common_bits).sum(axis=1, dtype=int)
        remaining = self._beyond[probes, last_word] + np.bitwise_count(
            probe_bits[:, -1] >> int(edge[-1] % 64) >> 1
        )

        keep = np.ones(len(probes), bool)
        new_hits = np.flatnonzero((overlaps == 0) & (edge_overlaps > 0))
        word = (common_bits[new_hits] > 0).argmax(axis=1)
        keep[new_hits] = (
            common_bits[new_hits, word]
            & -common_bits[new_hits, word]
            & self._owned[first_word + word]
        )
        return probes[keep], (overlaps + edge_overlaps)[keep], remaining[keep]


def _rank_repeated_values(values: np.ndarray) -> np.ndarray:
    """Return each value's dense rank among the values that occur more than once, or -1 if it is unique."""
    order = argsort_hashes(values)
    is_run_start = run_starts(values[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    ranks = np.empty(len(values), int)
    ranks[order] = np.where(is_repeated, np.cumsum(is_run_start & is_repeated) - 1, -1)
    return ranks


def _to_bitset(positions: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(n_words, np.uint64)
    np.add.at(bits, positions // 64, np.uint64(1) << (positions % 64).astype(np.uint64))
    return bits


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return np.append(left[:min_length] != right[:min_length], True).argmax()
