from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from hemline.llm.components import connected_components
from hemline.llm.kernels import vantage
from hemline.llm.simhash import SimHash, find_near_duplicate_edges
from hemline.scaling.frames import create_local_df
from tests.llm.corpus import to_multiset


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def find_component_roots(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def find_pairs_within_distance(values: list[int], distance: int) -> list[tuple]:
    points = np.array(values).view(np.uint64)
    neighbour_indices = (
        np.flatnonzero(np.bitwise_count(points ^ point) <= distance) for point in points
    )
    return [
        (value, values[i])
        for value, indices in zip(values, neighbour_indices)
        for i in indices
    ]


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_sharded_trees_preserve_connected_components(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(6000):
        base = rng.choice(
            [rng.getrandbits(64), rng.choice(values), values[-1], values[1]]
        )
        values.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
        )
    values = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(values), "fingerprint long"),
        distance,
        shard_rows=700,
    ).collect()
    assert find_component_roots(edges) == find_component_roots(
        find_pairs_within_distance(values, distance)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64))
    tree = vantage.build(points, 32, lambda leaf: leaf)
    candidate_leaves = vantage.find_candidate_leaves(
        tree, points, np.zeros(len(points), np.int64), 4
    )
    assert (
        sum(len(leaf) * len(queries) for leaf, queries, _ in candidate_leaves)
        < 0.08 * len(points) ** 2
    )


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 200)),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    assert dict(
        connected_components(
            create_local_df(spark, edges, "node long, other long")
        ).collect()
    ) == find_component_roots(edges)


@pytest.fixture(scope="module")
def true_groups(odd_rows):
    fingerprints = [fingerprint(row[1]) for row in odd_rows]
    roots = find_component_roots(find_pairs_within_distance(fingerprints, 4))
    groups = defaultdict(list)
    for row, value in zip(odd_rows, fingerprints):
        groups[roots.get(value, value)].append((row[0], value))
    return [
        (
            min((doc_id for doc_id, _ in group if doc_id is not None), default=None),
            group,
        )
        for group in groups.values()
    ]


def test_groups_match_brute_force(odd_docs, true_groups):
    assert any(len({value for _, value in group}) > 1 for _, group in true_groups)
    assert to_multiset(SimHash().groups(odd_docs)) == to_multiset(
        (*row, min_id) for min_id, group in true_groups for row in group
    )


def test_deduplicate_keeps_one_row_per_group(odd_docs, true_groups, any_size):
    deduplicated = SimHash().deduplicate(odd_docs).collect()
    assert to_multiset(row[:1] for row in deduplicated) == to_multiset(
        (min_id,) for min_id, _ in true_groups
    )
    assert to_multiset(deduplicated) <= to_multiset(odd_docs)
