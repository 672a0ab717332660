from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from hemline.errors import InvalidInputError
from hemline.llm.kernels.maxscore import Segment
from hemline.llm.search import quantize_vector, top_k
from tests.llm.corpus import to_multiset, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector map<int, long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(query[term] * candidate.get(term, 0) for term in query)
            for vec_id, candidate in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(
    ("terms", "filled", "weights"),
    [(12, 12, (-3, 4)), (400, 6, (1, 50)), (30, 5, (-9, 2))],
)
def test_top_k_matches_brute_force_on_dense_sparse_and_tied_vectors(
    spark, terms, filled, weights
):
    rng = random.Random(terms)
    vectors = {
        vec_id: {
            term: rng.randrange(*weights)
            for term in rng.sample(range(terms), rng.randrange(filled + 1))
        }
        for vec_id in range(-200, 1600)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 30 == 0}
    input_dfs = [
        spark.createDataFrame(list(side.items()), VECTORS_SCHEMA)
        for side in (queries, vectors)
    ]
    assert to_multiset(
        top_k(*input_dfs, k=7, shard_rows=900, block_rows=25)
    ) == to_multiset(brute_force_top_k(queries, vectors, 7))


def test_non_essential_lists_are_probed_only_for_competitive_vectors(monkeypatch):
    rare_term, common_term = 0, 1
    rows = [{"terms": [rare_term, common_term], "weights": [50, 1]}] + [
        {"terms": [common_term], "weights": [2]}
    ] * 99
    segment = Segment(pa.Table.from_pylist(rows))
    probe_sizes = []
    original_probe = segment._probe
    monkeypatch.setattr(
        segment,
        "_probe",
        lambda entry, candidates: probe_sizes.append(len(candidates))
        or original_probe(entry, candidates),
    )
    matches, scores = segment.above(
        np.array([rare_term, common_term]), np.array([1, 1]), threshold=10
    )
    assert (matches.tolist(), scores.tolist(), probe_sizes) == ([0], [51], [1])


def test_ignores_invalid_rows_and_counts_duplicates_once(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (2, [0.5, 0.5, 9.0]),
        (3, []),
        (4, [0.5, 0.5]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [-math.inf]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        )
    )
    vectors_df = embeddings_df.withColumn("vector", quantize_vector("embedding", 4))
    result_df = top_k(vectors_df.filter("vec_id IN (1, 5, 7)"), vectors_df, 9)
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 2, 6), (1, 2, 4, 6), (1, 3, 3, 0)]
    )
    assert top_k(vectors_df.limit(0), vectors_df, 9).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 9).isEmpty()


def test_large_weights_score_exactly_or_raise_on_overflow(spark):
    vectors_df = spark.createDataFrame([(1, {0: 2**31 + 1})], VECTORS_SCHEMA)
    assert (
        top_k(vectors_df, vectors_df, 1, exclude_self=False).first().score
        == (2**31 + 1) ** 2
    )
    with pytest.raises(InvalidInputError):
        top_k(vectors_df, spark.createDataFrame([(2, {0: 2**40})], VECTORS_SCHEMA), 1)
