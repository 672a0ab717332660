"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hemline.kernels.frequent import summarize_phrases
from hemline.kernels.vectors import assign_shards
from hemline.queries import (
    bodies,
    diagnostics,
    ratings,
    ratings_sql,
    review_texts,
    review_texts_sql,
    reviews_sql,
)
from hemline.queries.shared_sql import HOLDOUT, TRAIN
from tests.compare import assert_tables_equal, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data", ["odd_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data(request):
    return request.getfixturevalue(request.param)


@parametrize_datasets
def test_phrase_estimates(spark, data):
    exact = run_sql(data, review_texts_sql.PHRASE_COUNTS).to_pandas()
    estimates = review_texts.approx_review_phrases(spark, data).toPandas()
    assert set(estimates.rented_for) == set(exact.rented_for)
    for occasion, top_phrases in estimates.groupby("rented_for"):
        counts = exact[exact.rented_for == occasion].set_index("phrase").occurrences
        error_bound = 0.0002 * counts.sum()
        sorted_phrases = top_phrases.sort_values(
            ["estimate", "phrase"], ascending=[False, True]
        )
        assert sorted_phrases["rank"].tolist() == list(
            range(1, min(30, len(counts)) + 1)
        )
        assert set(top_phrases.n_phrases) == {counts.sum()}
        assert (
            abs(counts[top_phrases.phrase].to_numpy() - top_phrases.estimate).max()
            <= error_bound
        )
        assert (
            counts.drop(top_phrases.phrase)
            <= counts[top_phrases.phrase].min() + 2 * error_bound
        ).all()


def test_phrase_summary_error_bound_holds_under_eviction():
    rng = random.Random(1)
    stream = [
        (rng.choice("aab"), str(int(rng.paretovariate(0.3)))) for _ in range(20_000)
    ]
    stream += [("a", "late" if i % 10 == 0 else f"once{i}") for i in range(10_000)]
    stream += [("flat", str(i)) for i in range(999)]
    table = pa.table(list(zip(*stream)), ["rented_for", "phrase"])
    summary = pa.Table.from_batches(
        summarize_phrases(iter(table.to_batches(10)), counters=40)
    )
    estimates = {
        (row["rented_for"], row["phrase"]): row["seen"] for row in summary.to_pylist()
    }

    group_sizes = Counter(group for group, _ in stream)
    assert Counter(group for group, _ in estimates) == dict.fromkeys(group_sizes, 41)
    for (group, phrase), count in Counter(stream).items():
        assert estimates[group, None] == group_sizes[group]
        assert 0 <= count - estimates.get((group, phrase), 0) <= group_sizes[group] / 41


@parametrize_datasets
def test_smoothed_score_estimates(spark, data):
    estimates_df = ratings.approx_smoothed_scores(spark, data)
    assert_tables_equal(
        estimates_df.select(estimates_df.columns[:4]),
        run_sql(data, ratings_sql.PAIR_MEANS),
    )
    exact = (
        run_sql(data, ratings_sql.SMOOTHED_SCORES)
        .to_pandas()
        .drop(columns="cf_rating_score")
    )
    joined = estimates_df.toPandas().merge(exact)
    n_users = joined.n_users_estimate
    global_mean = run_sql(data, "SELECT avg(rating) FROM rentals")[0][0].as_py()
    assert (abs(n_users - joined.n_users) <= 0.05 * joined.n_users).all()
    assert np.allclose(
        joined.cf_rating_score,
        (5 * global_mean + n_users * joined.mean_rating) / (5 + n_users),
        rtol=1e-12,
    )


@parametrize_datasets
def test_quartile_estimates(spark, data):
    splits = {
        "train": reviews_sql.CLEAN_RENTAL_REVIEWS,
        "test": reviews_sql.CLEAN_SHOP_REVIEWS,
    }
    exact = {
        split: run_sql(
            data, f"SELECT *, try_cast(bra_size AS DOUBLE) AS band FROM ({sql})"
        ).to_pandas()
        for split, sql in splits.items()
    }
    estimates = bodies.approx_body_quantiles(spark, data).collect()
    assert len({row[:3] for row in estimates}) == 18
    for row in estimates:
        values = exact[row.split][row.feature].dropna()
        quantile = row.percent / 100
        assert row.n_values == len(values) and row.estimate in set(values)
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * len(values) - 1


@parametrize_datasets
def test_match_count_estimates(spark, data):
    entities = {
        "product": "product_code",
        "context": "context",
        "pair": "context || '/' || product_code",
    }
    estimates = diagnostics.approx_match_counts(spark, data).collect()
    assert sorted(row.entity for row in estimates) == sorted(entities)
    for row in estimates:
        train, test = (
            run_sql(data, f"SELECT {entities[row.entity]} FROM {split}")[0]
            .drop_null()
            .to_pylist()
            for split in (TRAIN, HOLDOUT)
        )
        union = set(train) | set(test)
        intersection = set(train) & set(test)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row[3:6] == pytest.approx(
            (len(set(train)), len(set(test)), len(union)), rel=0.05
        )
        assert row.common_estimate == pytest.approx(
            len(intersection), abs=0.05 * len(union)
        )


def test_nearby_cells_share_a_shard_unless_size_limit_is_exceeded():
    centroids = np.array([[1, 0.1], [-1, 0.1], [1, -0.1], [-1, -0.1]])
    shards = assign_shards(centroids, np.array([5, 50, 5, 1]), limit=10)
    assert shards[0] == shards[2]
    assert sorted(shards[1:]) == [0, 1, 2]
