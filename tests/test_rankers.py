"""Tests for the gradient-boosted rankers: quality on held-out rentals and consistency across outputs."""

from __future__ import annotations

import numpy as np
import pytest
from hemline.functions.keys import PAIR_KEYS
from hemline.operators.ranker_features import EXTENDED_FEATURES
from hemline.queries import evaluation_sql, rankers, rankers_sql
from hemline.queries.shared_sql import HOLDOUT
from hemline.sources.schemas import SMOOTHED_SCORES
from tests.compare import assert_tables_equal, run_sql


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


@pytest.fixture(scope="module")
def predicted(spark, medium_dir):
    training = run_sql(medium_dir, rankers_sql.TRAINING_ROWS).to_pandas()
    predictions = rankers.boosted_validation_predictions(spark, medium_dir).toPandas()
    joined = training.merge(predictions, on=["rental_id", "rating"])
    assert len(joined) == len(predictions) == len(training)
    return joined


@pytest.fixture(scope="module")
def best_by_prediction(predicted):
    pairs = predicted.drop_duplicates(PAIR_KEYS).assign(
        order=lambda pdf: -pdf.predicted_rating.round(6)
    )
    top_k = (
        pairs.sort_values(["context", "order", "product_code"])
        .groupby("context")
        .head(10)
    )
    return top_k.assign(rank=top_k.groupby("context").cumcount() + 1)


def test_validation_split_is_20_percent_and_each_pair_has_one_prediction(predicted):
    assert (
        abs((predicted.split == "validation").sum() - len(predicted) / 5)
        < 2 * len(predicted) ** 0.5
    )
    assert (predicted.groupby(PAIR_KEYS).predicted_rating.nunique() == 1).all()


def test_both_models_beat_smoothed_rating_baseline(spark, medium_dir, predicted):
    validation = predicted[predicted.split == "validation"]
    metrics = {
        row.model: row
        for row in rankers.boosted_validation_metrics(spark, medium_dir).collect()
    }
    assert {name: row.n_features for name, row in metrics.items()} == {
        "basic": 4,
        "extended": 9,
    }
    for row in metrics.values():
        assert (row.n_rows, row.n_validation) == (len(predicted), len(validation))
        assert 1 <= row.n_trees <= 1000
        assert row.rmse < 0.95 * rmse(validation.rating - validation.cf_rating_score)
    expected_rmse = rmse(validation.rating - validation.predicted_rating)
    assert metrics["extended"][-2:] == pytest.approx(
        (expected_rmse, 1 - expected_rmse**2 / validation.rating.var(ddof=0)), rel=1e-9
    )


def test_recommendations_match_top_predictions(spark, medium_dir, best_by_prediction):
    actual = rankers.boosted_ranker_extended(spark, medium_dir).select(
        "context", "rank", "product_code", "final_score"
    )
    expected = best_by_prediction[
        ["context", "rank", "product_code", "predicted_rating"]
    ]
    assert sorted(actual.collect()) == list(expected.itertuples(index=False))


@pytest.fixture(scope="module")
def ranks(medium_dir, best_by_prediction):
    """Return the product's rank for each holdout rental with a context, or NaN if it was not recommended."""
    holdout = run_sql(
        medium_dir,
        f"SELECT context, product_code FROM {HOLDOUT} WHERE context IS NOT NULL",
    ).to_pandas()
    return holdout.merge(best_by_prediction, how="left")["rank"]


def test_rank_metrics_are_consistent_with_recommendations(spark, medium_dir, ranks):
    basic, extended = sorted(rankers.boosted_rank_metrics(spark, medium_dir).collect())
    hit_rate = ranks.notna().mean()
    assert extended[1:] == pytest.approx(
        (len(ranks), ranks.count(), hit_rate, (1 / ranks).fillna(0).mean(), hit_rate)
    )
    assert (
        basic[:2] == ("basic", len(ranks))
        and basic.recall_at_10 / 10 < basic.mrr_at_10 < basic.recall_at_10
    )


def test_hybrid_comparison_is_consistent_with_recommendations(spark, medium_dir, ranks):
    hybrid = run_sql(medium_dir, evaluation_sql.HYBRID_METRICS).to_pylist()[0]
    comparison = rankers.compare_boosted_with_hybrid(spark, medium_dir).collect()
    for row in comparison:
        boosted = (
            (1 / ranks).fillna(0).mean()
            if row.metric == "mrr_at_10"
            else ranks.notna().mean()
        )
        assert row[1:4] == pytest.approx((len(ranks), hybrid[row.metric], boosted))
        assert row.improvement_pct == pytest.approx(100 * (boosted / row.hybrid - 1))
    mean_lift = np.mean([row.improvement_pct for row in comparison])
    assert [row.verdict for row in comparison] == [
        "boosted" if mean_lift > 5 else "hybrid" if mean_lift < -5 else "similar"
    ] * 3


def test_importances_do_not_depend_on_row_order_or_strategy(
    spark, odd_dir, shuffled_dir, request
):
    importances = rankers.boosted_feature_importance(spark, odd_dir)
    sorted_rows = sorted(
        importances.collect(), key=lambda row: (-row.importance, row.feature)
    )
    assert [row.rank for row in sorted_rows] == list(range(1, 10))
    assert {row.feature for row in sorted_rows} == set(EXTENDED_FEATURES)
    assert sum(row.importance for row in sorted_rows) == pytest.approx(1)
    request.getfixturevalue("as_if_huge")
    assert_tables_equal(
        rankers.boosted_feature_importance(spark, shuffled_dir), importances
    )
