"""Queries for the trained ranking models: features, evaluation metrics and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import hybrid, ranker_features
from hemline.operators.boosting import EXTENDED, BoostedRanker, fit_rankers
from hemline.plans import rankers
from hemline.plans.scoring import ScoredHistory
from hemline.scaling.scratch import checkpoint, create_scratch_paths
from hemline.sources.tables import Tables


def _build_extended_ranker(tables: Tables) -> BoostedRanker:
    return BoostedRanker(rankers.extended_training_set(tables), EXTENDED)


def ranker_candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine ranking features for each context-product pair in the collaborative model."""
    return ScoredHistory(Tables(spark, data_dir)).extended_candidates()


def ranker_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated rental with its rating and the nine features of its context-product pair."""
    tables = Tables(spark, data_dir)
    scored_history = ScoredHistory(tables)
    return ranker_features.training_rows(
        tables.rentals, scored_history.extended_candidates(), scored_history.history
    )


def bucketed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write rentals and features as bucketed tables, then join them into training rows without a shuffle."""
    return rankers.store_features(
        Tables(spark, data_dir), *create_scratch_paths(spark, "feature_store")
    ).rows


def ranker_training_rows_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated rental with nine features computed from the other four folds to avoid target leakage."""
    tables = Tables(spark, data_dir)
    return ranker_features.build_out_of_fold_rows(
        tables.rentals, tables.product_vectors
    )


def ranker_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training feature (mean, standard deviation, non-zero share) to detect unmatched join keys."""
    scored_history = ScoredHistory(Tables(spark, data_dir))
    features_with_counts = checkpoint(
        ranker_features.with_row_counts(
            scored_history.extended_candidates(), scored_history.history
        )
    )
    return ranker_features.profile_features(
        features_with_counts, ranker_features.EXTENDED_FEATURES
    )


def boosted_ranker_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: train boosted trees on four features, then generate and evaluate the top 10 products per context."""
    return rankers.rank_with_basic_model(Tables(spark, data_dir)).rows


def boosted_ranker_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per context from the final nine-feature boosted model."""
    tables = Tables(spark, data_dir)
    return hybrid.format_recommendations(
        _build_extended_ranker(tables).lists(), tables.articles, details=()
    )


def boosted_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row with its 80/20 split assignment and the nine-feature model's prediction."""
    return _build_extended_ranker(Tables(spark, data_dir)).predictions()


def boosted_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the four-feature and nine-feature models on the same validation set."""
    basic_ranker, extended_ranker = fit_rankers(
        rankers.extended_training_set(Tables(spark, data_dir))
    )
    return basic_ranker.validation().union(extended_ranker.validation())


def boosted_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, MRR and hit rate for both boosted models to measure the effect of the five extra features."""
    tables = Tables(spark, data_dir)
    basic_ranker, extended_ranker = fit_rankers(rankers.extended_training_set(tables))
    return basic_ranker.rank_metrics(tables.holdout_rentals).union(
        extended_ranker.rank_metrics(tables.holdout_rentals)
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the nine-feature model."""
    return _build_extended_ranker(Tables(spark, data_dir)).importances()


def compare_boosted_with_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: evaluate the nine-feature ranker and the weighted hybrid on the same holdout set and report the winner."""
    return rankers.compare_boosted_with_hybrid(Tables(spark, data_dir)).rows


def evaluate_out_of_fold_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: train and save a ranker on out-of-fold features; return each holdout rental's prediction and ranks."""
    return rankers.evaluate_out_of_fold_ranker(
        Tables(spark, data_dir), *create_scratch_paths(spark, "ranker")
    ).rows


def score_with_stored_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs: train and save the out-of-fold ranker, then load it to score every candidate and flag the top 10."""
    tables, (model_path, output_path) = Tables(spark, data_dir), create_scratch_paths(
        spark, "ranker", "recommendations"
    )
    rankers.train_out_of_fold_ranker(tables, model_path)
    return rankers.score_with_stored_ranker(tables, model_path, output_path).rows


def boosted_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: record both boosted models' validation error per tree, stopping after 50 trees without improvement."""
    return rankers.trace_validation_curves(
        Tables(spark, data_dir), *create_scratch_paths(spark, "rankers")
    ).rows


def boosted_patience_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compare the out-of-fold ranker's cost, error and ranking metrics for early-stopping patience of 1 to 50."""
    return rankers.sweep_patience(Tables(spark, data_dir)).rows


def popularity_aware_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: train a ranker on rental demand instead of ratings; return each candidate's demand and hybrid ranks."""
    return rankers.rank_by_demand(
        Tables(spark, data_dir), *create_scratch_paths(spark, "demand_lists")
    ).rows


def recommend_by_stored_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs: train and save the demand model, then load it to recommend 10 products per context, with their names."""
    tables, (model_path, output_path) = Tables(spark, data_dir), create_scratch_paths(
        spark, "ranker", "demand_lists"
    )
    rankers.train_demand_model(tables, model_path)
    return rankers.recommend_by_stored_demand(tables, model_path, output_path).rows
