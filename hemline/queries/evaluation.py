"""Queries for rating error and ranking metrics, using cross-validation and the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import (
    backtest,
    collaborative,
    cross_validation,
    hybrid,
    list_quality,
    rating_errors,
)
from hemline.operators.collaborative import RentalHistory
from hemline.operators.significance import compute_paired_gains
from hemline.plans import scoring
from hemline.plans.scoring import ScoredHistory
from hemline.scaling.frames import create_local_df
from hemline.scaling.ordering import top_k_products
from hemline.sources.tables import Tables


def kfold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated rental to one of five random folds and predict its rating from the other four."""
    return cross_validation.fold_predictions(Tables(spark, data_dir).rentals)


def kfold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of the mean-rating model for each of five folds, plus the average."""
    return cross_validation.fold_errors(Tables(spark, data_dir).rentals)


def precision_recall_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall for the three highest-rated products in each context."""
    tables = Tables(spark, data_dir)
    recommendations = collaborative.top_products_by_mean_rating(
        collaborative.pair_means(tables.rentals)
    )
    return list_quality.compute_precision_recall(
        recommendations, tables.holdout_rentals
    )


def evaluate_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compute precision@3, recall@3, F1@3 and RMSE of the mean-rating model on the holdout set."""
    return scoring.evaluate_mean_model(Tables(spark, data_dir)).rows


def evaluate_dress_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compute recall, MRR and hit rate of the shoppers' top 10 dresses over all holdout rows."""
    return scoring.evaluate_dress_hybrid(Tables(spark, data_dir)).rows


def hybrid_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, MRR and hit rate of the per-context hybrid recommendations on the holdout set."""
    tables = Tables(spark, data_dir)
    return list_quality.context_rank_metrics(
        ScoredHistory(tables).hybrid_lists(), tables.holdout_rentals
    )


def compare_hybrid_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking metrics of the weighted hybrid with the mean-rating baseline."""
    tables = Tables(spark, data_dir)
    scored_history = ScoredHistory(tables)
    baseline_recs = collaborative.top_products_by_mean_rating(
        scored_history.history.pair_means(), hybrid.TOP_K
    )
    comparison = list_quality.compare_recommendations(
        tables.holdout_rentals,
        baseline=baseline_recs,
        hybrid=scored_history.hybrid_lists(),
    )
    return comparison.drop("n_evaluated")


def list_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains of the smoothed and hybrid models over the mean-rating baseline, with confidence intervals."""
    tables = Tables(spark, data_dir)
    scored_history = ScoredHistory(tables)
    baseline_recs = collaborative.top_products_by_mean_rating(
        scored_history.history.pair_means(), hybrid.TOP_K
    )
    smoothed_recs = top_k_products(
        scored_history.scores, "cf_rating_score", hybrid.TOP_K
    )
    return compute_paired_gains(
        tables.holdout_rentals,
        baseline_recs,
        {"smoothed": smoothed_recs, "hybrid": scored_history.hybrid_lists()},
    )


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ranking metrics for all 66 combinations of rating, fit and style weights in 10% steps."""
    tables = Tables(spark, data_dir)
    weight_grid = hybrid.generate_weight_grid()
    recommendations = hybrid.rank_by_weight_grid(
        ScoredHistory(tables).candidates(), weight_grid
    )
    variants = create_local_df(
        spark, weight_grid, ", ".join(f"{name} int" for name in hybrid.WEIGHT_COLUMNS)
    )
    return list_quality.variant_rank_metrics(
        recommendations, tables.holdout_rentals, variants
    ).drop("hit_rate_at_10")


def rating_predictor_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, RMSE and R-squared for five simple rating predictors, as baselines for the trained models."""
    tables = Tables(spark, data_dir)
    return rating_errors.compute_baseline_errors(
        RentalHistory.of(tables.rentals), tables.holdout_rentals
    )


def smoothing_strength_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for six smoothing strengths to validate the default of 5."""
    tables = Tables(spark, data_dir)
    errors = rating_errors.compute_smoothing_errors(
        RentalHistory.of(tables.rentals), tables.holdout_rentals
    )
    return errors.select("strength", "n_compared", "rmse")


def backtest_hybrid_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hybrid on holdout rentals per month and context, training only on earlier rentals."""
    tables = Tables(spark, data_dir)
    return backtest.backtest_by_month(
        tables.rentals, tables.holdout_rentals, tables.product_vectors
    )
