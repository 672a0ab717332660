"""Collaborative filtering queries that aggregate ratings by context and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import collaborative
from hemline.plans import scoring
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.tables import Tables


def context_product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per context and product (the baseline model)."""
    return collaborative.pair_means(Tables(spark, data_dir).rentals)


def rating_matrix_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean ratings per product and occasion into one column for each of the 10 body groups."""
    return collaborative.group_matrix(Tables(spark, data_dir).rentals)


def rating_matrix_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean ratings per context into columns for the 100 most-rated products, plus one for all others."""
    return collaborative.product_matrix(context_product_means(spark, data_dir))


def build_smoothed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write rating and fit scores per context and product, shrunk toward the global mean when users are few."""
    return scoring.build_smoothed_scores(
        Tables(spark, data_dir), *create_scratch_paths(spark, "smoothed_scores")
    ).rows


def approx_smoothed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed ratings in one shuffle using approximate user counts, for data too large to count exactly."""
    return collaborative.estimate_smoothed_scores(Tables(spark, data_dir).rentals)


def best_and_worst_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 contexts by average smoothed rating."""
    history = collaborative.RentalHistory.of(Tables(spark, data_dir).rentals)
    return collaborative.top_and_bottom_contexts(history.smoothed_scores())
