"""Diagnostic queries for rental distributions and model coverage of the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import diagnostics
from hemline.sources.tables import Tables


def body_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of rentals and customers across body groups in the train and test splits."""
    tables = Tables(spark, data_dir)
    return diagnostics.group_sizes(tables.rentals, tables.holdout_rentals)


def context_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental, customer and product counts, mean height and mean rating of each training context."""
    return diagnostics.context_profiles(Tables(spark, data_dir).rentals)


def product_rental_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, rental count, customer count and mean rating of each rented product."""
    tables = Tables(spark, data_dir)
    return diagnostics.product_stats(tables.rentals, tables.articles)


def match_rate_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rates of holdout products, rows and contexts against the training set and the model."""
    tables = Tables(spark, data_dir)
    return diagnostics.match_rates(tables.rentals, tables.holdout_rentals)


def approx_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, contexts and pairs in the training set, the holdout and their overlap."""
    tables = Tables(spark, data_dir)
    return diagnostics.estimate_match_counts(tables.rentals, tables.holdout_rentals)


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each context's presence in the training set, holdout and model, to find contexts that cannot be served."""
    tables = Tables(spark, data_dir)
    return diagnostics.context_coverage(tables.rentals, tables.holdout_rentals)


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each holdout product's presence in the training set, model, catalog and vectors, to find cold starts."""
    tables = Tables(spark, data_dir)
    return diagnostics.product_coverage(
        tables.rentals, tables.holdout_rentals, tables.articles, tables.product_vectors
    )


def reconcile_context_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize legacy context keys to the current format and validate them against their rows and the model."""
    tables = Tables(spark, data_dir)
    return diagnostics.reconcile_tags(tables.holdout_rentals, tables.rentals)
