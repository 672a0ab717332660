"""Queries that import CSV files from, and export them to, external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.plans import exchange
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources import exports
from hemline.sources.schemas import REVIEW_EXPORT
from hemline.sources.tables import Tables


def load_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: load review files with varying headers into one typed table, rejecting files missing required columns."""
    output_paths = create_scratch_paths(spark, "loaded_reviews", "refused_files")
    return exchange.load_review_exports(Tables(spark, data_dir), *output_paths).rows


def audit_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the loaded, padded and skipped line counts for each review file."""
    return exports.audit_lines(Tables(spark, data_dir).review_lines, REVIEW_EXPORT)


def load_latin1_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first name listed for each product in the Latin-1 catalog files."""
    return exports.get_first_product_names(Tables(spark, data_dir).catalog_lines)


def review_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: export the rental reviews to CSV and return the rows read back from those files."""
    return exchange.export_reviews_csv(
        Tables(spark, data_dir), *create_scratch_paths(spark, "rental_reviews.csv")
    ).rows


def export_wide_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: export mean ratings as a context-by-product CSV matrix and return each row's width and non-empty count."""
    return exchange.export_rating_matrix(
        Tables(spark, data_dir), *create_scratch_paths(spark, "rating_matrix")
    ).rows
