"""Streaming and incremental batch queries, each processing its input from the beginning into a new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.plans import upkeep
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.tables import Tables
from hemline.streaming.reviews import ReviewCleaningJob


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: clean shop reviews using the training size scale, and flag invalid rows with a rejection reason."""
    reviews = upkeep.clean_new_reviews(
        Tables(spark, data_dir), *create_scratch_paths(spark, "clean_reviews")
    ).rows
    return reviews.select("review_id", "status", *ReviewCleaningJob.cleaned_columns)


def stream_assign_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: assign shop review authors to previously fitted body clusters."""
    return upkeep.assign_new_shoppers(
        Tables(spark, data_dir), *create_scratch_paths(spark, "shopper_clusters")
    ).rows


def stream_smoothed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: update the smoothed rating and fit scores as rentals arrive."""
    return upkeep.update_scores(
        Tables(spark, data_dir), *create_scratch_paths(spark, "live_scores")
    ).rows


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: upsert catalog variants into one row per product, regardless of arrival order."""
    return upkeep.update_catalog(
        Tables(spark, data_dir), *create_scratch_paths(spark, "live_catalog")
    ).rows


def stream_daily_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: track the daily hit rate of the per-context hybrid recommendations on incoming rentals."""
    return upkeep.update_hit_rates(
        Tables(spark, data_dir), *create_scratch_paths(spark, "daily_hit_rates")
    ).rows


def merge_monthly_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mean-rating model incrementally by merging monthly batches of rentals into a table."""
    return upkeep.merge_months(
        Tables(spark, data_dir), *create_scratch_paths(spark, "monthly_means")
    ).rows


def merge_archived_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs: archive the rentals partitioned by month, then merge the mean ratings, reading each partition once."""
    tables, (archive_path, means_path) = Tables(spark, data_dir), create_scratch_paths(
        spark, "rental_archive", "monthly_means"
    )
    upkeep.archive_rentals(tables, archive_path)
    return upkeep.merge_months(tables, means_path, archive=archive_path).rows


def recent_hybrid_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs: archive the rentals partitioned by month, then recommend 10 products per context from the last 6 months."""
    tables, (archive_path, output_path) = Tables(spark, data_dir), create_scratch_paths(
        spark, "rental_archive", "recent_lists"
    )
    upkeep.archive_rentals(tables, archive_path)
    return upkeep.recommend_from_recent_months(tables, output_path, archive_path).rows


def upsert_rating_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of rating patches and return one row per review with its latest rating."""
    return upkeep.merge_patches(
        Tables(spark, data_dir), *create_scratch_paths(spark, "patched_ratings")
    ).rows
