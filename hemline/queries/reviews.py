"""Queries that parse, clean and patch the raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import cleaning, patches
from hemline.plans import preparation
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.schemas import RATING_PATCHES
from hemline.sources.tables import Tables

_ID_COLUMNS = ["review_id", "user_id", "item_id"]
_PARSED_COLUMNS = ["height_cm", "weight_kg", "bra_size", "cup_size", "size_number"]


def parse_rental_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text height, weight, bust and size of each rental review into numbers and standard labels."""
    return cleaning.parse_rental_reviews(Tables(spark, data_dir).rental_reviews).select(
        "review_id", *_PARSED_COLUMNS
    )


def unify_review_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reviews of both sources with a common schema, units and rating scale."""
    tables = Tables(spark, data_dir)
    unified_df = cleaning.union_splits(
        cleaning.parse_rental_reviews(tables.rental_reviews),
        cleaning.parse_shop_reviews(tables.shop_reviews),
    )
    return unified_df.select(
        "split",
        *_ID_COLUMNS,
        "is_dress",
        "rating",
        "fit",
        "rented_for",
        *_PARSED_COLUMNS,
    )


def clean_rental_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train source's dress reviews that have a height and a size, with sizes scaled to 0..10."""
    reviews_df = Tables(spark, data_dir).rental_reviews
    train_df = cleaning.clean(
        cleaning.parse_rental_reviews(reviews_df), cleaning.fit_size_scaler(reviews_df)
    )
    return train_df.select(
        *_ID_COLUMNS, "rating", "fit", "rented_for", *cleaning.BODY_COLUMNS
    )


def clean_shop_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test source's valid dress reviews, converted to the train source's units and size scale."""
    tables = Tables(spark, data_dir)
    size_scaler = cleaning.fit_size_scaler(tables.rental_reviews)
    test_df = cleaning.clean(
        cleaning.parse_shop_reviews(tables.shop_reviews), size_scaler
    )
    return test_df.select(*_ID_COLUMNS, "rating", "fit", *cleaning.BODY_COLUMNS).drop(
        "weight_kg"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each cleaning step, and how many of those are unrated, per source."""
    tables = Tables(spark, data_dir)
    return cleaning.union_splits(
        cleaning.funnel(cleaning.parse_rental_reviews(tables.rental_reviews)),
        cleaning.funnel(cleaning.parse_shop_reviews(tables.shop_reviews)),
    )


def write_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write both sources' cleaned reviews and return the funnel and skipped-line counts observed during the write."""
    return preparation.write_clean_reviews(
        Tables(spark, data_dir),
        *create_scratch_paths(spark, "clean_train", "clean_test"),
    ).rows


def unreadable_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value that fails to parse, to help explain dropped rows."""
    tables = Tables(spark, data_dir)
    return cleaning.union_splits(
        cleaning.find_unparseable_values(
            tables.rental_reviews, ["height", "weight", "bust_size", "size"]
        ),
        cleaning.find_unparseable_values(tables.shop_reviews, ["height", "size"]),
    )


def apply_rating_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite review ratings with ratings supplied later, returning one row per review and matching patch."""
    tables = Tables(spark, data_dir)
    patched_df = patches.apply_patches(
        tables.rental_reviews, tables.read_if_present(RATING_PATCHES)
    )
    return patched_df.select(*_ID_COLUMNS, "original_rating", "rating", "patched")


def missing_rating_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unrated reviews per garment category, and how many can be filled from review text or a patch."""
    tables = Tables(spark, data_dir)
    return patches.rating_backlog(tables.rental_reviews, tables.rating_patches)


def prepare_train_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: patch and clean the rental reviews, assign each a random dress and occasion, and write the train set."""
    output_paths = create_scratch_paths(spark, "train_set", "size_scale.json")
    return preparation.prepare_train_set(
        Tables(spark, data_dir), *output_paths
    ).rows.select(preparation.SET_COLUMNS)


def prepare_test_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: clean the shop reviews, assign each a dress from the 60% sample and an occasion, and write the test set."""
    tables = Tables(spark, data_dir)
    size_scaler = cleaning.fit_size_scaler(tables.rental_reviews)
    test_df = preparation.prepare_test_set(
        tables, *create_scratch_paths(spark, "test_set"), size_scaler
    ).rows
    return test_df.select(preparation.SET_COLUMNS).drop("weight_kg")
