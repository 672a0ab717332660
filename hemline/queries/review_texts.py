"""Text analytics on reviews: frequent phrases, occasion labels and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import labelling, phrases, sentiment
from hemline.plans import texts
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.tables import Tables


def review_phrases_by_occasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: find the 30 most frequent bigrams and trigrams in the reviews of each stated occasion."""
    return texts.find_review_phrases(Tables(spark, data_dir)).rows


def approx_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top phrases with bounded-size sketches, for when there are too many distinct phrases to shuffle."""
    tables = Tables(spark, data_dir)
    return phrases.estimate_top_phrases(tables.rental_reviews, tables.stop_words)


def label_reviews_by_occasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review with the occasion most similar to its text, to refine the coarse reason its author gave."""
    tables = Tables(spark, data_dir)
    return labelling.label_reviews(
        tables.rental_reviews, tables.occasions, tables.stop_words
    )


def fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: impute missing ratings from review sentiment, keep existing ratings, and write the result."""
    filled_df = texts.fill_missing_ratings(
        Tables(spark, data_dir), *create_scratch_paths(spark, "filled_reviews")
    ).rows
    return filled_df.select(
        "review_id",
        "rating",
        "origin",
        *sentiment.PROBABILITY_COLUMNS,
        "predicted_rating",
        "rating_filled",
    )


def sentiment_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for a 20% holdout of the rated reviews, to validate the sentiment model."""
    validation_df = sentiment.validate_sentiment(Tables(spark, data_dir).rental_reviews)
    return validation_df.select("review_id", "rating", "held_out", "predicted_rating")
