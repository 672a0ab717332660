"""Recommendation queries for the mean-rating and weighted hybrid models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import (
    catalog,
    collaborative,
    encoding,
    hybrid,
    sentiment,
    shoppers,
)
from hemline.plans import full_run
from hemline.plans.scoring import ScoredHistory
from hemline.scaling.scratch import checkpoint, create_scratch_paths
from hemline.sources.tables import Tables

# A small lexicon used in place of a pretrained sentiment model.
_POSITIVE_WORDS = ("gorgeous", "flattering", "lovely", "stunning", "comfy", "elegant")
_NEGATIVE_WORDS = ("scratchy", "flimsy", "awkward", "frumpy", "stained", "itchy")


def recommend_by_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products per context by mean rating, with product names."""
    tables = Tables(spark, data_dir)
    recommendations = collaborative.top_products_by_mean_rating(
        collaborative.pair_means(tables.rentals)
    )
    recs_with_names = recommendations.join(
        catalog.product_names(tables.articles), "product_code", "left"
    )
    return recs_with_names.select(
        "context", "rank", "product_code", "prod_name", "mean_rating"
    )


def shopper_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each holdout shopper's context, peers and top 3 products, flagging a random row for a spot check."""
    tables = Tables(spark, data_dir)
    recommendations = collaborative.top_products_by_mean_rating(
        collaborative.pair_means(tables.rentals)
    )
    return shoppers.build_shopper_cards(
        tables.holdout_rentals, tables.rentals, recommendations
    )


def hybrid_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per context by 0.5 * smoothed rating + 0.3 * smoothed fit + 0.2 * style score."""
    tables = Tables(spark, data_dir)
    return hybrid.format_recommendations(
        ScoredHistory(tables).hybrid_lists(), tables.articles
    )


def hybrid_top_ten_from_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid recommendations using style embeddings computed from catalog text, for when none are provided."""
    tables = Tables(spark, data_dir)
    embeddings = checkpoint(
        encoding.embed_products(
            catalog.style_texts(tables.articles, tables.rentals)
        ).drop("style_text")
    )
    return hybrid.format_recommendations(
        ScoredHistory(tables.using(product_vectors=embeddings)).hybrid_lists(),
        tables.articles,
    )


def example_shopper_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixth holdout shopper's top 10 dresses, with names and score components to explain the ranking."""
    tables = Tables(spark, data_dir)
    recommendations = hybrid.format_recommendations(
        ScoredHistory(tables).dress_lists(tables.articles), tables.articles
    )
    return shoppers.get_nth_shopper_recommendations(
        tables.holdout_rentals, recommendations
    )


def dress_lists_for_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalog dresses for each holdout shopper, limited to those rated in the shopper's context."""
    tables = Tables(spark, data_dir)
    return shoppers.recommend_for_shoppers(
        tables.holdout_rentals, ScoredHistory(tables).dress_lists(tables.articles)
    )


def busiest_context_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid recommendations for the context with the most holdout rentals."""
    recommendations = shoppers.get_top_context_recommendations(
        Tables(spark, data_dir).holdout_rentals, hybrid_top_ten(spark, data_dir)
    )
    return recommendations.select(
        "rank", "context", "n_holdout", "product_code", "prod_name", "final_score"
    )


def raw_reviews_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: label, impute, clean, cluster and score the raw inputs to produce the top 10 products per context."""
    return full_run.run(spark, data_dir, *create_scratch_paths(spark, "full_run")).rows


def run_with_learned_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run the full pipeline with a style encoder trained on the catalog instead of precomputed embeddings."""
    return full_run.run(
        spark, data_dir, *create_scratch_paths(spark, "full_run"), learn_styles=True
    ).rows


def run_with_supplied_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run the full pipeline with a lexicon sentiment model; return each training rating's source and rank."""
    (output_path,) = create_scratch_paths(spark, "full_run")
    sentiment_model = sentiment.make_lexicon_sentiment_model(
        _POSITIVE_WORDS, _NEGATIVE_WORDS
    )
    full_run.run(
        spark, data_dir, output_path, sentiment=sentiment_model, keep_excluded=True
    )
    return full_run.trace_train_ratings(spark, output_path)
