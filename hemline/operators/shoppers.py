"""Join per-context recommendations to individual shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.draws import random_sort_key
from hemline.operators.list_quality import drop_null_contexts
from hemline.scaling.joins import join_lookup
from hemline.scaling.ordering import aggregate_product_codes
from hemline.settings import SEED

# 1-based position of the holdout row used as the example shopper.
EXAMPLE_SHOPPER_POSITION = 6


def _join_recommendations(
    shoppers: DataFrame, context_recommendations: DataFrame
) -> DataFrame:
    joined = join_lookup(
        shoppers, context_recommendations, ["context"], spread_by="rental_id"
    )
    reordered = joined.select(
        *shoppers.columns, *context_recommendations.drop("context").columns
    )
    return reordered.withColumn(
        "recommended", F.coalesce("recommended", F.array().cast("array<string>"))
    )


def recommend_for_shoppers(holdout: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return each holdout row with the product codes ``recommended`` for its context, in rank order."""
    return _join_recommendations(
        holdout.select("rental_id", "user_id", "context"),
        aggregate_product_codes(recommendations),
    )


def build_shopper_cards(
    holdout: DataFrame, rentals: DataFrame, recommendations: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return peer statistics and recommendations per shopper with a body group, flagging one random row as ``spot_check``."""
    shoppers = holdout.filter(F.col("body_group").isNotNull()).select(
        "rental_id", "user_id", "context", "height_cm"
    )
    peer_stats = (
        drop_null_contexts(rentals)
        .groupBy("context")
        .agg(F.count("*").alias("n_peers"), F.avg("height_cm").alias("peer_height_cm"))
    )
    sampled_rental_id = shoppers.agg(
        F.min_by("rental_id", random_sort_key("rental_id", "spot check", seed))
    ).scalar()
    cards = _join_recommendations(
        shoppers,
        peer_stats.join(aggregate_product_codes(recommendations), "context", "left"),
    )
    return cards.fillna(0, ["n_peers"]).withColumn(
        "spot_check", F.col("rental_id") == sampled_rental_id
    )


def get_nth_shopper_recommendations(
    holdout: DataFrame, recommendations: DataFrame, n: int = EXAMPLE_SHOPPER_POSITION
) -> DataFrame:
    """Return the IDs and recommendations of the ``n``-th holdout row by ``rental_id``, or of the first if there are fewer."""
    first_rows = (
        holdout.select("rental_id", "user_id", "context").orderBy("rental_id").limit(n)
    )
    shopper = F.struct(*first_rows.columns)
    selected = first_rows.agg(
        F.when(F.count("*") == n, F.max(shopper))
        .otherwise(F.min(shopper))
        .alias("shopper")
    )
    return (
        F.broadcast(selected.select("shopper.*"))
        .join(recommendations, "context")
        .select("rental_id", "user_id", *recommendations.columns)
    )


def get_top_context_recommendations(
    holdout: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the recommendations for the context with the most holdout rentals, with that count as ``n_holdout``."""
    counts = (
        drop_null_contexts(holdout)
        .groupBy("context")
        .agg(F.count("*").alias("n_holdout"))
    )
    return recommendations.join(
        F.broadcast(counts.orderBy(F.desc("n_holdout"), "context").limit(1)), "context"
    )
