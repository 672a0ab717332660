"""Ranking by a weighted sum of smoothed rating, smoothed fit and style."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.kernels.vectors import mix_leaders
from hemline.operators import catalog
from hemline.scaling.ordering import top_k_products

TOP_K = 10

# The components of the hybrid score, and their weights.
SCORE_COMPONENTS = ["cf_rating_score", "cf_fit_score", "style_score"]
WEIGHTS = (0.5, 0.3, 0.2)
WEIGHT_COLUMNS = ["rating_pct", "fit_pct", "style_pct"]


def get_rated_dress_candidates(
    scores: DataFrame, vectors: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the pairs rated by at least one known user whose product is a catalog dress with a vector."""
    eligible_dresses = catalog.dresses(articles).join(vectors, "product_code", "semi")
    return scores.filter(F.col("n_users") > 0).join(
        eligible_dresses, "product_code", "semi"
    )


def hybrid_lists(
    candidates: DataFrame, weights: Sequence[float] = WEIGHTS, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` candidates per context by ``final_score``, with their ``rank``."""
    score = sum(
        weight * F.col(name)
        for weight, name in zip(weights, SCORE_COMPONENTS, strict=True)
    )
    return top_k_products(candidates.withColumn("final_score", score), "final_score", k)


def format_recommendations(
    ranked_lists: DataFrame,
    articles: DataFrame,
    details: Sequence[str] = (*SCORE_COMPONENTS, "n_users"),
) -> DataFrame:
    """Add product names to the ranked lists and select the output columns, including ``details``."""
    with_names = catalog.with_dress_names(ranked_lists, articles)
    return with_names.select(
        "context", "rank", "product_code", "prod_name", "final_score", *details
    )


def generate_weight_grid(step: int = 10) -> list[tuple[int, int, int]]:
    """Return all combinations of component weights that sum to 100 percent, in multiples of ``step``."""
    return [
        (rating, fit, 100 - rating - fit)
        for rating in range(0, 101, step)
        for fit in range(0, 101 - rating, step)
    ]


def rank_by_weight_grid(
    candidates: DataFrame, weight_grid: Sequence[Sequence[int]], k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` candidates per context for each weight combination, keyed by its percentages.

    Rather than replicating all candidates per combination, each batch is scored for all combinations in one matrix
    multiplication and emits only its local top ``k``. The global top ``k`` is always a subset of those rows.
    """
    batch_top_k = partial(
        mix_leaders, percents=np.array(weight_grid, np.int32), names=WEIGHT_COLUMNS, k=k
    )
    schema = "context string, product_code string, rating_pct int, fit_pct int, style_pct int, final_score double"
    local_top_k = (
        candidates.select(*PAIR_KEYS, *SCORE_COMPONENTS)
        .sortWithinPartitions(PAIR_KEYS)
        .mapInArrow(batch_top_k, schema)
    )
    return top_k_products(local_top_k, "final_score", k, [*WEIGHT_COLUMNS, "context"])
