"""Ranking metrics that evaluate recommendation lists against holdout rentals and ratings.

The holdout is aggregated to one row per context and product before it is joined to the recommendations, so
the cost after the first aggregation does not grow with the number of rentals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.functions.numeric import percent, total
from hemline.operators.collaborative import MEAN_LIST_LENGTH, has_pair_keys
from hemline.operators.hybrid import TOP_K
from hemline.operators.rating_errors import error_aggregates, compute_rating_moments
from hemline.scaling.frames import aggregate_to_rows
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint

# Minimum holdout rating for a product to count as relevant.
RELEVANT_RATING = 8.0
# Average improvement, in percent, that a model must exceed to be considered better.
MIN_IMPROVEMENT_PCT = 5.0


def drop_null_contexts(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("context").isNotNull())


def count_rentals_by_pair(holdout: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Count the rentals of each context and product as ``n``."""
    return holdout.groupBy(*PAIR_KEYS, *extra_keys).agg(F.count("*").alias("n"))


def hit_aggregates() -> list[Column]:
    """Return aggregates over rental counts and their recommended ``rank``. They are additive across batches."""
    n, rank = F.col("n"), F.col("rank")
    return [
        total(n).alias("n_evaluated"),
        total(F.when(rank.isNotNull(), n)).alias("n_hits"),
        total(n / rank).alias("reciprocal_ranks"),
    ]


def with_rank_metrics(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Derive ranking metrics from hit totals. Each rental has one product, so recall equals hit rate."""
    hit_rate = F.try_divide("n_hits", "n_evaluated")
    metrics = {
        f"recall_at_{k}": hit_rate,
        f"mrr_at_{k}": F.try_divide("reciprocal_ranks", "n_evaluated"),
        f"hit_rate_at_{k}": hit_rate,
    }
    return totals.withColumns(metrics).drop("reciprocal_ranks")


def rank_metrics(
    recommendations: DataFrame, holdout: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return one row of metrics for the whole holdout. Rows with no context, product or recommendations are misses."""
    top_k = recommendations.filter(F.col("rank") <= k).select(*PAIR_KEYS, "rank")
    return with_rank_metrics(
        count_rentals_by_pair(holdout)
        .join(top_k, PAIR_KEYS, "left")
        .agg(*hit_aggregates()),
        k,
    )


def context_rank_metrics(
    recommendations: DataFrame, holdout: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute :func:`rank_metrics` over rows with a non-null context, returning zeros if there are none."""
    return rank_metrics(recommendations, drop_null_contexts(holdout), k).fillna(0.0)


def variant_rank_metrics(
    recommendations: DataFrame, holdout: DataFrame, variants: DataFrame
) -> DataFrame:
    """Compute :func:`context_rank_metrics` for each row of ``variants``, whose columns are the grouping keys."""
    variant_keys = variants.columns
    evaluated = drop_null_contexts(holdout)
    hits = (
        recommendations.join(count_rentals_by_pair(evaluated), PAIR_KEYS)
        .groupBy(variant_keys)
        .agg(*hit_aggregates())
    )
    totals = variants.join(hits, variant_keys, "left").withColumn(
        "n_evaluated", evaluated.agg(F.count("*")).scalar()
    )
    return with_rank_metrics(totals).fillna(0)


def compare_recommendations(
    holdout: DataFrame, **recs_by_model: DataFrame
) -> DataFrame:
    """Compare two models' recommendations, baseline first. Return one row per metric, with an overall verdict."""
    baseline, challenger = recs_by_model
    baseline_df, challenger_df = (
        context_rank_metrics(recs_by_model[name], holdout).withColumn(
            "model", F.lit(name)
        )
        for name in recs_by_model
    )
    metrics = baseline_df.drop("model", "n_evaluated", "n_hits").columns

    def metric_value(model: str, metric: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(metric)))

    def improvement_pct(metric: str) -> Column:
        baseline_value = metric_value(baseline, metric)
        return percent(
            metric_value(challenger, metric) - baseline_value, baseline_value
        )

    avg_improvement = sum(map(improvement_pct, metrics)) / len(metrics)
    verdict = (
        F.when(avg_improvement > MIN_IMPROVEMENT_PCT, challenger)
        .when(avg_improvement < -MIN_IMPROVEMENT_PCT, baseline)
        .otherwise("similar")
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.max("n_evaluated").alias("n_evaluated"),
            *(metric_value(model, metric).alias(model) for model in recs_by_model),
            improvement_pct(metric).alias("improvement_pct"),
            verdict.alias("verdict"),
        )
        for metric in metrics
    ]
    return aggregate_to_rows(baseline_df.union(challenger_df), rows)


def compute_precision_recall(
    recommendations: DataFrame, holdout: DataFrame, k: int = MEAN_LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and F1 per context with a relevant product. Short lists still count as ``k`` items."""
    relevant_pairs = (
        holdout.filter(has_pair_keys() & (F.col("rating") >= RELEVANT_RATING))
        .select(PAIR_KEYS)
        .distinct()
    )
    n_hits = F.col("n_hits")
    n_relevant = F.col("n_relevant")
    return (
        relevant_pairs.withColumn("liked", F.lit(True))
        .join(recommendations.select(*PAIR_KEYS, "rank"), PAIR_KEYS, "full")
        .groupBy("context")
        .agg(
            F.count("liked").alias("n_relevant"),
            F.count("rank").alias("n_recommended"),
            F.count(F.when(F.col("liked"), F.col("rank"))).alias("n_hits"),
        )
        .filter(n_relevant > 0)
        .withColumns(
            {
                f"precision_at_{k}": n_hits / k,
                f"recall_at_{k}": n_hits / n_relevant,
                f"f1_at_{k}": 2 * n_hits / (k + n_relevant),
            }
        )
    )


def summarize_mean_model(
    pair_means: DataFrame,
    recommendations: DataFrame,
    holdout: DataFrame,
    k: int = MEAN_LIST_LENGTH,
) -> DataFrame:
    """Return one row with :func:`compute_precision_recall` averaged over its contexts, and their rating RMSE."""
    context_metrics = checkpoint(compute_precision_recall(recommendations, holdout, k))
    joined = join_lookup(
        compute_rating_moments(holdout).join(pair_means, PAIR_KEYS),
        context_metrics,
        ["context"],
        spread_by="product_code",
    )
    errors = joined.filter(F.col("n_relevant") > 0).agg(
        F.struct(*error_aggregates("mean_rating"))
    )
    metric_cols = [f"{name}_at_{k}" for name in ("precision", "recall", "f1")]
    return (
        context_metrics.agg(
            F.count("*").alias("n_evaluated"),
            *(F.avg(name).alias(name) for name in metric_cols),
        )
        .withColumns(
            {
                "n_contexts": holdout.agg(F.count_distinct("context")).scalar(),
                "errors": errors.scalar(),
            }
        )
        .select(
            "n_contexts",
            "n_evaluated",
            *metric_cols,
            "errors.n_compared",
            F.col("errors.rmse").alias("test_rmse"),
        )
    )
