"""Walk-forward backtest of hybrid recommendations rebuilt each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.dates import utc_month
from hemline.functions.keys import PAIR_KEYS
from hemline.operators import list_quality
from hemline.operators.collaborative import (
    MonthlyHistory,
    has_pair_keys,
    explode_later_months,
    pooled_mean,
    smoothed_scores,
)
from hemline.operators.hybrid import TOP_K, hybrid_lists
from hemline.operators.style import (
    sum_style_profiles,
    build_style_profiles,
    with_profile_score,
)
from hemline.scaling.ordering import aggregate_product_codes
from hemline.scaling.scratch import checkpoint


def backtest_by_month(
    rentals: DataFrame, holdout: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Evaluate recommendations built from earlier rentals against each month's holdout rentals, per context.

    Rows without a date are ignored. Both inputs are first aggregated by month. All months are then rebuilt in a single
    plan, where each (cutoff month, context) pair is a separate ``owner`` key with its own scores and style profile.
    Context-level values are pre-aggregated by month so that a rental is not reprocessed for every later month.
    """
    keys = ["month_start", "context"]
    cutoff_key = F.expr("month_start || context")
    valid_holdout = list_quality.drop_null_contexts(holdout).dropna(subset="rented_at")
    holdout_counts = checkpoint(
        list_quality.count_rentals_by_pair(
            valid_holdout, utc_month("rented_at").alias("month_start")
        )
    )
    months = [
        month for (month,) in holdout_counts.select("month_start").distinct().collect()
    ]
    history = MonthlyHistory(rentals)

    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_rentals", "n_ratings", "rating_sum", "fit_sum")
    ]
    monthly_totals = checkpoint(
        history.sums.groupBy("month", "context").agg(*sum_exprs)
    )
    prior_totals = monthly_totals.select("*", explode_later_months(months))
    monthly_key = F.expr("month || context").alias("owner")
    product_counts = history.sums.filter(has_pair_keys()).select(
        monthly_key, "product_code", F.col("n_rentals").alias("n")
    )
    monthly_profiles = build_style_profiles(product_counts, vectors, as_sums=True).join(
        monthly_totals.select(monthly_key, "month", "context"), "owner"
    )
    style_profiles = sum_style_profiles(
        monthly_profiles.select("*", explode_later_months(months)).withColumn(
            "owner", cutoff_key
        )
    )

    means = F.struct(
        pooled_mean("rating_sum").alias("rating"), pooled_mean("fit_sum").alias("fit")
    )
    global_means = prior_totals.groupBy("month_start").agg(means.alias("overall"))
    pair_totals = (
        history.before(months)
        .join(F.broadcast(global_means), "month_start")
        .withColumn("context", cutoff_key)
    )
    scores = with_profile_score(
        smoothed_scores(pair_totals, F.col("overall")), style_profiles, vectors
    )
    recommendations = aggregate_product_codes(hybrid_lists(scores)).toDF(
        "owner", "recommended"
    )
    history_counts = (
        prior_totals.groupBy(keys)
        .agg(F.sum("n_rentals").alias("n_history"))
        .withColumn("owner", cutoff_key)
    )
    monthly_recommendations = checkpoint(
        history_counts.join(recommendations, "owner", "left").drop("owner")
    )

    ranked_products = monthly_recommendations.select(
        *keys, F.posexplode("recommended").alias("place", "product_code")
    )
    hits = holdout_counts.join(
        ranked_products.withColumn("rank", F.col("place") + 1),
        ["month_start", *PAIR_KEYS],
        "left",
    )
    metrics = list_quality.with_rank_metrics(
        hits.groupBy(keys).agg(*list_quality.hit_aggregates())
    )
    return metrics.join(monthly_recommendations, keys, "left").select(
        *keys,
        F.coalesce("n_history", F.lit(0)).alias("n_history"),
        F.coalesce("recommended", F.array()).alias("recommended"),
        *metrics.drop(*keys, f"hit_rate_at_{TOP_K}").columns,
    )
