"""Error metrics for rating predictions.

Every model here predicts one value per context and product. Ratings are therefore aggregated to per-pair
moments first, and errors are computed exactly from those without joining individual rentals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.operators.collaborative import (
    RentalHistory,
    filter_rated_rentals,
    smoothed_mean,
)
from hemline.scaling.frames import aggregate_to_rows
from hemline.scaling.joins import join_lookup

SMOOTHING_STRENGTHS = (1, 2, 5, 10, 20, 50)


def compute_rating_moments(rentals: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the count ``n``, mean ``rating``, sum of squared deviations, minimum and maximum per rated pair."""
    return (
        filter_rated_rentals(rentals)
        .groupBy(*PAIR_KEYS, *extra_keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("rating"),
            (F.var_pop("rating") * F.count("*")).alias("squares"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )


def error_aggregates(prediction_col: str) -> list[Column]:
    """Return aggregates over moments: ``n_rows``, plus ``n_compared``, ``rmse`` and ``r2`` for non-null predictions."""

    def sum_where_predicted(expr: str) -> str:
        return f"sum({expr}) FILTER (WHERE {prediction_col} IS NOT NULL)"

    ss_residual = f"sum(squares + n * pow(rating - {prediction_col}, 2))"
    ss_total = f"{sum_where_predicted('squares + n * rating * rating')} - pow({sum_where_predicted('n * rating')}, 2) / {sum_where_predicted('n')}"
    has_variance = f"min(nvl2({prediction_col}, lowest, NULL)) < max(nvl2({prediction_col}, highest, NULL))"
    metric_exprs = [
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce({sum_where_predicted('n')}, 0) AS n_compared",
        f"sqrt({ss_residual} / {sum_where_predicted('n')}) AS rmse",
        f"if({has_variance}, 1 - try_divide({ss_residual}, {ss_total}), NULL) AS r2",
    ]
    return list(map(F.expr, metric_exprs))


def compute_errors_by_predictor(
    moments: DataFrame, name_col: str, predictions: Mapping[str | int, Column]
) -> DataFrame:
    """Compute one row of :func:`error_aggregates` per predictor in a single pass, with its name in ``name_col``."""
    prediction_cols = {
        f"prediction_{i}": value for i, value in enumerate(predictions.values())
    }
    rows = [
        F.struct(F.lit(name).alias(name_col), *error_aggregates(column))
        for name, column in zip(predictions, prediction_cols)
    ]
    return aggregate_to_rows(moments.withColumns(prediction_cols), rows)


def compute_baseline_errors(history: RentalHistory, holdout: DataFrame) -> DataFrame:
    """Compute holdout errors for the global, context, product, pair and smoothed mean baselines."""
    product_means = history.rollup("product_code").select(
        "product_code", F.col("mean_rating").alias("of_product")
    )
    context_means = history.rollup("context").select(
        "context", F.col("mean_rating").alias("of_context")
    )
    joined = (
        compute_rating_moments(holdout)
        .join(history.pair_means(), PAIR_KEYS, "left")
        .join(product_means, "product_code", "left")
    )
    global_mean = F.lit(history.overall.rating).cast("double")
    predictions = {
        "global": global_mean,
        "context": F.col("of_context"),
        "product": F.col("of_product"),
        "pair": F.col("mean_rating"),
        "smoothed": smoothed_mean(F.col("mean_rating"), F.col("n_users"), global_mean),
    }
    return compute_errors_by_predictor(
        join_lookup(joined, context_means, ["context"], spread_by="product_code"),
        "predictor",
        predictions,
    )


def compute_smoothing_errors(
    history: RentalHistory,
    holdout: DataFrame,
    strengths: Sequence[int] = SMOOTHING_STRENGTHS,
) -> DataFrame:
    """Compute holdout errors of the smoothed rating for each smoothing ``strength``."""
    global_mean = F.lit(history.overall.rating)
    predictions = {
        strength: smoothed_mean(
            F.col("mean_rating"), F.col("n_users"), global_mean, strength
        )
        for strength in strengths
    }
    return compute_errors_by_predictor(
        compute_rating_moments(holdout).join(history.pair_means(), PAIR_KEYS),
        "strength",
        predictions,
    )
