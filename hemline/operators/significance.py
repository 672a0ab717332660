"""Paired significance tests for comparing recommendation models on a holdout set.

All models are evaluated on the same rentals, so the test uses per-rental differences. Rentals by the same customer are
correlated, so standard errors are clustered by customer (Liang and Zeger, 1986).
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.functions.numeric import total
from hemline.operators.hybrid import TOP_K
from hemline.operators.list_quality import drop_null_contexts
from hemline.scaling.frames import aggregate_to_rows
from hemline.scaling.joins import join_lookup

CONFIDENCE_LEVEL = 0.95


def compute_paired_gains(
    holdout: DataFrame,
    baseline: DataFrame,
    challengers: dict[str, DataFrame],
    k: int = TOP_K,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return the ``value``, ``gain`` over ``baseline`` and confidence interval of the gain per challenger and metric.

    ``verdict`` is ``better`` or ``worse`` if the interval excludes zero, and ``undecided`` otherwise. Intervals are
    not corrected for multiple comparisons. Rentals with a null context are dropped, and each rental with a null
    ``user_id`` counts as a separate customer. The interval is null if there are fewer than two customers.

    Rentals are partially aggregated per customer before the shuffle, so a shared account cannot cause task skew.
    """
    if not challengers or not 0 < confidence < 1:
        raise ValueError(
            "a comparison needs a challenger and a confidence between 0 and 1"
        )
    model_ids = range(len(challengers) + 1)
    top_k_dfs = (
        recommendations.filter(F.col("rank") <= k).select(
            *PAIR_KEYS, "rank", F.lit(model_id).alias("model")
        )
        for model_id, recommendations in enumerate([baseline, *challengers.values()])
    )
    ranks = (
        reduce(DataFrame.union, top_k_dfs)
        .groupBy(PAIR_KEYS)
        .pivot("model", list(model_ids))
        .min("rank")
    )
    metric_fns = {f"recall_at_{k}": F.signum, f"mrr_at_{k}": lambda rank: 1 / rank}
    score_cols = {
        f"{metric}_{model_id}": metric_fns[metric](F.col(str(model_id)))
        for model_id, metric in product(model_ids, metric_fns)
    }
    customer_totals = (
        join_lookup(
            drop_null_contexts(holdout).select("rental_id", "user_id", *PAIR_KEYS),
            ranks,
            PAIR_KEYS,
            spread_by="rental_id",
        )
        .groupBy("user_id", F.when(F.col("user_id").isNull(), F.col("rental_id")))
        .agg(
            F.count("*").alias("n"),
            *(total(score).alias(name) for name, score in score_cols.items()),
        )
    )
    comparisons = product(enumerate(challengers, start=1), metric_fns)
    gain_aggs = [
        _gain_aggregate(
            name, metric, F.col(f"{metric}_0"), F.col(f"{metric}_{model_id}")
        )
        for (model_id, name), metric in comparisons
    ]
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    low = F.col("gain") - margin
    high = F.col("gain") + margin
    verdict = F.when(low > 0, "better").when(high < 0, "worse").otherwise("undecided")
    return aggregate_to_rows(customer_totals, gain_aggs).withColumns(
        {"gain_low": low, "gain_high": high, "verdict": verdict}
    )


def _gain_aggregate(
    model_name: str, metric: str, baseline_score: Column, model_score: Column
) -> Column:
    """Build the aggregate for the gain and its standard error, from scores summed over each customer's ``n`` rentals."""
    n = F.col("n").cast("double")
    diff = model_score - baseline_score
    n_rentals = total(F.col("n"))
    n_customers = F.count("*")
    gain = F.try_divide(F.sum(diff), n_rentals)
    # Sum of (diff - gain * n) ** 2, expanded so that it can be computed in a single pass.
    residual_sum_sq = (
        F.sum(diff * diff) - 2 * gain * F.sum(diff * n) + gain * gain * F.sum(n * n)
    )
    total_std_error = F.sqrt(
        F.try_divide(
            n_customers * F.greatest(residual_sum_sq, F.lit(0.0)), n_customers - 1
        )
    )
    return F.struct(
        F.lit(model_name).alias("model"),
        F.lit(metric).alias("metric"),
        n_rentals.alias("n_evaluated"),
        n_customers.alias("n_customers"),
        F.try_divide(F.sum(baseline_score), n_rentals).alias("baseline"),
        F.try_divide(F.sum(model_score), n_rentals).alias("value"),
        gain.alias("gain"),
        F.try_divide(total_std_error, n_rentals).alias("standard_error"),
    )
