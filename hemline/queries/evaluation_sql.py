"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.evaluation`."""

from hemline.queries.ratings_sql import PAIR_MEANS, SMOOTHED_SCORES
from hemline.queries.recommendations_sql import (
    HYBRID_CANDIDATES,
    HYBRID_LISTS,
    MEAN_RATING_LISTS,
    SHOPPER_DRESS_LISTS,
)
from hemline.queries.shared_sql import HOLDOUT, IS_RATED_PAIR, TRAIN, rank_by

PRECISION_RECALL = f"""
    WITH lists AS ({MEAN_RATING_LISTS}),
    liked AS (SELECT DISTINCT context, product_code FROM {HOLDOUT} WHERE {IS_RATED_PAIR} AND rating >= 8)
    SELECT context, n_relevant, (SELECT count(*) FROM lists WHERE lists.context = c.context) AS n_recommended, n_hits,
        p AS precision_at_3, r AS recall_at_3, CASE WHEN n_hits > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1_at_3
    FROM (
        SELECT context, count(*) AS n_relevant, count(rank) AS n_hits, n_hits / 3 AS p, n_hits / n_relevant AS r
        FROM liked LEFT JOIN lists USING (context, product_code) GROUP BY context) c"""

MEAN_MODEL_SUMMARY = f"""
    WITH judged AS ({PRECISION_RECALL}),
    errors AS (
        SELECT rating - mean_rating AS difference FROM {HOLDOUT} JOIN ({PAIR_MEANS}) USING (context, product_code)
        WHERE rating IS NOT NULL AND context IN (SELECT context FROM judged))
    SELECT (SELECT count(DISTINCT context) FROM {HOLDOUT}) AS n_contexts, count(*) AS n_evaluated,
        avg(precision_at_3) AS precision_at_3, avg(recall_at_3) AS recall_at_3, avg(f1_at_3) AS f1_at_3,
        (SELECT count(*) FROM errors) AS n_compared, (SELECT sqrt(avg(pow(difference, 2))) FROM errors) AS test_rmse
    FROM judged"""

DRESS_LIST_METRICS = f"""
    SELECT count(*) AS n_evaluated, count(rank) AS n_hits, avg((rank IS NOT NULL)::INT) AS recall_at_10,
        avg(coalesce(1 / rank, 0)) AS mrr_at_10, recall_at_10 AS hit_rate_at_10
    FROM (
        SELECT list_position(recommended, product_code) AS rank
        FROM {HOLDOUT} JOIN ({SHOPPER_DRESS_LISTS}) USING (rental_id))"""


def _rank_metrics_sql(recommendations_sql: str) -> str:
    return f"""
        SELECT count(*) AS n_evaluated, count(rank) AS n_hits, n_hits / greatest(n_evaluated, 1) AS recall_at_10,
            coalesce(sum(1 / rank) / n_evaluated, 0) AS mrr_at_10, recall_at_10 AS hit_rate_at_10
        FROM {HOLDOUT} LEFT JOIN ({recommendations_sql}) USING (context, product_code) WHERE context IS NOT NULL"""


HYBRID_METRICS = _rank_metrics_sql(HYBRID_LISTS)

_TOP_TEN_BY_MEAN = (
    f"SELECT *, {rank_by('mean_rating')} AS rank FROM ({PAIR_MEANS}) QUALIFY rank <= 10"
)
_UNPIVOT_METRICS = """
    unnest(['recall_at_10', 'mrr_at_10', 'hit_rate_at_10']) AS metric,
    unnest([recall_at_10, mrr_at_10, hit_rate_at_10])"""

HYBRID_VS_MEANS = f"""
    SELECT *, CASE WHEN avg(improvement_pct) OVER () > 5 THEN 'hybrid'
                   WHEN avg(improvement_pct) OVER () < -5 THEN 'baseline' ELSE 'similar' END AS verdict
    FROM (
        SELECT metric, baseline, hybrid, 100 * (hybrid - baseline) / nullif(baseline, 0) AS improvement_pct
        FROM (SELECT {_UNPIVOT_METRICS} AS baseline FROM ({_rank_metrics_sql(_TOP_TEN_BY_MEAN)}))
        JOIN (SELECT {_UNPIVOT_METRICS} AS hybrid FROM ({HYBRID_METRICS})) USING (metric))"""

_TOP_TEN_BY_SMOOTHED = f"SELECT *, {rank_by('cf_rating_score')} AS rank FROM ({SMOOTHED_SCORES}) QUALIFY rank <= 10"


def _paired_gains_sql(model_name: str, recommendations_sql: str) -> str:
    return f"""(
        WITH credits AS (
            SELECT coalesce('user ' || user_id, 'rental ' || rental_id) AS customer,
                unnest(['recall_at_10', 'mrr_at_10']) AS metric,
                unnest([sign(old_rank), 1 / old_rank]) AS old_credit, unnest([sign(rank), 1 / rank]) AS credit
            FROM {HOLDOUT}
            LEFT JOIN (
                SELECT context, product_code, rank AS old_rank FROM ({_TOP_TEN_BY_MEAN})) USING (context, product_code)
            LEFT JOIN (SELECT context, product_code, rank FROM ({recommendations_sql})) USING (context, product_code)
            WHERE context IS NOT NULL),
        leads AS (
            SELECT *, coalesce(credit, 0) - coalesce(old_credit, 0) AS ahead FROM credits),
        customers AS (
            SELECT metric, count(*) AS n, sum(coalesce(old_credit, 0)) AS old_credit,
                sum(coalesce(credit, 0)) AS credit, sum(residual) AS residual
            FROM (SELECT *, ahead - avg(ahead) OVER (PARTITION BY metric) AS residual FROM leads)
            GROUP BY metric, customer)
        SELECT '{model_name}' AS model, metric, coalesce(sum(n), 0)::BIGINT AS n_evaluated, count(n) AS n_customers,
            sum(old_credit) / sum(n) AS baseline, sum(credit) / sum(n) AS value, value - baseline AS gain,
            sqrt(sum(residual * residual) * n_customers / nullif(n_customers - 1, 0)) / sum(n) AS standard_error
        FROM (VALUES ('recall_at_10'), ('mrr_at_10')) AS metrics(metric) LEFT JOIN customers USING (metric)
        GROUP BY metric)"""


GAIN_INTERVALS = f"""
    SELECT *, gain - 1.959963984540054 * standard_error AS gain_low,
        gain + 1.959963984540054 * standard_error AS gain_high,
        CASE WHEN gain_low > 0 THEN 'better' WHEN gain_high < 0 THEN 'worse' ELSE 'undecided' END AS verdict
    FROM ({_paired_gains_sql("smoothed", _TOP_TEN_BY_SMOOTHED)} UNION ALL {_paired_gains_sql("hybrid", HYBRID_LISTS)})"""

_WEIGHTED_SCORE = "(mix.rating_pct * cf_rating_score + mix.fit_pct * cf_fit_score + mix.style_pct * style_score) / 100"

WEIGHT_SWEEP = f"""
    WITH mixes AS (
        SELECT struct_pack(rating_pct := r::INT, fit_pct := f::INT, style_pct := (100 - r - f)::INT) AS mix
        FROM (SELECT r, unnest(range(0, 101 - r, 10)) AS f FROM range(0, 101, 10) AS steps(r))),
    lists AS (
        SELECT mix, context, product_code, {rank_by(_WEIGHTED_SCORE, "mix, context")} AS rank
        FROM (SELECT *, unnest((SELECT list(mix) FROM mixes)) AS mix FROM ({HYBRID_CANDIDATES})) QUALIFY rank <= 10),
    totals AS (
        SELECT mix, (SELECT count(context) FROM {HOLDOUT}) AS n_evaluated, count(rank) AS n_hits,
            coalesce(sum(1 / rank), 0) AS reciprocals
        FROM mixes LEFT JOIN (lists JOIN {HOLDOUT} USING (context, product_code)) USING (mix) GROUP BY mix)
    SELECT mix.*, n_evaluated, n_hits, n_hits / greatest(n_evaluated, 1) AS recall_at_10,
        reciprocals / greatest(n_evaluated, 1) AS mrr_at_10
    FROM totals"""


def _predictor_errors_sql(predictor: str) -> str:
    return f"""
        SELECT '{predictor}' AS predictor, (SELECT count(*) FROM predicted) AS n_rows, count(*) AS n_compared,
            sqrt(avg(pow(rating - by_{predictor}, 2))) AS rmse,
            CASE WHEN min(rating) < max(rating) THEN 1 - rmse * rmse / var_pop(rating) END AS r2
        FROM predicted WHERE by_{predictor} IS NOT NULL"""


PREDICTOR_ERRORS = f"""
    WITH predicted AS (
        SELECT rating, (SELECT avg(rating) FROM rentals) AS by_global, by_context, by_product,
            mean_rating AS by_pair, cf_rating_score AS by_smoothed
        FROM {HOLDOUT}
        LEFT JOIN (SELECT context, avg(rating) AS by_context FROM {TRAIN} GROUP BY ALL) USING (context)
        LEFT JOIN (SELECT product_code, avg(rating) AS by_product FROM {TRAIN} GROUP BY ALL) USING (product_code)
        LEFT JOIN ({PAIR_MEANS}) USING (context, product_code)
        LEFT JOIN ({SMOOTHED_SCORES}) USING (context, product_code)
        WHERE {IS_RATED_PAIR})
    {" UNION ALL ".join(map(_predictor_errors_sql, ("global", "context", "product", "pair", "smoothed")))}"""


def _smoothing_error_sql(strength: int) -> str:
    prediction = f"({strength} * (SELECT avg(rating) FROM rentals) + n_users * mean_rating) / ({strength} + n_users)"
    return f"""
        SELECT {strength} AS strength, count(*) AS n_compared, sqrt(avg(pow(rating - {prediction}, 2))) AS rmse
        FROM compared"""


SMOOTHING_SWEEP = f"""
    WITH compared AS (
        SELECT rating, mean_rating, n_users FROM {HOLDOUT}
        JOIN ({PAIR_MEANS}) USING (context, product_code) JOIN ({SMOOTHED_SCORES}) USING (context, product_code)
        WHERE rating IS NOT NULL)
    {" UNION ALL ".join(map(_smoothing_error_sql, (1, 2, 5, 10, 20, 50)))}"""
