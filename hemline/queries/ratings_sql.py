"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.ratings`."""

from hemline.queries.shared_sql import IS_RATED_PAIR, TRAIN

PAIR_MEANS = f"""
    SELECT context, product_code, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {TRAIN} WHERE {IS_RATED_PAIR} GROUP BY ALL"""

_PIVOT_COLUMNS = ", ".join(
    f"avg(rating) FILTER (body_group = {group}) AS c{group}" for group in range(10)
)

GROUP_MATRIX = f"""
    SELECT product_code, rented_for, {_PIVOT_COLUMNS}
    FROM {TRAIN} WHERE {IS_RATED_PAIR} AND body_group BETWEEN 0 AND 9 GROUP BY product_code, rented_for"""

SMOOTHED_SCORES = f"""
    WITH rated AS (
        SELECT *, CASE WHEN fit = 'fit' THEN 1 WHEN fit IN ('small', 'large') THEN -1 ELSE 0 END AS fit_value
        FROM {TRAIN} WHERE rating IS NOT NULL)
    SELECT context, product_code,
        (5 * (SELECT avg(rating) FROM rated) + n_users * mean_rating) / (5 + n_users) AS cf_rating_score,
        (5 * (SELECT avg(fit_value) FROM rated) + n_users * mean_fit) / (5 + n_users) AS cf_fit_score, n_users
    FROM (
        SELECT context, product_code, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
            avg(fit_value) AS mean_fit
        FROM rated WHERE {IS_RATED_PAIR} GROUP BY ALL)"""

EXTREME_CONTEXTS = f"""
    WITH ranked AS (
        SELECT (row_number() OVER (ORDER BY round(avg(cf_rating_score), 6) DESC, context))::INT AS rank, context,
            avg(cf_rating_score) AS overall_avg_rating, count(*) AS n_products
        FROM ({SMOOTHED_SCORES}) GROUP BY context)
    SELECT 'best' AS side, * FROM ranked WHERE rank <= 10
    UNION ALL
    SELECT 'worst', * FROM ranked WHERE rank > (SELECT count(*) FROM ranked) - 10"""
