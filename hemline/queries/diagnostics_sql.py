"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.diagnostics`."""

from hemline.queries.shared_sql import ARTICLES, HOLDOUT, PRODUCTS, IS_RATED_PAIR, TRAIN

_BASE_CTES = f"""
    WITH train AS {TRAIN}, test AS {HOLDOUT},
    model AS (SELECT DISTINCT context, product_code FROM train WHERE {IS_RATED_PAIR})"""

GROUP_SIZES = """
    SELECT split, body_group, count(*) AS n_rentals, count(DISTINCT user_id) AS n_users,
        count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM (SELECT 'train' AS split, body_group, user_id FROM rentals
          UNION ALL SELECT 'test', body_group, user_id FROM holdout_rentals)
    WHERE body_group IS NOT NULL GROUP BY split, body_group"""

CONTEXT_PROFILES = f"""
    SELECT context, body_group, rented_for, count(*) AS n_rentals, count(DISTINCT user_id) AS n_users,
        count(DISTINCT product_code) AS n_products, avg(height_cm) AS mean_height_cm, avg(rating) AS mean_rating
    FROM {TRAIN} WHERE context IS NOT NULL GROUP BY ALL"""

PRODUCT_STATS = f"""
    SELECT product_code, prod_name, count(*) AS n_rentals, count(DISTINCT user_id) AS n_users,
        avg(rating) AS mean_rating
    FROM {TRAIN} LEFT JOIN {PRODUCTS} USING (product_code) WHERE product_code IS NOT NULL GROUP BY ALL"""

MATCH_RATES = f"""
    {_BASE_CTES},
    counts AS (
        SELECT count(*) AS test_rows, count(DISTINCT product_code) AS test_products,
            count(DISTINCT product_code) FILTER (product_code IN (SELECT product_code FROM train)) AS common_products,
            count(*) FILTER (product_code IN (SELECT product_code FROM train)) AS rows_in_train,
            count(*) FILTER (product_code IN (SELECT product_code FROM model)) AS rows_in_model,
            count(DISTINCT context) AS test_contexts,
            count(DISTINCT context) FILTER (context IN (SELECT context FROM train)) AS common_contexts
        FROM test)
    SELECT (SELECT count(DISTINCT product_code) FROM train) AS train_products, test_products, common_products,
        100 * common_products / nullif(test_products, 0) AS product_match_pct,
        test_rows, rows_in_train, 100 * rows_in_train / nullif(test_rows, 0) AS rows_in_train_pct,
        (SELECT count(DISTINCT product_code) FROM model) AS model_products,
        rows_in_model, 100 * rows_in_model / nullif(test_rows, 0) AS rows_in_model_pct,
        (SELECT count(DISTINCT context) FROM train) AS train_contexts, test_contexts, common_contexts,
        100 * common_contexts / nullif(test_contexts, 0) AS context_match_pct
    FROM counts"""

CONTEXT_COVERAGE = f"""
    {_BASE_CTES}
    SELECT *, n_train > 0 AND n_test > 0 AS in_both
    FROM (
        SELECT context, (SELECT count(*) FROM train WHERE context = c.context) AS n_train,
            (SELECT count(*) FROM test WHERE context = c.context) AS n_test,
            (SELECT count(*) FROM model WHERE context = c.context) AS n_model_products,
            (SELECT count(*) FROM test JOIN model USING (context, product_code)
             WHERE context = c.context) AS n_test_reachable
        FROM (SELECT context FROM train UNION SELECT context FROM test) c WHERE context IS NOT NULL)"""


def _product_exists_in(table: str) -> str:
    return f"coalesce(product_code IN (SELECT product_code FROM {table}), false)"


PRODUCT_COVERAGE = f"""
    {_BASE_CTES}
    SELECT *, {_product_exists_in("train")} AS in_train, {_product_exists_in("model")} AS in_model, {_product_exists_in(ARTICLES)} AS in_catalog,
        {_product_exists_in("product_vectors")} AS has_vector
    FROM (SELECT product_code, count(*) AS n_test FROM test WHERE product_code IS NOT NULL GROUP BY ALL)"""

RECONCILED_TAGS = f"""
    {_BASE_CTES}
    SELECT context_tag, rewritten AS context, count(*) AS n_rows, count(*) FILTER (own = rewritten) AS n_agreeing,
        coalesce(rewritten IN (SELECT context FROM model), false) AS in_model
    FROM (
        SELECT context_tag, context AS own, replace(context_tag, '_rent_', '_') AS plain,
            CASE WHEN regexp_full_match(plain, '(?s)cluster_[0-9]+_.+') THEN 'C' || plain[9:] END AS rewritten
        FROM test WHERE context_tag IS NOT NULL)
    GROUP BY context_tag, rewritten"""
