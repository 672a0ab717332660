"""DuckDB SQL that computes the final states of :mod:`hemline.queries.incremental` in a single batch."""

from hemline.queries.recommendations_sql import HYBRID_LISTS
from hemline.queries.reviews_sql import CLEAN_SHOP_REVIEWS, PARSED_TEST
from hemline.queries.shared_sql import ARTICLES, HOLDOUT, PRODUCTS, IS_RATED_PAIR, TRAIN

REVIEW_STATUSES = f"""
    SELECT review_id,
        CASE WHEN NOT is_dress THEN 'not_dress' WHEN m.height_cm IS NULL THEN 'bad_height'
             WHEN size_number IS NULL THEN 'bad_size' ELSE 'clean' END AS status,
        c.rating, c.height_cm, c.bra_size, c.cup_size, c.size_scaled
    FROM {PARSED_TEST} m LEFT JOIN ({CLEAN_SHOP_REVIEWS}) c USING (review_id)"""

PRODUCT_TABLE = f"""
    SELECT product_code, article_id, prod_name, product_type_name, detail_desc, n_articles
    FROM {PRODUCTS}
    JOIN (SELECT product_code, count(DISTINCT article_id) AS n_articles FROM {ARTICLES} GROUP BY ALL)
    USING (product_code)"""

DAILY_HIT_RATES = f"""
    SELECT make_timestamp(epoch_us(rented_at))::DATE AS rental_day, count(*) AS n_evaluated, count(rank) AS n_hits,
        n_hits / n_evaluated AS hit_rate_at_10, avg(coalesce(1 / rank, 0)) AS mrr_at_10
    FROM {HOLDOUT} LEFT JOIN ({HYBRID_LISTS}) USING (context, product_code)
    WHERE context IS NOT NULL AND rented_at IS NOT NULL GROUP BY 1"""

MERGED_MEANS = f"""
    SELECT context, product_code, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rented_at) AS last_rented_at
    FROM {TRAIN} WHERE {IS_RATED_PAIR} GROUP BY ALL"""

RECENT_HYBRID_LISTS = f"""
    WITH dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(rented_at))) AS utc_month FROM main.rentals),
        rentals AS (FROM dated WHERE utc_month > (SELECT max(utc_month) - INTERVAL 6 MONTH FROM dated))
    FROM ({HYBRID_LISTS})"""

LATEST_RATINGS = """
    SELECT review_id, r.user_id, r.item_id, coalesce(p.rating, r.rating) AS rating, p.rating IS NOT NULL AS patched,
        patched_at
    FROM rental_reviews r LEFT JOIN (
        SELECT * FROM rating_patches WHERE rating IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY patched_at DESC NULLS LAST, rating DESC) = 1
    ) p ON r.user_id = p.user_id AND r.item_id = p.item_id"""
