"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.recommendations`."""

from hemline.queries.ratings_sql import PAIR_MEANS, SMOOTHED_SCORES
from hemline.queries.shared_sql import (
    DRESSES,
    HOLDOUT,
    PRODUCTS,
    TRAIN,
    VECTORS,
    cosine_similarity,
    rank_by,
)
from hemline.queries.styles_sql import style_profiles_by

MEAN_RATING_LISTS = f"""
    SELECT context, {rank_by("mean_rating")} AS rank, product_code, prod_name, mean_rating
    FROM ({PAIR_MEANS}) LEFT JOIN {PRODUCTS} USING (product_code) QUALIFY rank <= 3"""

# Omits the column that flags the randomly sampled row.
SHOPPER_CARDS = f"""
    SELECT rental_id, user_id, context, height_cm, coalesce(n_peers, 0) AS n_peers, peer_height_cm,
        coalesce(recommended, []) AS recommended
    FROM {HOLDOUT}
    LEFT JOIN (
        SELECT context, count(*) AS n_peers, avg(height_cm) AS peer_height_cm FROM {TRAIN} GROUP BY ALL
    ) USING (context)
    LEFT JOIN (
        SELECT context, list(product_code ORDER BY rank) AS recommended FROM ({MEAN_RATING_LISTS}) GROUP BY ALL
    ) USING (context)
    WHERE body_group IS NOT NULL"""

HYBRID_CANDIDATES = f"""
    SELECT *, 0.5 * cf_rating_score + 0.3 * cf_fit_score + 0.2 * style_score AS final_score
    FROM (
        SELECT context, product_code, cf_rating_score, cf_fit_score, n_users,
            {cosine_similarity("taste", "embedding")} AS style_score
        FROM ({SMOOTHED_SCORES})
        LEFT JOIN {style_profiles_by("context")} USING (context) LEFT JOIN {VECTORS} USING (product_code))"""

HYBRID_LISTS = f"""
    SELECT context, {rank_by("final_score")} AS rank, product_code, prod_name, final_score,
        cf_rating_score, cf_fit_score, style_score, n_users
    FROM ({HYBRID_CANDIDATES})
    LEFT JOIN (SELECT product_code, coalesce(prod_name, 'no name') AS prod_name FROM {DRESSES}) USING (product_code)
    QUALIFY rank <= 10"""

SHOPPER_DRESS_LISTS = f"""
    SELECT rental_id, user_id, context, coalesce(recommended, []) AS recommended
    FROM {HOLDOUT} LEFT JOIN (
        SELECT context, list(product_code ORDER BY round(final_score, 6) DESC, product_code)[1:10] AS recommended
        FROM ({HYBRID_CANDIDATES}) JOIN {DRESSES} USING (product_code) JOIN product_vectors USING (product_code)
        WHERE n_users > 0 GROUP BY context) USING (context)"""

EXAMPLE_SHOPPER_LIST = f"""
    SELECT rental_id, user_id, context, {rank_by("final_score")} AS rank, product_code,
        coalesce(prod_name, 'no name') AS prod_name, final_score, cf_rating_score, cf_fit_score, style_score, n_users
    FROM (
        SELECT rental_id, user_id, context FROM {HOLDOUT}
        QUALIFY row_number() OVER (ORDER BY rental_id) = CASE WHEN count(*) OVER () >= 6 THEN 6 ELSE 1 END)
    JOIN ({HYBRID_CANDIDATES}) USING (context)
    JOIN {DRESSES} USING (product_code) JOIN product_vectors USING (product_code)
    WHERE n_users > 0 QUALIFY rank <= 10"""

BUSIEST_CONTEXT_LIST = f"""
    SELECT rank, context, n_holdout, product_code, prod_name, final_score
    FROM ({HYBRID_LISTS}) JOIN (
        SELECT context, count(*) AS n_holdout FROM {HOLDOUT} WHERE context IS NOT NULL
        GROUP BY context ORDER BY n_holdout DESC, context LIMIT 1) USING (context)"""
