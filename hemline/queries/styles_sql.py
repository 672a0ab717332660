"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.styles`."""

from hemline.queries.shared_sql import (
    ARTICLES,
    IS_FIRST_ARTICLE,
    HOLDOUT,
    TRAIN,
    VECTORS,
    cosine_similarity,
    rank_by,
    trim_whitespace,
)

STYLE_TEXTS = f"""
    WITH rented AS (SELECT * FROM {ARTICLES} WHERE product_code IN (SELECT product_code FROM {TRAIN}))
    SELECT product_code, article_id, coalesce(prod_name, 'no name') AS prod_name,
        {trim_whitespace("coalesce(prod_name, 'no name') || ' ' || coalesce(detail_desc, 'no description')")} AS style_text
    FROM rented
    WHERE product_type_name = 'Dress' OR NOT EXISTS (SELECT 1 FROM rented WHERE product_type_name = 'Dress')
    QUALIFY {IS_FIRST_ARTICLE}"""


def style_profiles_by(group_col: str) -> str:
    """Build a subquery of the mean embedding (``taste``) and count (``n``) of rentals with an embedding, per ``group_col``."""
    return f"""(
        SELECT {group_col}, max(n)::BIGINT AS n, list(mean ORDER BY dimension) AS taste
        FROM (
            SELECT {group_col}, dimension, sum(times) AS n, sum(times * component) / sum(times) AS mean
            FROM (
                SELECT {group_col}, times, unnest(embedding) AS component, generate_subscripts(embedding, 1) AS dimension
                FROM (SELECT {group_col}, product_code, count(*) AS times FROM {TRAIN} GROUP BY ALL)
                JOIN {VECTORS} USING (product_code))
            GROUP BY ALL)
        GROUP BY {group_col})"""


CONTEXT_STYLE_PROFILES = f"""
    SELECT context, CASE WHEN own.n > 0 THEN 'context' WHEN wider.n > 0 THEN 'group' ELSE 'none' END AS basis,
        coalesce(own.n, wider.n, 0) AS n_rentals,
        coalesce(own.taste, wider.taste, list_transform(range(384), lambda n: 0::DOUBLE)) AS style_vector
    FROM (SELECT context, body_group FROM {TRAIN} UNION SELECT context, body_group FROM {HOLDOUT})
    LEFT JOIN {style_profiles_by("context")} own USING (context)
    LEFT JOIN {style_profiles_by("body_group")} wider USING (body_group)
    WHERE context IS NOT NULL"""

_ALL_SCORES = f"""(
    SELECT context, basis, product_code, {cosine_similarity("style_vector", "embedding")} AS style_score,
        coalesce(product_code IN (SELECT product_code FROM {TRAIN}), false) AS rented
    FROM (SELECT *, unnest((SELECT list(product_code) FROM product_vectors)) AS product_code FROM ({CONTEXT_STYLE_PROFILES}))
    JOIN {VECTORS} USING (product_code))"""

STYLE_SCORES = (
    f"SELECT context, product_code, style_score FROM {_ALL_SCORES} WHERE rented"
)

STYLE_LISTS = f"""
    SELECT context, {rank_by("style_score")} AS rank, product_code, style_score, basis, NOT rented AS never_rented
    FROM {_ALL_SCORES} WHERE basis <> 'none' QUALIFY rank <= 10"""
