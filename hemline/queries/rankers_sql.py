"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.rankers` that need no model training."""

from hemline.operators.ranker_features import EXTENDED_FEATURES
from hemline.queries.recommendations_sql import HYBRID_CANDIDATES
from hemline.queries.shared_sql import TRAIN

CANDIDATE_FEATURES = f"""
    SELECT context, product_code, cf_rating_score, cf_fit_score, n_users, style_score, product_popularity,
        context_avg_rating, product_avg_rating, cf_rating_score * style_score AS cf_style_interaction,
        cf_rating_score * ln(1 + n_users) AS weighted_cf_rating
    FROM ({HYBRID_CANDIDATES})
    JOIN (SELECT context, avg(rating) AS context_avg_rating FROM {TRAIN} GROUP BY ALL) USING (context)
    JOIN (SELECT product_code, count(*) AS product_popularity, avg(rating) AS product_avg_rating
          FROM {TRAIN} GROUP BY ALL) USING (product_code)"""

TRAINING_ROWS = f"""
    SELECT rental_id, user_id, context, product_code, rating, {", ".join(EXTENDED_FEATURES)}
    FROM {TRAIN} JOIN ({CANDIDATE_FEATURES}) USING (context, product_code) WHERE rating IS NOT NULL"""


def _feature_profile_sql(feature: str) -> str:
    return f"""
        SELECT '{feature}' AS feature, count(*) AS n_rows, avg({feature}) AS mean_value,
            stddev_pop({feature}) AS std_value, count(*) FILTER (abs({feature}) > 1e-12) AS n_nonzero,
            100 * n_nonzero / nullif(n_rows, 0) AS nonzero_pct
        FROM training"""


FEATURE_PROFILE = f"WITH training AS ({TRAINING_ROWS})" + " UNION ALL ".join(
    map(_feature_profile_sql, EXTENDED_FEATURES)
)
