"""DuckDB SQL reference implementations of :mod:`hemline.queries.bodies`."""

from hemline.queries.reviews_sql import CLEAN_RENTAL_REVIEWS, CLEAN_SHOP_REVIEWS

_COLUMNS = "review_id, height_cm, size_scaled, bra_size, cup_size, try_cast(bra_size AS DOUBLE) AS band"
_CLEANED_CTE = f"""
    train AS (SELECT 'train' AS split, {_COLUMNS} FROM ({CLEAN_RENTAL_REVIEWS})),
    cleaned AS (SELECT * FROM train UNION ALL SELECT 'test', {_COLUMNS} FROM ({CLEAN_SHOP_REVIEWS}))"""


def _feature_stats_sql(feature: str) -> str:
    imputed = f"coalesce({feature}, (SELECT median({feature}) FROM train))"
    return f"""
        SELECT '{feature}' AS feature, count({feature}) AS n_present, count(*) - count({feature}) AS n_missing,
            min({feature}) AS min_value, max({feature}) AS max_value, median({feature}) AS median_value,
            avg({imputed}) AS mean_value, stddev_pop({imputed}) AS std_value
        FROM train"""


_STATS_CTE = (
    "stats AS ("
    + " UNION ALL ".join(map(_feature_stats_sql, ("height_cm", "size_scaled", "band")))
    + ")"
)


def _stat_subquery(feature: str, stat_expr: str) -> str:
    return f"(SELECT {stat_expr} FROM stats WHERE feature = '{feature}')"


def _scale(feature: str) -> str:
    return _stat_subquery(
        feature, "CASE WHEN min_value < max_value THEN std_value ELSE 1 END"
    )


def _z_score(feature: str) -> str:
    imputed = f"coalesce({feature}, {_stat_subquery(feature, 'median_value')})"
    return f"coalesce(({imputed} - {_stat_subquery(feature, 'mean_value')}) / {_scale(feature)}, 0)"


def _impute_label(column: str) -> str:
    mode_sql = f"SELECT {column} FROM train WHERE {column} <> 'unknown' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce(nullif(c.{column}, 'unknown'), ({mode_sql}), 'unknown')"


FEATURE_STATS = f"WITH {_CLEANED_CTE}, {_STATS_CTE} SELECT * FROM stats"

STANDARDIZED_FEATURES = f"""
    WITH {_CLEANED_CTE}, {_STATS_CTE}
    SELECT split, review_id, {_z_score("height_cm")} AS z_height, {_z_score("size_scaled")} AS z_size,
        {_z_score("band")} AS z_band, band IS NULL AS band_filled, cup_size
    FROM cleaned"""

IMPUTED_LABELS = f"""
    WITH {_CLEANED_CTE}
    SELECT split, review_id, bra AS bra_size, cup AS cup_size, bra <> i.bra_size AS bra_filled,
        cup <> i.cup_size AS cup_filled
    FROM (SELECT *, {_impute_label("bra_size")} AS bra, {_impute_label("cup_size")} AS cup FROM cleaned c) i"""

NEAREST_PROTOTYPES = f"""
    WITH {_CLEANED_CTE}, {_STATS_CTE},
    prototypes AS (
        SELECT height_cm, size_scaled, bra_size, cup_size,
            row_number() OVER (ORDER BY count(*) DESC, height_cm, size_scaled, bra_size, cup_size) - 1 AS number
        FROM train GROUP BY 1, 2, 3, 4 QUALIFY number < 10)
    SELECT split, review_id, p.number::INT AS cluster_id,
        pow((height_cm - p.height_cm) / {_scale("height_cm")}, 2)
        + pow((size_scaled - p.size_scaled) / {_scale("size_scaled")}, 2)
        + 0.5 * ((bra_size <> p.bra_size)::INT + (cup_size <> p.cup_size)::INT) AS distance
    FROM (SELECT *, unnest((SELECT list(prototypes) FROM prototypes)) AS p FROM cleaned)
    QUALIFY row_number() OVER (PARTITION BY split, review_id ORDER BY round(distance, 9), cluster_id) = 1"""
