"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.reviews`."""

from hemline.queries.shared_sql import clip_to_scale, number, trim_whitespace


def _with_height_and_size(table: str) -> str:
    return f"""(
        SELECT *,
            CASE WHEN regexp_full_match(feet, '[+-]?[0-9]+') AND regexp_full_match(inches, '[+-]?[0-9]+')
                THEN (12 * try_cast(feet AS DOUBLE) + try_cast(inches AS DOUBLE)) * 2.54 END AS height_cm,
            try_cast(regexp_extract({trim_whitespace("size")}, '^[0-9.]+') AS DOUBLE) AS size_number
        FROM (
            SELECT *, {trim_whitespace("pieces[1]")} AS feet, coalesce(nullif({trim_whitespace("pieces[2]")}, ''), '0') AS inches
            FROM (
                SELECT *, CASE WHEN contains(bare, '''') THEN string_split(bare, '''')
                               WHEN contains(bare, 'ft') THEN string_split(bare, 'ft') END AS pieces
                FROM (SELECT *, replace(replace(height, '"', ''), 'in', '') AS bare FROM {table}))))"""


_BUST_PARTS = rf"regexp_extract({trim_whitespace('bust_size')}, '^([0-9]+)([a-zA-Z/\\+].*)$', ['band', 'cup'])"

_PARSED_TRAIN = f"""(
    SELECT *, coalesce(category = 'dress', false) AS is_dress,
        ({number("replace(lower(weight), 'lbs', '')")}) * 0.453592 AS weight_kg,
        CASE WHEN bust.band <> '' THEN bust.band ELSE 'unknown' END AS bra_size,
        CASE WHEN bust.band <> '' THEN {trim_whitespace("replace(lower(bust.cup), '+', '')")} ELSE 'unknown' END AS cup_size
    FROM (SELECT *, {_BUST_PARTS} AS bust FROM {_with_height_and_size("rental_reviews")}))"""

PARSED_TEST = f"""(
    SELECT * REPLACE (
            CASE WHEN bra_size = floor(bra_size) THEN bra_size::BIGINT::VARCHAR ELSE 'unknown' END AS bra_size,
            coalesce({trim_whitespace("replace(lower(cup_size), '+', '')")}, 'unknown') AS cup_size),
        coalesce(category = 'dresses', false) AS is_dress, {clip_to_scale(f"2 * ({number('quality')})")} AS rating
    FROM {_with_height_and_size("shop_reviews")})"""

_IS_VALID_REVIEW = "is_dress AND height_cm IS NOT NULL AND size_number IS NOT NULL"
_SIZE_BOUNDS_CTE = f"""
    WITH bounds AS (SELECT min(size_number) AS low, max(size_number) AS high FROM {_PARSED_TRAIN} WHERE {_IS_VALID_REVIEW})"""
_SCALED_SIZE = "10 * (size_number - (SELECT low FROM bounds)) / (SELECT nullif(high - low, 0) FROM bounds)"

PARSED_MEASUREMENTS = f"SELECT review_id, height_cm, weight_kg, bra_size, cup_size, size_number FROM {_PARSED_TRAIN}"

UNIFIED_REVIEWS = f"""
    SELECT 'train' AS split, review_id, user_id, item_id, is_dress, rating, fit, rented_for,
        height_cm, weight_kg, bra_size, cup_size, size_number
    FROM {_PARSED_TRAIN}
    UNION ALL
    SELECT 'test', review_id, user_id, item_id, is_dress, rating, fit, NULL,
        height_cm, NULL, bra_size, cup_size, size_number
    FROM {PARSED_TEST}"""

CLEAN_RENTAL_REVIEWS = f"""
    {_SIZE_BOUNDS_CTE}
    SELECT review_id, user_id, item_id, rating, fit, rented_for, height_cm, weight_kg, bra_size, cup_size,
        coalesce({_SCALED_SIZE}, 5) AS size_scaled
    FROM {_PARSED_TRAIN} WHERE {_IS_VALID_REVIEW}"""

CLEAN_SHOP_REVIEWS = f"""
    {_SIZE_BOUNDS_CTE}
    SELECT review_id, user_id, item_id, rating, fit, height_cm, bra_size, cup_size,
        coalesce({clip_to_scale(_SCALED_SIZE)}, 5) AS size_scaled
    FROM {PARSED_TEST} WHERE {_IS_VALID_REVIEW}"""

CLEANING_FUNNEL = f"""
    WITH reached AS (
        SELECT split, rating, CASE WHEN NOT is_dress THEN 1 WHEN height_cm IS NULL THEN 2
                                   WHEN size_number IS NULL THEN 3 ELSE 4 END AS last_step
        FROM ({UNIFIED_REVIEWS})),
    steps AS (
        SELECT split, unnest([1, 2, 3, 4]) AS step_no, unnest(['loaded', 'dress', 'height', 'size']) AS step_name
        FROM (VALUES ('train'), ('test')) AS splits(split))
    SELECT split, step_no, step_name,
        count(*) FILTER (last_step >= step_no) AS n_rows,
        count(*) FILTER (last_step = step_no - 1) AS n_dropped,
        count(*) FILTER (last_step >= step_no AND rating IS NULL) AS n_unrated
    FROM steps LEFT JOIN reached USING (split) GROUP BY ALL"""

UNREADABLE_MEASUREMENTS = f"""
    SELECT split, field, raw_value, count(*) AS n_rows, min(review_id) AS first_review_id
    FROM (
        SELECT 'train' AS split, review_id, unnest(['height', 'weight', 'bust_size', 'size']) AS field,
            unnest([height, weight, bust_size, size]) AS raw_value,
            unnest([height_cm IS NULL, weight_kg IS NULL, bra_size = 'unknown', size_number IS NULL]) AS unread
        FROM {_PARSED_TRAIN}
        UNION ALL
        SELECT 'test', review_id, unnest(['height', 'size']), unnest([height, size]),
            unnest([height_cm IS NULL, size_number IS NULL])
        FROM {PARSED_TEST})
    WHERE unread AND raw_value IS NOT NULL GROUP BY ALL"""

PATCHED_REVIEWS = """
    SELECT review_id, r.user_id, r.item_id, r.rating AS original_rating, coalesce(p.rating, r.rating) AS rating,
        p.rating IS NOT NULL AS patched
    FROM rental_reviews r LEFT JOIN rating_patches p ON r.user_id = p.user_id AND r.item_id = p.item_id"""

RATING_BACKLOG = f"""
    SELECT coalesce(category, 'unknown') AS category, count(*) AS n_reviews,
        count(*) FILTER (rating IS NULL) AS n_unrated,
        count(review_text) FILTER (rating IS NULL) AS n_with_text,
        count(*) FILTER (rating IS NULL AND scorable) AS n_scorable,
        count(*) FILTER (rating IS NULL AND patched) AS n_patched,
        count(*) FILTER (rating IS NULL AND NOT scorable AND NOT patched) AS n_unfillable
    FROM (
        SELECT *, coalesce({trim_whitespace("review_text")} <> '', false) AS scorable,
            EXISTS (SELECT 1 FROM rating_patches p
                    WHERE p.user_id = r.user_id AND p.item_id = r.item_id AND p.rating IS NOT NULL) AS patched
        FROM rental_reviews r)
    GROUP BY 1"""

# Parquet inputs have no malformed lines to skip, so n_skipped is always 0.
FUNNEL_WITH_SKIPPED_LINES = f"SELECT *, 0::BIGINT AS n_skipped FROM ({CLEANING_FUNNEL})"
