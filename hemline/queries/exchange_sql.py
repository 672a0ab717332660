"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.exchange`."""

from hemline.queries.ratings_sql import PAIR_MEANS
from hemline.queries.shared_sql import clip_to_scale, normalize_product_code, number

# After splitting a record on quotes, the odd-numbered (1-based) segments are unquoted, so only their commas
# are field delimiters. An empty segment between two quoted segments is an escaped quote.
_FIELDS = """
    CASE WHEN line_text = '' THEN []::VARCHAR[] ELSE string_split(array_to_string(list_transform(
        string_split(line_text, '"'),
        lambda piece, n: CASE WHEN n % 2 = 0 THEN piece
                              WHEN piece = '' AND n > 1 AND n < len(string_split(line_text, '"')) THEN '"'
                              ELSE replace(piece, ',', chr(1114111)) END), ''), chr(1114111)) END"""


def _with_headers(lines_table: str) -> str:
    return f"""(
        WITH split AS (SELECT file_name, line_no, {_FIELDS} AS fields FROM {lines_table}),
        headers AS (
            SELECT file_name,
                list_transform(fields, lambda f: trim(regexp_replace(lower(f), '[^a-z0-9]+', '_', 'g'), '_')) AS names
            FROM split WHERE line_no = 1)
        SELECT file_name, line_no, fields, coalesce(names, []) AS names
        FROM split LEFT JOIN headers USING (file_name))"""


def _column_position(*names: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"list_position(names, '{name}')" for name in names)
        + ")"
    )


def _column_value(*names: str) -> str:
    return f"nullif(fields[{_column_position(*names)}], '')"


_PRODUCT_CODE_ALIASES = ("product_code", "product_id", "article_id")
_SIZE_ALIASES = ("size_scaled", "size_scaled_0_to_10")
_REQUIRED_COLUMNS = [
    ("bra_size",),
    ("cup_size",),
    _PRODUCT_CODE_ALIASES,
    ("rating", "quality"),
    ("rented_for",),
    _SIZE_ALIASES,
]
_MISSING_COLUMN_CHECKS = ", ".join(
    f"CASE WHEN {_column_position(*names)} IS NULL THEN '{names[0]}' END"
    for names in _REQUIRED_COLUMNS
)
_MISSING_COLUMNS = f"concat_ws(',', {_MISSING_COLUMN_CHECKS})"
_IS_VALID_LINE = "line_no <> 1 AND len(fields) BETWEEN 1 AND len(names)"

LOADED_REVIEWS = f"""
    SELECT file_name, line_no, {_column_value("user_id")} AS user_id, {normalize_product_code(_column_value(*_PRODUCT_CODE_ALIASES))} AS product_code,
        CASE WHEN list_contains(names, 'rating') THEN {number(_column_value("rating"))}
             ELSE {clip_to_scale(f"2 * ({number(_column_value('quality'))})")} END AS rating,
        {_column_value("rented_for")} AS rented_for, {_column_value("bra_size")} AS bra_size, {_column_value("cup_size")} AS cup_size,
        {number(_column_value(*_SIZE_ALIASES))} AS size_scaled, {_column_value("review_text")} AS review_text
    FROM {_with_headers("review_lines")} WHERE {_IS_VALID_LINE} AND {_MISSING_COLUMNS} = ''"""

EXPORT_AUDIT = f"""
    SELECT file_name, missing_columns = '' AS accepted, missing_columns,
        count(*) FILTER (line_no <> 1) AS n_lines,
        count(*) FILTER (line_no <> 1 AND len(fields) = 0) AS n_empty,
        count(*) FILTER (len(fields) > len(names)) AS n_too_long,
        count(*) FILTER (len(fields) > 0 AND len(fields) < len(names)) AS n_short,
        count(*) FILTER ({_IS_VALID_LINE} AND missing_columns = '') AS n_loaded
    FROM (SELECT *, {_MISSING_COLUMNS} AS missing_columns FROM {_with_headers("review_lines")})
    GROUP BY file_name, missing_columns"""

_LATIN1_LINES = """(
    SELECT file_name, line_no, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'), lambda pair: chr(('0x' || pair)::INT)), ''), '') AS line_text
    FROM catalog_lines)"""

FIRST_PRODUCT_NAMES = f"""
    SELECT product_code, first(prod_name ORDER BY file_name, line_no) AS prod_name, count(*) AS n_lines
    FROM (
        SELECT file_name, line_no, {normalize_product_code(_column_value("product_code"))} AS product_code, {_column_value("prod_name")} AS prod_name
        FROM {_with_headers(_LATIN1_LINES)} WHERE {_IS_VALID_LINE} AND list_contains(names, 'prod_name'))
    WHERE product_code IS NOT NULL GROUP BY product_code"""

_TEXT_COLUMNS = (
    "review_text",
    "rented_for",
    "category",
    "height",
    "weight",
    "bust_size",
    "size",
    "fit",
)

REVIEWS_AFTER_CSV = f"""
    SELECT review_id, user_id, item_id, rating, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)},
        reviewed_at
    FROM rental_reviews"""

MATRIX_ROWS = f"""
    WITH means AS ({PAIR_MEANS}),
    sheets AS (
        SELECT *, (count(*) OVER (PARTITION BY sheet))::INT AS n_products
        FROM (SELECT product_code, ((row_number() OVER (ORDER BY product_code) - 1) // 16383)::INT AS sheet
              FROM means GROUP BY product_code))
    SELECT sheet, context, n_products, count(*)::INT AS n_filled
    FROM means JOIN sheets USING (product_code) GROUP BY ALL"""
