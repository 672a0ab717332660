"""DuckDB SQL fragments shared by several queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def split_on_whitespace(expr: str) -> str:
    return f"regexp_split_to_array({expr}, '{_WHITESPACE_PATTERN}+')"


def normalize_product_code(expr: str) -> str:
    return f"lpad(nullif({trim_whitespace(expr)}, ''), greatest(10, length({trim_whitespace(expr)}))::INT, '0')"


def number(expr: str) -> str:
    value = f"try_cast({trim_whitespace(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{_DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"


def clip_to_scale(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NOT NULL THEN greatest(0, least(10, {expr})) END"


def cosine_similarity(left: str, right: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def rank_by(score: str, partition_by: str = "context") -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, product_code))::INT"


def _with_join_keys(table: str) -> str:
    return f"""(
        SELECT * REPLACE ({normalize_product_code("product_code")} AS product_code), 'C' || body_group || '_' || rented_for AS context
        FROM {table})"""


TRAIN = _with_join_keys("rentals")
HOLDOUT = _with_join_keys("holdout_rentals")
ARTICLES = f"(SELECT * REPLACE ({normalize_product_code('product_code')} AS product_code) FROM articles)"
VECTORS = "(SELECT product_code, embedding::DOUBLE[] AS embedding FROM product_vectors)"
IS_RATED_PAIR = (
    "context IS NOT NULL AND product_code IS NOT NULL AND rating IS NOT NULL"
)
IS_FIRST_ARTICLE = (
    "row_number() OVER (PARTITION BY product_code ORDER BY article_id) = 1"
)
PRODUCTS = f"(SELECT * FROM {ARTICLES} WHERE product_code IS NOT NULL QUALIFY {IS_FIRST_ARTICLE})"
DRESSES = f"""(
    SELECT product_code, prod_name FROM {ARTICLES}
    WHERE product_code IS NOT NULL AND product_type_name = 'Dress' QUALIFY {IS_FIRST_ARTICLE})"""
