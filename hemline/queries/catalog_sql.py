"""DuckDB SQL reference implementations of :mod:`hemline.queries.catalog`."""

from hemline.queries.shared_sql import DRESSES, PRODUCTS, trim_whitespace
from hemline.sources.schemas import ARTICLE_TEXT_COLUMNS

_TEXT_FIELDS = ", ".join(
    f"nullif({trim_whitespace(name)}, '')" for name in ARTICLE_TEXT_COLUMNS
)

PRODUCT_TEXTS = f"SELECT product_code, article_id, lower(concat_ws(' ', {_TEXT_FIELDS})) AS product_text FROM {PRODUCTS}"


def build_tfidf_ctes(documents_sql: str) -> str:
    """Build a WITH clause that computes per-occasion TF-IDF ``scores`` from a query of (kind, doc_key, text) rows."""
    return rf"""
    WITH documents AS ({documents_sql} UNION ALL SELECT 'occasion', occasion, description FROM occasions),
    tokens AS (
        SELECT kind, doc_key, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN_][\pL\pN_]+') AS words FROM documents)),
    kept_tokens AS (
        SELECT *, word || ' ' || lead(word) OVER (PARTITION BY kind, doc_key ORDER BY place) AS pair
        FROM tokens WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'catalog')),
    postings AS (
        SELECT kind, doc_key, term, count(*) AS term_count
        FROM (SELECT kind, doc_key, unnest([word, pair]) AS term FROM kept_tokens)
        WHERE term IS NOT NULL GROUP BY ALL),
    vocabulary AS (
        SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf,
            count(*) <= 0.98 * (SELECT count(*) FROM documents) AS kept
        FROM postings GROUP BY term),
    weights AS (
        SELECT kind, doc_key, term, term_count,
            term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY kind, doc_key)) AS weight
        FROM postings JOIN vocabulary USING (term) WHERE kept),
    shared_terms AS (
        SELECT d.doc_key, o.doc_key AS occasion, sum(d.weight * o.weight) AS score
        FROM weights d JOIN weights o USING (term) WHERE d.kind <> 'occasion' AND o.kind = 'occasion' GROUP BY ALL),
    scores AS (
        SELECT doc_key, occasion, list_order, coalesce(score, 0) AS score
        FROM (SELECT doc_key, unnest((SELECT list(occasion) FROM occasions)) AS occasion
              FROM documents WHERE kind <> 'occasion')
        JOIN occasions USING (occasion) LEFT JOIN shared_terms USING (doc_key, occasion))"""


_TFIDF_CTES = build_tfidf_ctes(
    f"SELECT 'product' AS kind, product_code AS doc_key, product_text AS text FROM ({PRODUCT_TEXTS})"
)

VOCABULARY = f"{_TFIDF_CTES} SELECT term, len(string_split(term, ' '))::INT AS n_words, doc_freq, idf, kept FROM vocabulary"

TERM_WEIGHTS = f"{_TFIDF_CTES} SELECT * FROM weights"

PRODUCT_LABELS = f"""
    {_TFIDF_CTES}
    SELECT product_code, article_id, product_text, tops[1] AS top1, cosines[1] AS score1,
        tops[2] AS top2, cosines[2] AS score2, tops[3] AS top3, cosines[3] AS score3
    FROM ({PRODUCT_TEXTS}) JOIN (
        SELECT doc_key AS product_code, list(occasion ORDER BY round(score, 6) DESC, list_order) AS tops,
            list(score ORDER BY round(score, 6) DESC, list_order) AS cosines
        FROM scores GROUP BY doc_key) USING (product_code)"""

OCCASION_COUNTS = f"""
    SELECT occasion, count(score) AS n_products, count(*) FILTER (score > 0) AS n_positive
    FROM occasions LEFT JOIN (
        SELECT unnest([top1, top2, top3]) AS occasion, unnest([score1, score2, score3]) AS score
        FROM ({PRODUCT_LABELS})) USING (occasion)
    GROUP BY occasion"""

DRESS_MASTER = f"""
    SELECT product_code, prod_name, top1, score1, top2, score2, top3, score3
    FROM {DRESSES} JOIN ({PRODUCT_LABELS}) USING (product_code) WHERE score1 + score2 + score3 > 0"""
