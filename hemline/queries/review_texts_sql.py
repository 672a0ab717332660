"""DuckDB SQL equivalents of the queries in :mod:`hemline.queries.review_texts`."""

from hemline.queries.catalog_sql import build_tfidf_ctes
from hemline.queries.shared_sql import split_on_whitespace

_NORMALIZED_TEXT = (
    r"regexp_replace(lower(review_text), '\p{Nd}|[^\pL\pN_\t-\r\x{85}\pZ]', '', 'g')"
)

PHRASE_COUNTS = f"""
    WITH tokens AS (
        SELECT review_id, rented_for, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, {split_on_whitespace(_NORMALIZED_TEXT)} AS words FROM rental_reviews WHERE rented_for IS NOT NULL)),
    runs AS (
        SELECT rented_for, word || ' ' || lead(word) OVER onward AS two,
            two || ' ' || lead(word, 2) OVER onward AS three
        FROM tokens WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'review')
        WINDOW onward AS (PARTITION BY review_id ORDER BY place))
    SELECT rented_for, phrase, count(*) AS occurrences
    FROM (SELECT rented_for, unnest([two, three]) AS phrase FROM runs) WHERE phrase IS NOT NULL GROUP BY ALL"""

TOP_PHRASES = f"""
    SELECT rented_for, (row_number() OVER (PARTITION BY rented_for ORDER BY occurrences DESC, phrase))::INT AS rank,
        phrase, occurrences
    FROM ({PHRASE_COUNTS}) QUALIFY rank <= 30"""

_REVIEW_TEXTS = """
    SELECT 'review' AS kind, review_id::VARCHAR AS doc_key, review_text AS text
    FROM rental_reviews WHERE review_text IS NOT NULL"""

REVIEW_LABELS = f"""
    {build_tfidf_ctes(_REVIEW_TEXTS)}
    SELECT review_id, rented_for, occasion, coalesce(score, 0) AS score
    FROM rental_reviews LEFT JOIN (
        SELECT * FROM scores WHERE score > 0
        QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY round(score, 6) DESC, list_order) = 1
    ) ON doc_key = review_id::VARCHAR
    WHERE review_text IS NOT NULL"""
