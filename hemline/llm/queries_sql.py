"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    located AS (
        SELECT row_number() OVER () AS n, page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1"""

REPEATED_PASSAGES = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT n, place, string_agg(word, ' ') OVER next AS passage FROM words
        WINDOW next AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER next = 35),
    repeated AS (SELECT n, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    kept AS (
        SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM words ANTI JOIN (SELECT n, place + unnest(range(35)) AS place FROM repeated) USING (n, place) GROUP BY n)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (n)"""

_NORMALIZED_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
    windows AS (
        SELECT item_id, width, words[i + 1 : i + width] AS passage
        FROM (SELECT *, unnest(range(len(words) - width + 1)) AS i FROM items)),
    ahead AS (
        SELECT n, place,
            list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
    seen AS (SELECT n, place, words[1 : width] AS passage FROM ahead, (SELECT DISTINCT width FROM items)),
    hits AS (
        SELECT n, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (
            SELECT n, item_id::TEXT AS item, place + unnest(range(width)) AS word
            FROM seen JOIN windows USING (passage))
        GROUP BY n)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
        sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (n)"""

BACKOFF_SCORES = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS n, *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
        FROM (SELECT doc_id, coalesce(text, '') AS text, count(*) AS copies FROM documents GROUP BY ALL)),
    grams AS (
        SELECT n, place, lag(c, 2) OVER text AS a, lag(c) OVER text AS b, c
        FROM (SELECT n, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW text AS (PARTITION BY n ORDER BY place)),
    elsewhere AS (
        SELECT n, place, count(*) OVER () - count(*) OVER (PARTITION BY n) AS c0,
            count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY n, c) AS c1,
            count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY n, b, c) AS c2,
            count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY n, a, b, c) AS c3
        FROM grams),
    scores AS (
        SELECT n, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
            CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
                WHEN c1 > 0 THEN c1 / c0 ELSE 1 / (c0 + 1) END AS share
        FROM elsewhere WINDOW text AS (PARTITION BY n ORDER BY place))
    SELECT doc_id, count(steps) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
        coalesce(sum(log10(share) + steps * log10(0.4)), 0) AS log10_score,
        pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
    FROM (SELECT n, doc_id, unnest(range(copies)) AS nth FROM texts) LEFT JOIN scores USING (n)
    GROUP BY n, doc_id, nth"""

SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT row_number() OVER () AS n, doc_id,
            regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS (
        SELECT DISTINCT n, string_agg(word, ' ') OVER next AS shingle
        FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW next AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER next = 5 OR place = 1),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY n) AS size FROM sets),
    links AS MATERIALIZED (
        SELECT a.n, b.n AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.n <> b.n
        GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(n, id) AS (SELECT n, doc_id FROM texts UNION SELECT other, id FROM reached JOIN links USING (n))
    SELECT doc_id, (SELECT count(*) FROM sized s WHERE s.n = t.n) AS n_shingles,
        (SELECT min(id) FROM reached r WHERE r.n = t.n) AS component_id,
        (SELECT count(*) FROM links l WHERE l.n = t.n) AS n_links
    FROM texts t"""

BEST_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang,
                unnest(regexp_split_to_array(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents)),
    counts AS MATERIALIZED (
        SELECT lang, words[i : i + size - 1] AS words, count(*) AS f
        FROM (SELECT *, generate_subscripts(words, 1) AS i FROM pieces), range(1, 5) sizes(size)
        WHERE i + size - 1 <= len(words) GROUP BY 1, 2 HAVING f >= 30),
    cuts AS (
        SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
            (2000000::HUGEINT * a // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
        JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM cuts c JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    WHERE NOT EXISTS (
        FROM cuts longer WHERE longer.lang = c.lang AND longer.phrase <> c.phrase AND 100 * longer.a >= 80 * c.a
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY rank <= 2000"""
