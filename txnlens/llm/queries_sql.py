"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT l.vec_id AS a, r.vec_id AS b
    FROM usable l JOIN usable r ON l.vec_id <> r.vec_id
    WHERE CASE WHEN len(l.v) = len(r.v) THEN list_cosine_similarity(l.v, r.v) END >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

JACCARD_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS common
    FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * common >= 90 * (l.n + r.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = f"""
WITH worded AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w FROM benchmark),
grams AS MATERIALIZED (
    SELECT item, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS gram
    FROM items WHERE len(w) > 0
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS gram
    FROM worded, (SELECT DISTINCT len(gram) AS n FROM grams)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(gram))) AS word
    FROM windows JOIN grams USING (gram)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""

# Covers only the columns for the four license families; the others require approximate matching.
LICENSE_FAMILY_MENTIONS = f"""
WITH worded AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(w)) IF w[i + 1:i + len(phrase)] = phrase]) AS place
    FROM worded JOIN phrases ON list_has_all(w, phrase)
)
SELECT doc_id, len(w) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

# Applies only the URL rules, so these verdicts are final when no page declares an alias.
URL_RULE_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
