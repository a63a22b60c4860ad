"""DuckDB SQL reference implementations of three of the queries."""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, size, unnest(list_transform(range(len(words) - size + 1),
        lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT id AS doc_id, size, unnest(range(len(words) - size + 1)) AS first_word,
        unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON len(words) >= size
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

TEN_NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), measured AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM measured QUALIFY rank <= 10
"""
