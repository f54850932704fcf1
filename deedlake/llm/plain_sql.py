"""DuckDB reference queries for tests, covering the results that plain SQL can express."""

UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, held_out, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen FROM tokens GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS tokens, count(*) FILTER (seen > 0) AS words FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(*) FILTER (seen > 0) AS n_known,
    totals.tokens AS train_tokens,
    sum(log10((seen + 1) / (totals.tokens + totals.words + 1))) AS base_score
FROM tokens JOIN counts USING (token), totals
GROUP BY ALL
"""

LISTED_URL_MATCHES_SQL = """
WITH rules (host, path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""
