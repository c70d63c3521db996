"""DuckDB SQL equivalents of the corpus queries, used as reference implementations in tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS} AS words
        FROM (SELECT doc_id, {_ascii_lower("text")} AS text FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(if(len(words) = 1, words,
            [words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))])) AS shingle
        FROM texts),
    sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
    reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

PASSAGE_DEDUP_SQL = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
    passages AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)),
    counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS copies FROM passages),
    judged AS (
        SELECT *,
            max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS gone
        FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS_SQL = f"""
    WITH rules (rule_host, rule_path, action) AS (VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    parsed AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host
        FROM pages)
    SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict
    FROM parsed LEFT JOIN LATERAL (
        SELECT rule_host || rule_path AS rule, action FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ORDER BY length(rule) DESC LIMIT 1) ON true"""
