"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from lauter.llm.queries import SITE_RULES
from lauter.llm.urls import SOFT_TERMS, STRICT_TERMS

SUBSTRING_DEDUP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM windows
), kept AS (
    SELECT line, place, word FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), rest AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (line)
"""

_RULES = ", ".join(
    f"('{rule.host}', '{rule.path}', {rule.allow})" for rule in SITE_RULES
)
_SOFT_TERMS = ", ".join(f"('{term}', {weight})" for term, weight in SOFT_TERMS.items())

URL_FILTER = rf"""
WITH rules(rule_host, rule_path, allow) AS (VALUES {_RULES}),
soft(term, weight) AS (VALUES {_SOFT_TERMS}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(coalesce(try(url_decode(url)), url, '')), '\pL+') AS terms
    FROM pages
), judged AS (
    SELECT *, len(list_intersect(terms, {list(STRICT_TERMS)}))::INT AS strict_hits,
           (SELECT count(*) FROM soft WHERE list_contains(terms, term))::INT AS soft_hits,
           (SELECT sum(weight) FROM soft WHERE list_contains(terms, term)) AS soft_score,
           (SELECT arg_max({{'name': rule_host || rule_path, 'allow': allow}}, length(rule_host || rule_path))
            FROM rules WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS best
    FROM parts
)
SELECT page_id, host, path, best.name AS rule,
       if(coalesce(best.allow, NOT (strict_hits > 0 OR soft_hits >= 2 AND soft_score >= 1)), 'allow', 'block')
           AS verdict,
       strict_hits, soft_hits
FROM judged
"""
