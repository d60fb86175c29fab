"""Reference SQL for the ingestion jobs."""

from lauter.queries.common_sql import CRAWLS_CTE, build_members_cte

PAGED_SOURCE = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, page, CAST(len(elements) AS INT) AS n_records, len(elements) < per_page AS is_short,
       elements[1] ->> 'id' AS first_id, elements[-1] ->> 'id' AS last_id
FROM pages_read
"""

PAGE_LIMIT = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, page, pos,
       row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page, pos) AS record_no, record ->> 'id' AS id
FROM records WHERE page <= 3
"""

FLATTEN_PAGES = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page, pos) AS record_no,
       record ->> 'id' AS id, record ->> 'name' AS name
FROM records
"""

BRONZE_INGEST = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, page, pos, record ->> 'id' AS id, record ->> 'name' AS name,
       record ->> 'brewery_type' AS brewery_type, record ->> 'country' AS country,
       CAST(coalesce(len(json_keys(record)), 0) AS INT) AS n_fields
FROM records QUALIFY run_date = max(run_date) OVER (PARTITION BY feed_id)
"""

BRONZE_INGEST_STRICT = f"""
WITH {CRAWLS_CTE}, judged AS (
    SELECT *, CASE WHEN stop_reason <> 'empty' THEN 'refused'
                   WHEN n_records = 0 THEN 'empty' ELSE 'landed' END AS outcome
    FROM walks
)
SELECT j.feed_id, j.run_date, j.outcome, j.stop_page, max(held.run_date) AS bronze_date,
       coalesce(arg_max(held.n_records, held.run_date), 0) AS bronze_records
FROM judged j
LEFT JOIN judged held ON held.feed_id = j.feed_id AND held.run_date <= j.run_date AND held.outcome = 'landed'
GROUP BY ALL
"""

BRONZE_VERSIONED_INGEST = f"""
WITH {CRAWLS_CTE}, {build_members_cte("records")}, versions AS (
    SELECT run_date, count(*) AS n_records, (SELECT list(DISTINCT field_name) FROM members) AS field_names
    FROM records GROUP BY run_date
)
SELECT run_date, field_name, n_records, count(kind) AS n_values
FROM (SELECT run_date, n_records, unnest(field_names) AS field_name FROM versions)
LEFT JOIN members USING (run_date, field_name)
GROUP BY ALL
"""
