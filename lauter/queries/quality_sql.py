"""Reference SQL for the data quality jobs."""

from lauter.queries.common_sql import (
    LINES_CTE,
    RESPONSES_CTE,
    SNAPSHOTS_CTE,
    CRAWLS_CTE,
    build_members_cte,
)
from lauter.schema import TEXT_FIELDS

FETCH_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT feed_id, run_date, count(*) AS n_requests, count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status >= 400) AS n_http_errors,
       count(*) FILTER (http_status < 400 AND elements IS NULL) AS n_bad_bodies,
       count(*) FILTER (attempt > 1) AS n_retries,
       count(DISTINCT page) - count(DISTINCT page) FILTER (elements IS NOT NULL) AS n_lost_pages,
       avg(elapsed_ms) AS mean_ms, list_sort(list(elapsed_ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM responses GROUP BY feed_id, run_date
"""

EXPECTED_COUNT_CHECK = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, stop_reason, expected, n_records, coalesce(n_ids, 0) AS n_ids,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN n_records < expected THEN 'short'
            WHEN n_records > expected THEN 'over' ELSE 'ok' END AS verdict
FROM walks
JOIN (SELECT feed_id, run_date, max(announced_total) AS expected FROM api_pages GROUP BY ALL) USING (feed_id, run_date)
LEFT JOIN (SELECT feed_id, run_date, count(DISTINCT record ->> 'id') AS n_ids FROM records GROUP BY ALL)
    USING (feed_id, run_date)
"""

BRONZE_FIELD_CHECKS = f"""
WITH {LINES_CTE}, {build_members_cte("objects")}, counts AS (
    SELECT field_name, is_required, (SELECT count(record) FROM objects) - count(ingest_seq) AS n_absent,
           count(ingest_seq) - count(kind) AS n_null, count(*) FILTER (kind <> r.json_type) AS n_wrong_type,
           count(*) FILTER (kind = r.json_type) AS n_valid
    FROM field_rules r LEFT JOIN members USING (field_name) GROUP BY field_name, is_required
)
SELECT * EXCLUDE (is_required), n_wrong_type = 0 AND (NOT is_required OR n_absent + n_null = 0) AS passed FROM counts
"""

BRONZE_SCHEMA_DRIFT = f"""
WITH {RESPONSES_CTE}, {build_members_cte("elements")}, runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before
    FROM (SELECT DISTINCT run_date FROM elements WHERE json_type(record) = 'OBJECT')
), shapes AS (
    SELECT run_date AS sent_on, field_name, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
    FROM members GROUP BY ALL
), compared AS (
    SELECT run_date, field_name, min(kinds) FILTER (sent_on = run_before) AS old_types,
           min(kinds) FILTER (sent_on = run_date) AS new_types
    FROM runs JOIN shapes ON sent_on BETWEEN run_before AND run_date GROUP BY run_date, field_name
)
SELECT run_date, field_name,
       CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
       old_types, new_types
FROM compared WHERE old_types IS DISTINCT FROM new_types
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT snapshot_date, column_name, value, count(value) OVER (PARTITION BY snapshot_date, column_name, value) AS n
    FROM brewery_snapshots UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(TEXT_FIELDS)}))
)
SELECT snapshot_date, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank, count(DISTINCT value) AS n_distinct,
       CAST(max(length(value)) AS INT) AS max_length, first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM cells GROUP BY snapshot_date, column_name
"""

DUPLICATE_CONFLICTS = """
SELECT snapshot_date, id, count(DISTINCT ingest_seq) AS n_copies, min(ingest_seq) AS kept_seq,
       count(DISTINCT trim(country, ' ')) AS n_countries, count(DISTINCT [brewery_type]) AS n_types,
       n_countries > 1 OR n_types > 1 AS changes_gold
FROM brewery_snapshots WHERE country IS NOT NULL GROUP BY snapshot_date, id HAVING n_copies > 1
"""

SILVER_QUARANTINE = f"""
WITH {LINES_CTE}, judged AS (
    SELECT *, CASE WHEN country IS NOT NULL THEN min(ingest_seq) OVER (PARTITION BY id, country IS NULL) END AS kept_seq
    FROM lines
)
SELECT ingest_seq,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank' WHEN record IS NULL THEN 'malformed'
            WHEN country IS NULL THEN 'no_country' ELSE 'repeated_id' END AS reason,
       id, kept_seq, raw_line
FROM judged ANTI JOIN clean_lines USING (ingest_seq)
"""

SILVER_CHECKS = """
SELECT country, count(*) AS n_rows,
       count(*) FILTER (coalesce(trim(id, ' '), '') = '') AS n_missing_id,
       count(*) FILTER (coalesce(trim(name, ' '), '') = '') AS n_missing_name,
       count(*) FILTER (coalesce(trim(brewery_type, ' '), '') = '') AS n_missing_type,
       count(*) FILTER (trim(id, ' ') <> '' AND copies > 1) AS n_repeated_id,
       count(*) FILTER ((latitude IS NULL) <> (longitude IS NULL) OR abs(latitude) > 90 OR abs(longitude) > 180)
           AS n_bad_coordinates,
       n_missing_id + n_missing_name + n_missing_type + n_repeated_id + n_bad_coordinates = 0
           AND trim(country, ' ') <> '' AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM breweries) GROUP BY country
"""

LAYER_RECONCILIATION = f"""
WITH {SNAPSHOTS_CTE}, raw AS (
    SELECT snapshot_date, count(*) AS bronze_rows, count(country) AS with_country FROM brewery_snapshots GROUP BY ALL
)
SELECT snapshot_date, bronze_rows, bronze_rows - with_country AS no_country_rows,
       with_country - count(country) AS repeated_rows, count(country) AS silver_rows,
       count(DISTINCT [country, brewery_type]) FILTER (country IS NOT NULL) AS gold_groups, count(country) AS gold_total
FROM raw LEFT JOIN clean_days USING (snapshot_date) GROUP BY snapshot_date, bronze_rows, with_country
"""

GOLD_PUBLISH_GATE = f"""
WITH RECURSIVE {SNAPSHOTS_CTE}, candidates AS (
    SELECT day_no, snapshot_date, count(country) AS total
    FROM days LEFT JOIN clean_days USING (snapshot_date) GROUP BY ALL
), gate (day_no, published, serving_date, serving_total) AS (
    SELECT CAST(0 AS BIGINT), false, CAST(NULL AS DATE), CAST(NULL AS BIGINT)
    UNION ALL
    SELECT c.day_no, total > 0 AND 5 * total >= 4 * coalesce(serving_total, 0) AS passes,
           CASE WHEN passes THEN snapshot_date ELSE serving_date END, CASE WHEN passes THEN total ELSE serving_total END
    FROM gate JOIN candidates c ON c.day_no = gate.day_no + 1
)
SELECT snapshot_date, total AS candidate_total, published, serving_date, serving_total
FROM candidates JOIN gate USING (day_no)
"""

COUNTRY_VOLUME_ALERTS = f"""
WITH {SNAPSHOTS_CTE}, compared AS (
    SELECT d.snapshot_date, country, count(*) FILTER (c.snapshot_date = day_before) AS n_before,
           count(*) FILTER (c.snapshot_date = d.snapshot_date) AS n_now
    FROM days d JOIN clean_days c ON c.snapshot_date BETWEEN day_before AND d.snapshot_date
    GROUP BY d.snapshot_date, country
)
SELECT *, CASE WHEN n_now = 0 THEN 'vanished' WHEN n_before = 0 THEN 'appeared'
               WHEN n_now < n_before THEN 'shrank' ELSE 'grew' END AS alert
FROM compared WHERE greatest(n_before, n_now) >= 10 AND 4 * abs(n_now - n_before) > n_before
"""

FILL_COUNTRY_FROM_STATE = """
WITH trimmed AS (
    SELECT DISTINCT ingest_seq, snapshot_date, id, trim(state, ' ') AS state, trim(country, ' ') AS country
    FROM brewery_snapshots
), votes AS (
    SELECT snapshot_date, state, country, count(*) AS n FROM trimmed WHERE state <> '' AND country <> '' GROUP BY ALL
)
SELECT ingest_seq, snapshot_date, id, state, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_donors,
       CASE WHEN 2 * max(n) > sum(n) THEN arg_max(votes.country, n) END AS filled_country
FROM trimmed LEFT JOIN votes USING (snapshot_date, state) WHERE trimmed.country IS NULL
GROUP BY ingest_seq, snapshot_date, id, state
"""

FILL_FROM_HISTORY = """
WITH kept AS (
    SELECT * FROM brewery_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY ingest_seq) = 1
), filled AS (
    SELECT k.snapshot_date, k.id, arg_max(e.country, e.snapshot_date) AS country,
           arg_max(e.brewery_type, e.snapshot_date) AS brewery_type, arg_max(e.state, e.snapshot_date) AS state,
           arg_max(e.phone, e.snapshot_date) AS phone,
           list_count([k.country, k.brewery_type, k.state, k.phone]) AS n_own
    FROM kept k JOIN kept e ON e.id = k.id AND e.snapshot_date <= k.snapshot_date GROUP BY ALL
)
SELECT * EXCLUDE (n_own), CAST(list_count([country, brewery_type, state, phone]) - n_own AS INT) AS n_filled FROM filled
"""
