"""CTEs shared by the reference queries. DuckDB's ``trim`` needs an explicit argument to strip only spaces."""

RESPONSES_CTE = """
responses AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
    FROM api_pages
), elements AS (
    SELECT feed_id, run_date, page, attempt,
           CAST(generate_subscripts(elements, 1) - 1 AS INT) AS pos, unnest(elements) AS record
    FROM responses
)"""

CRAWLS_CTE = f"""{RESPONSES_CTE}, counted AS (
    SELECT * FROM responses QUALIFY attempt = max(attempt) OVER (PARTITION BY feed_id, run_date, page)
), pages_read AS (
    SELECT * FROM counted WHERE page >= 1 AND len(elements) > 0
    QUALIFY page = row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page)
), lengths AS (
    SELECT feed_id, run_date, CAST(count(page) + 1 AS INT) AS stop_page,
           CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS n_records
    FROM (SELECT DISTINCT feed_id, run_date FROM api_pages) LEFT JOIN pages_read USING (feed_id, run_date)
    GROUP BY ALL
), walks AS (
    SELECT l.*, CASE WHEN c.page IS NULL THEN 'absent' WHEN coalesce(c.http_status, 400) >= 400 THEN 'failed'
                     WHEN c.elements IS NULL THEN 'not_array' ELSE 'empty' END AS stop_reason
    FROM lengths l LEFT JOIN counted c ON (c.feed_id, c.run_date, c.page) = (l.feed_id, l.run_date, l.stop_page)
), records AS (
    SELECT * FROM elements SEMI JOIN pages_read USING (feed_id, run_date, page, attempt)
)"""

LINES_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN
                  CASE WHEN json_type(raw_line) = 'OBJECT' THEN CAST(raw_line AS JSON) END END AS record
    FROM bronze_lines
), lines AS (
    SELECT *, record ->> 'id' AS id, record ->> 'name' AS name, record ->> 'brewery_type' AS brewery_type,
           record ->> 'city' AS city, record ->> 'state' AS state, record ->> 'postal_code' AS postal_code,
           record ->> 'country' AS country
    FROM objects
), clean_lines AS (
    SELECT * REPLACE (trim(country, ' ') AS country) FROM lines WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
)"""

SNAPSHOTS_CTE = """
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS day_after,
           row_number() OVER (ORDER BY snapshot_date) AS day_no
    FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)
), clean_days AS (
    SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_snapshots WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY ingest_seq) = 1
)"""

CURRENT_LISTINGS_CTE = """
current_listings AS (
    SELECT * FROM breweries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_on DESC, ingest_seq) = 1
)"""

CHANGES_CTE = f"""{CURRENT_LISTINGS_CTE}, valid AS (
    SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_changes
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
      AND (change_kind = 'delete' OR (change_kind = 'upsert' AND country IS NOT NULL))
), winners AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, message_id DESC) = 1
), merged AS (
    SELECT id, name, brewery_type, city, country, message_id FROM winners WHERE change_kind = 'upsert'
    UNION ALL
    SELECT id, name, brewery_type, city, country, NULL FROM current_listings ANTI JOIN winners USING (id)
)"""

# The JSON type of the "value" column; SQL NULL for a JSON null.
JSON_TYPE_EXPR = """CASE json_type(value) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def build_members_cte(source: str) -> str:
    """Build the ``members`` CTE, with one row per top-level field of each ``record`` in ``source``."""
    return f"""
members AS (
    SELECT *, json_extract(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS value,
           {JSON_TYPE_EXPR} AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM {source})
)"""
