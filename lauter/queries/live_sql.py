"""Reference batch SQL for the final results of the incremental and streaming jobs."""

from lauter.queries.common_sql import CHANGES_CTE, LINES_CTE, CRAWLS_CTE
from lauter.schema import RECORD_FIELDS

GOLD_INCREMENTAL = f"""
WITH {CHANGES_CTE}, events AS (
    SELECT id, country, brewery_type, change_kind, changed_at, message_id, CAST(published_at AS DATE) AS known_on
    FROM valid
    UNION ALL
    SELECT id, country, brewery_type, 'upsert', NULL, NULL, DATE '0001-01-01' FROM current_listings
), moments AS (
    SELECT batch_date, unnest([batch_date - 1, batch_date]) AS moment
    FROM (SELECT DISTINCT CAST(published_at AS DATE) AS batch_date FROM brewery_changes)
), states AS (
    SELECT * FROM moments JOIN events ON known_on <= moment
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, moment, id ORDER BY changed_at DESC NULLS LAST, message_id DESC
    ) = 1
)
SELECT batch_date, country, brewery_type, count(*) FILTER (moment = batch_date) AS brewery_count,
       brewery_count - count(*) FILTER (moment < batch_date) AS delta
FROM states WHERE change_kind = 'upsert' GROUP BY batch_date, country, brewery_type HAVING delta <> 0
"""

STREAM_GOLD_COUNTS = f"WITH {CHANGES_CTE} SELECT country, brewery_type, count(*) AS brewery_count FROM merged GROUP BY ALL"

STREAM_BRONZE_LANDING = """
SELECT DISTINCT message_id, CAST(published_at AS DATE) AS publish_date, changed_at, change_kind,
       id, name, brewery_type, country
FROM brewery_changes
"""

STREAM_SILVER_UPSERT = f"""
WITH {CHANGES_CTE}
SELECT id, message_id, changed_at, false AS is_deleted, name, brewery_type, country
FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT id, message_id, changed_at, true, NULL, NULL, NULL FROM winners WHERE change_kind = 'delete'
"""

STREAM_DROP_REPEATS = f"""
WITH messages AS (
    SELECT DISTINCT message_id, id, published_at, change_kind, (change_kind, {", ".join(RECORD_FIELDS)}) AS content
    FROM brewery_changes WHERE id IS NOT NULL
)
SELECT message_id, id, published_at, change_kind FROM messages
WINDOW sent AS (PARTITION BY id ORDER BY published_at, message_id)
QUALIFY lag(content) OVER sent IS DISTINCT FROM content OR lag(published_at) OVER sent < published_at - INTERVAL 1 HOUR
"""

STREAM_HOURLY_CHANGES = """
WITH messages AS (
    SELECT DISTINCT *, published_at > changed_at + INTERVAL 2 HOUR AS is_late FROM brewery_changes
    WHERE changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
)
SELECT date_trunc('hour', changed_at) AS hour_start, trim(country, ' ') AS country,
       count(*) FILTER (NOT is_late AND change_kind = 'upsert') AS n_upserts,
       count(*) FILTER (NOT is_late AND change_kind = 'delete') AS n_deletes, count(*) FILTER (is_late) AS n_late
FROM messages GROUP BY ALL
"""

STREAM_PAGE_INGEST = f"""
WITH {CRAWLS_CTE}
SELECT feed_id, run_date, page, pos, record ->> 'id' AS id, record ->> 'country' AS country
FROM records JOIN walks USING (feed_id, run_date) WHERE stop_reason = 'empty'
QUALIFY run_date = max(run_date) OVER (PARTITION BY feed_id)
"""

STREAM_LAYERED_RUN = f"""
WITH {LINES_CTE} SELECT country, brewery_type, count(*) AS brewery_count FROM clean_lines GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = """
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (coalesce(trim(id, ' '), '') = '') AS n_no_id,
       count(*) FILTER (coalesce(trim(country, ' '), '') = '') AS n_no_country,
       count(*) FILTER (CAST(landed_at AS DATE) > snapshot_date) AS n_late,
       20 * n_no_id > n_rows OR 20 * n_no_country > n_rows AS alert
FROM brewery_snapshots GROUP BY 1
"""
