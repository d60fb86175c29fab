"""Reference SQL for the reload jobs."""

from lauter.queries.common_sql import LINES_CTE, SNAPSHOTS_CTE, CRAWLS_CTE

SILVER_CLEAN = f"""
WITH {LINES_CTE} SELECT ingest_seq, id, name, brewery_type, city, state, postal_code, country FROM clean_lines
"""

GOLD_COUNTS = "SELECT country, brewery_type, count(*) AS brewery_count FROM breweries GROUP BY ALL"

GOLD_COUNTS_BY_STATE = f"""
WITH {LINES_CTE}
SELECT country, trim(state, ' ') AS state, brewery_type, count(*) AS brewery_count FROM clean_lines GROUP BY ALL
"""

LAYERED_RUN = f"""
WITH {CRAWLS_CTE}, bronze AS (
    SELECT * FROM records QUALIFY run_date = max(run_date) OVER (PARTITION BY feed_id)
), silver AS (
    SELECT * FROM bronze WHERE (record ->> 'country') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record ->> 'id' ORDER BY feed_id, page, pos) = 1
)
SELECT trim(record ->> 'country', ' ') AS country, record ->> 'brewery_type' AS brewery_type, count(*) AS brewery_count
FROM silver GROUP BY ALL
"""

LAYERED_DAILY_RELOAD = f"""
WITH {CRAWLS_CTE}, runs AS (
    SELECT DISTINCT run_date AS run FROM api_pages
), held AS (
    SELECT run, feed_id, max(run_date) AS run_date
    FROM runs JOIN walks ON run_date <= run AND n_records > 0 GROUP BY ALL
), loads AS (
    SELECT run AS loaded, trim(record ->> 'country', ' ') AS country, record ->> 'brewery_type' AS brewery_type
    FROM held JOIN records USING (feed_id, run_date) WHERE (record ->> 'country') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, record ->> 'id' ORDER BY feed_id, page, pos) = 1
), silver AS (
    SELECT * FROM runs JOIN loads ON loaded <= run QUALIFY loaded = max(loaded) OVER (PARTITION BY run, country)
)
SELECT run AS run_date, country, brewery_type, count(*) AS brewery_count FROM silver GROUP BY ALL
"""

SILVER_PARTITION_REPLACE = f"""
WITH {LINES_CTE}
SELECT country, ingest_seq, id, name, brewery_type, true AS is_new FROM clean_lines
UNION ALL
SELECT country, ingest_seq, id, name, brewery_type, false FROM breweries ANTI JOIN clean_lines USING (country)
"""

SILVER_FULL_REFRESH = f"""
WITH {LINES_CTE}, stored AS (
    SELECT country, 'before' AS moment FROM breweries
    UNION ALL SELECT country, 'after' FROM clean_lines
    UNION ALL SELECT country, 'after' FROM breweries WHERE NOT EXISTS (FROM clean_lines)
)
SELECT country, count(*) FILTER (moment = 'before') AS rows_before, count(*) FILTER (moment = 'after') AS rows_after,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'kept' END AS outcome
FROM stored GROUP BY country
"""

PARTITION_REPLACE = f"""
WITH {SNAPSHOTS_CTE}, newest AS (
    SELECT * FROM clean_days JOIN days USING (snapshot_date) WHERE day_after IS NULL
)
SELECT country, snapshot_date AS written_on, count(*) AS n_rows FROM newest GROUP BY ALL
UNION ALL
SELECT country, written_on, count(*) FROM breweries ANTI JOIN newest USING (country) GROUP BY ALL
"""

LAYERED_ERASE = """
WITH stored AS (
    SELECT 'bronze' AS layer, CAST(snapshot_date AS VARCHAR) AS part, id FROM brewery_snapshots
    UNION ALL SELECT unnest(['silver', 'gold']), country, id FROM breweries
), withdrawn AS (SELECT DISTINCT id FROM brewery_changes WHERE change_kind = 'delete')
SELECT layer, part, count(*) AS n_before, count(*) - count(withdrawn.id) AS n_after
FROM stored LEFT JOIN withdrawn USING (id) GROUP BY ALL
"""
