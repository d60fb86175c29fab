"""Reference SQL for the silver table jobs."""

from lauter.queries.common_sql import CHANGES_CTE, CURRENT_LISTINGS_CTE, LINES_CTE

COUNTRY_LOOKUP = """
SELECT country, ingest_seq, id, name, brewery_type, city
FROM breweries WHERE country IN ('Valdrenia', 'Tessim/Orvane', '')
"""

PARTITIONED_SINK = "SELECT country, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files FROM breweries GROUP BY country"

SILVER_CONFORM = """
WITH trimmed AS (
    SELECT ingest_seq, id, nullif(trim(COLUMNS(['name', 'brewery_type', 'city', 'state', 'country']), ' '), '')
    FROM breweries
)
SELECT ingest_seq, id, coalesce(name, 'unknown') AS name, coalesce(lower(brewery_type), 'unknown') AS brewery_type,
       coalesce(city, 'unknown') AS city, coalesce(state, 'unknown') AS state, coalesce(country, 'unknown') AS country,
       CAST(5 - list_count([t.name, t.brewery_type, t.city, t.state, t.country]) AS INT) AS n_filled
FROM trimmed t
"""

SILVER_REPAIR_MOVED_IDS = f"""
WITH {CURRENT_LISTINGS_CTE}
SELECT b.ingest_seq, id, b.country, b.written_on, kept.ingest_seq AS kept_seq, kept.country AS kept_country
FROM breweries b JOIN current_listings kept USING (id) WHERE b.ingest_seq <> kept.ingest_seq
"""

SILVER_UPSERT = f"WITH {CHANGES_CTE} SELECT * FROM merged"

SILVER_SNAPSHOT_MERGE = f"""
WITH {CURRENT_LISTINGS_CTE}, {LINES_CTE}
SELECT id,
       CASE WHEN o.ingest_seq IS NULL THEN 'inserted'
            WHEN [n.name, n.brewery_type, n.city, n.state, n.country]
                 IS NOT DISTINCT FROM [o.name, o.brewery_type, o.city, o.state, o.country] THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       n.name, n.brewery_type, n.city, n.state, n.country
FROM clean_lines n LEFT JOIN current_listings o USING (id) WHERE id IS NOT NULL
UNION ALL
SELECT id, 'delisted', name, brewery_type, city, state, country FROM current_listings ANTI JOIN clean_lines USING (id)
"""
