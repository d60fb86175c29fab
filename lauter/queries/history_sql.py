"""Reference SQL for the snapshot history jobs."""

from lauter.queries.common_sql import SNAPSHOTS_CTE

_COMPARED = "name brewery_type street city state postal_code country longitude latitude phone website_url".split()

DISTINCT_COUNTRIES = """
SELECT trim(country, ' ') AS country, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS n_snapshots,
       last_seen = (SELECT max(snapshot_date) FROM brewery_snapshots) AS in_latest
FROM brewery_snapshots WHERE country IS NOT NULL GROUP BY 1
"""

SILVER_AS_OF = """
WITH cleaned AS (
    SELECT trim(country, ' ') AS country, snapshot_date, ingest_seq, id, name, brewery_type FROM brewery_snapshots
    WHERE country IS NOT NULL AND landed_at <= TIMESTAMP '2025-05-06 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY ingest_seq) = 1
)
SELECT * FROM cleaned QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY country)
"""

SNAPSHOT_DIFF = f"""
WITH {SNAPSHOTS_CTE}, listed AS (
    SELECT * FROM clean_days JOIN days USING (snapshot_date) WHERE id IS NOT NULL
), compared AS (
    SELECT coalesce(n.snapshot_date, o.day_after) AS snapshot_date, coalesce(n.id, o.id) AS id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
           CASE WHEN difference = 'changed' THEN concat_ws(',',
               {", ".join(f"CASE WHEN n.{name} IS DISTINCT FROM o.{name} THEN '{name}' END" for name in _COMPARED)}
           ) END AS changed_fields,
           coalesce(n.country, o.country) AS country
    FROM (FROM listed WHERE day_before IS NOT NULL) n
    FULL JOIN (FROM listed WHERE day_after IS NOT NULL) o ON n.id = o.id AND n.snapshot_date = o.day_after
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
"""

BREWERY_HISTORY = f"""
WITH {SNAPSHOTS_CTE}, runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY id, name, brewery_type, country ORDER BY day_no) AS run
    FROM clean_days JOIN days USING (snapshot_date) WHERE id IS NOT NULL
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY min(day_no)) AS INT) AS version_no,
       name, brewery_type, country, min(snapshot_date) AS valid_from, last(day_after ORDER BY day_no) AS valid_to
FROM runs GROUP BY id, name, brewery_type, country, run
"""

GOLD_BACKFILL = f"""
WITH {SNAPSHOTS_CTE}
SELECT d.snapshot_date, country, brewery_type, count(*) FILTER (c.snapshot_date = d.snapshot_date) AS brewery_count,
       CASE WHEN day_before IS NOT NULL THEN brewery_count - count(*) FILTER (c.snapshot_date = day_before) END AS delta
FROM days d JOIN clean_days c ON c.snapshot_date BETWEEN coalesce(day_before, d.snapshot_date) AND d.snapshot_date
GROUP BY d.snapshot_date, day_before, country, brewery_type
"""

TYPE_TRANSITIONS = f"""
WITH {SNAPSHOTS_CTE}, typed AS (
    SELECT id, country, lower(trim(brewery_type, ' ')) AS to_type,
           lag(to_type) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
    FROM clean_days WHERE id IS NOT NULL AND trim(brewery_type, ' ') <> ''
)
SELECT country, from_type, to_type, count(*) AS n_transitions, count(DISTINCT id) AS n_breweries
FROM typed WHERE from_type <> to_type GROUP BY ALL
"""
