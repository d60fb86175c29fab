"""Reference SQL for the reports."""

from lauter.schema import BREWERY_TYPES

GOLD_STANDARD_COUNTRIES = """
SELECT s.spelling IS NOT NULL AS matched, world_region, coalesce(s.country, b.country) AS country, brewery_type,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM breweries b
LEFT JOIN country_spellings s ON s.spelling = lower(nfc_normalize(trim(b.country, ' ' || chr(9) || chr(160))))
GROUP BY ALL
"""

GOLD_SUBTOTALS = """
WITH levels AS (
    SELECT ['country_type', 'country', 'type', 'all'][grouping(country, brewery_type) + 1] AS grain,
           country, brewery_type, count(*) AS brewery_count
    FROM breweries GROUP BY CUBE (country, brewery_type)
)
SELECT *, brewery_count / nullif(sum(brewery_count) OVER whole, 0) AS share
FROM levels WINDOW whole AS (PARTITION BY grain, CASE WHEN grain = 'country_type' THEN country END)
"""

GOLD_TYPE_MATRIX = f"""
SELECT country, {", ".join(f"count(*) FILTER (kind = '{name}') AS n_{name}" for name in BREWERY_TYPES)},
       count(*) FILTER (kind = '') AS n_missing, count(*) FILTER (kind NOT IN {("", *BREWERY_TYPES)}) AS n_other,
       count(*) AS n_total
FROM (SELECT country, coalesce(lower(trim(brewery_type, ' ')), '') AS kind FROM breweries) GROUP BY country
"""

TOP_CITIES = """
WITH places AS (
    SELECT country, trim(state, ' ') AS state, trim(city, ' ') AS city, count(*) AS brewery_count
    FROM breweries WHERE trim(city, ' ') <> '' GROUP BY ALL
)
SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY brewery_count DESC, city, state NULLS FIRST) AS INT)
           AS city_rank,
       state, city, brewery_count
FROM places QUALIFY city_rank <= 5
"""

SINGLE_FILE_SINK = "SELECT country, written_on, count(*) AS brewery_count, 1 AS n_files FROM breweries GROUP BY ALL"
