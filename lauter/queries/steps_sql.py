"""Reference SQL for the individual cleaning and aggregation steps."""

from lauter.queries.common_sql import CRAWLS_CTE

_RAW = "SELECT ingest_seq, snapshot_date, id, name, brewery_type, country FROM brewery_snapshots"

FILTER_NOT_NULL = f"{_RAW} WHERE country IS NOT NULL"

FILTER_EQUALS = f"{_RAW} WHERE country = 'Valdrenia'"

PROJECT = "SELECT country, brewery_type FROM brewery_snapshots"

REPLACE_COLUMN = f"SELECT * REPLACE (trim(country, ' ') AS country) FROM ({_RAW})"

TRIM_STRINGS = "SELECT country, count(*) AS n_rows, trim(country, ' ') AS trimmed FROM brewery_snapshots GROUP BY ALL"

DEDUP_BY_KEY = (
    f"{_RAW} QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1"
)

DISTINCT_VALUES = "SELECT DISTINCT country FROM breweries"

GROUP_COUNT = "SELECT country, brewery_type, count(*) AS n_rows FROM brewery_snapshots GROUP BY ALL"

RENAME_COLUMN = "SELECT country, brewery_type AS category, count(*) AS listings FROM breweries GROUP BY ALL"

RECORD_COUNT = f"WITH {CRAWLS_CTE} SELECT run_date, count(*) AS n_records FROM records GROUP BY run_date"
