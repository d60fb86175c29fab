"""Reference SQL for the file format jobs."""

from lauter.queries.common_sql import LINES_CTE, RESPONSES_CTE, build_members_cte

_COORDINATE_TEMPLATE = """CASE WHEN json_type(record, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR regexp_full_match(record ->> '{0}', '-?[0-9]+([.][0-9]+)?') THEN CAST(record ->> '{0}' AS DOUBLE) END AS {0}"""

DECODE_PAGES = f"""
WITH {RESPONSES_CTE}
SELECT feed_id, run_date, page, attempt, pos, record ->> 'id' AS id, record ->> 'name' AS name,
       record ->> 'country' AS country, record ->> 'postal_code' AS postal_code,
       {_COORDINATE_TEMPLATE.format("longitude")}, {_COORDINATE_TEMPLATE.format("latitude")},
       CASE WHEN json_type(record, '$.tags') = 'ARRAY'
            THEN CAST(json_array_length(record, '$.tags') AS INT) END AS n_tags,
       record ->> '$.hours.opens' AS opens
FROM elements
"""

JSONL_INFER_SCHEMA = f"""
WITH {LINES_CTE}, {build_members_cte("objects")}, written AS (
    SELECT *, regexp_extract(raw_line, '"' || regexp_escape(field_name) || '" *: *([-+.0-9eE]+)', 1) AS number
    FROM members
)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) <> 1 THEN 'string'
            WHEN min(kind) = 'object' THEN 'struct'
            WHEN min(kind) <> 'number' THEN min(kind)
            WHEN bool_or(regexp_matches(number, '[.eE]')) THEN 'double'
            WHEN bool_or(number <> '' AND TRY_CAST(number AS BIGINT) IS NULL) THEN 'decimal'
            ELSE 'bigint' END AS inferred_type,
       count(kind) AS n_values
FROM written GROUP BY field_name
"""

JSONL_TYPED_SCAN = f"""
WITH {LINES_CTE}, {build_members_cte("objects")}, unknown AS (
    SELECT ingest_seq, string_agg(field_name, ',' ORDER BY field_name) AS names
    FROM members ANTI JOIN field_rules USING (field_name) GROUP BY ingest_seq
)
SELECT ingest_seq, id, country, brewery_type,
       CASE WHEN json_type(record, '$.tap_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> 'tap_count' AS BIGINT) END AS tap_count,
       CASE WHEN json_type(record, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(record ->> 'rating' AS DOUBLE) END AS rating,
       CASE WHEN json_type(record, '$.verified') = 'BOOLEAN'
            THEN CAST(record ->> 'verified' AS BOOLEAN) END AS verified,
       CASE WHEN record IS NOT NULL THEN coalesce(names, '') END AS unknown_fields,
       CASE WHEN record IS NULL THEN raw_line END AS corrupt_line
FROM lines LEFT JOIN unknown USING (ingest_seq)
"""

JSONL_SCAN = (
    f"WITH {LINES_CTE} SELECT ingest_seq, id, name, brewery_type, country FROM lines"
)

JSON_DECODE = f"""
WITH {LINES_CTE}
SELECT ingest_seq, record IS NOT NULL AS is_record, id, record ->> 'street' AS street, city, postal_code FROM lines
"""

JSON_ENCODE = """
SELECT ingest_seq, CAST(json_object('id', id, 'brewery_type', brewery_type, 'country', country) AS VARCHAR) AS json_line
FROM breweries
"""

JSONL_SINK = (
    "SELECT * FROM brewery_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()"
)

PARQUET_GLOB_SCAN = "SELECT * FROM breweries"
