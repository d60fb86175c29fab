"""Tests for stable dimension surrogate keys and hard deletes that leave no residual data."""

from datetime import date
from pathlib import Path

from lauter.plans.erase import delete_by_key
from lauter.plans.star import StarSchema
from lauter.queries.reload import gold_star_schema
from lauter.storage.partitioned import PartitionedTable
from tests.helpers import (
    to_multiset,
    list_data_files,
    killed_before_job_commit,
    run_sql,
)

FACTS_SQL = """
SELECT snapshot_date, trim(country, ' '), state, city, brewery_type, count(*) FROM (
    SELECT * FROM brewery_snapshots WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY ingest_seq) = 1
) GROUP BY ALL
"""


def test_facts_match_sql_and_surrogate_keys_map_one_to_one_to_members(on_all_tables):
    def check(spark, data_dir):
        rows = gold_star_schema(spark, data_dir).collect()
        assert to_multiset(
            (row[0], *row[2:5], *row[6:]) for row in rows
        ) == to_multiset(run_sql(data_dir, FACTS_SQL)[1])
        for pairs in ({(row[1], row[2:5]) for row in rows}, {row[5:7] for row in rows}):
            assert (
                len(pairs)
                == len(dict(pairs).keys() - {None})
                == len({member for _, member in pairs})
            )

    on_all_tables(check)


def test_snapshot_load_is_idempotent(spark, table, tmp_path):
    schema = "ingest_seq long, snapshot_date date, id string, country string, state string, city string"
    rows = [
        (n, date(2025, 5, 1), str(n), "A", state, None, None)
        for n, state in enumerate([None, "", ""])
    ]
    star_schema = StarSchema(spark, str(tmp_path))
    results = []
    for _ in range(2):
        star_schema.load(table(f"{schema}, brewery_type string", rows))
        results.append(to_multiset(star_schema.read()))
    assert results[0] == results[1]
    assert [dimension.read().count() for dimension in star_schema.dimensions] == [2, 1]


def test_retrying_interrupted_delete_purges_matching_rows_and_preserves_others(
    spark, table, tmp_path, caplog
):
    schema = "id string, country string, tags array<string>"
    retained_rows = [("a", "A", ["x", None]), *[(None, "A", None)] * 2, ("b", "B", [])]
    deleted_rows = [("gone", country, []) for country in "AC"]
    json_table = PartitionedTable(spark, str(tmp_path), file_format="json")
    ids_df = table("id string", [("gone",), (None,)])
    json_table.replace_all(table(schema, retained_rows + deleted_rows))
    files_before = list_data_files(tmp_path)
    with killed_before_job_commit(tmp_path):
        delete_by_key(json_table, schema, ids_df)
    delete_by_key(json_table, schema, ids_df)
    files_after = list_data_files(tmp_path)
    delete_by_key(json_table, schema, ids_df)
    assert list_data_files(tmp_path) == files_after
    assert len(files_before & files_after) == 1
    assert to_multiset(json_table.read(schema)) == to_multiset(retained_rows)
    assert not any(
        b"gone" in path.read_bytes()
        for path in Path(tmp_path).rglob("*")
        if path.is_file()
    )
    assert "_journal/_scratch" in caplog.text
