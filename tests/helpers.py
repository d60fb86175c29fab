"""Test helpers for comparing results and inspecting data files and query plans."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.odd_tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, treating NaN values as equal."""

    def normalize(value: object) -> object:
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(rows)


def assert_table_matches_sql(table_df: DataFrame, data_dir: str, sql: str) -> None:
    """Like ``assert_matches_sql``, but compare only the columns that the query returns."""
    columns, rows = run_sql(data_dir, sql)
    assert to_multiset(table_df.select(columns)) == to_multiset(rows)


def list_data_files(root: Path | str) -> set[Path]:
    """Return the relative paths of the data files under ``root``, excluding hidden and metadata paths."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return {
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that retry logic does not catch it."""


@contextmanager
def killed_before_job_commit(folder: Path | str) -> Iterator[None]:
    """Simulate a crash in the first write under ``folder``, after task commit but before job commit."""

    def inject_failure(write):
        def failing_write(writer, path=None, **options):
            if not str(path).startswith(str(folder)):
                return write(writer, path, **options)
            write(
                writer,
                f"{path}/_temporary/0/task_202501010000000000000000000000001_0001_m_000000",
                **options,
            )
            raise OSError("made-up kill")

        return failing_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, inject_failure(getattr(DataFrameWriter, name))
            )
        with pytest.raises(Exception, match="made-up kill"):
            yield
    assert list(Path(folder).glob("**/_temporary/0/task_*/**/part-*"))


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with the block's ``rows_read`` from files and ``shuffle_bytes`` written."""
    sc = spark.sparkContext

    def list_stages() -> list:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
        return sc._jsc.sc().statusStore().stageList([], False, False, no_quantiles, [])

    spark.range(1).count()
    baseline_stage_id = list_stages().head().stageId()
    metrics = Counter()
    yield metrics
    stages_newest_first = list_stages().iterator()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        metrics.update(
            rows_read=stage.inputRecords(), shuffle_bytes=stage.shuffleWriteBytes()
        )
