import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lauter import cli
from lauter.schema import literal_table
from lauter.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession in a non-UTC time zone to expose results that depend on the time zone."""
    python_path = [
        str(Path(__file__).resolve().parents[1]),
        os.environ.get("PYTHONPATH"),
    ]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_path))
    session = build_session(
        "local[*]",
        {
            # Disable the optimising JIT compiler, which only slows down the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_tables(
    spark, sample_dir, odd_dir, empty_dir
) -> Callable[[Callable[[SparkSession, str], None]], None]:
    """Run a check on the sample, edge-case and empty tables concurrently, since each alone leaves most cores idle."""

    def run_check(check: Callable[[SparkSession, str], None]) -> None:
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(check, spark.newSession(), data_dir)
                for data_dir in (sample_dir, odd_dir, empty_dir)
            ]
        for future in futures:
            future.result()

    return run_check


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return partial(literal_table, spark)


@pytest.fixture
def lauter(spark) -> Callable[..., None]:
    """Return a function that runs a CLI command in the test SparkSession."""

    def run_cli(*args: object) -> None:
        options = cli.parse_arguments(list(map(str, args)))
        options.run(spark, options)

    return run_cli
