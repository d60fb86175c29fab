import pytest
from pyspark.sql import DataFrame

from lauter.llm.vocabulary import Piece, read_pieces
from tests.llm.corpus import EDGE_CASE_DOCS, SCHEMA


@pytest.fixture
def awkward(table) -> DataFrame:
    """Return edge-case documents: null values, empty and very long texts, duplicate rows and duplicate ids."""
    return table(SCHEMA, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def pieces() -> list[Piece]:
    return read_pieces()
