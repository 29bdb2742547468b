from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpus
from visitmart.llm.queries import TOKENIZER_FILE
from visitmart.sources.inputs import table_path


@pytest.fixture(scope="session")
def odd_docs(splitting_spark: SparkSession) -> DataFrame:
    return corpus.documents(splitting_spark, corpus.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> dict[int, dict]:
    rows = pq.read_table(table_path(sample_dir, "documents")).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
