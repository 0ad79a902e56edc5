import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_docs_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    columns = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
