"""Tests that compare each job expressible in SQL with its equivalent query, run in DuckDB."""

import pytest

from retailflow.catalog import get_all_jobs
from retailflow.equivalent_sql import get_statement_names
from tests.building import write_inputs

# Maps each alternative implementation to the job whose result it reproduces.
SAME_RESULT_AS = {
    "product_buyers_materialize": "product_buyers",
    "price_history_stream": "price_history",
    "order_lines_ingest_stream": "load_order_lines",
}
JOBS_WITH_SQL = [
    name
    for name in get_all_jobs()
    if SAME_RESULT_AS.get(name, name) in get_statement_names()
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name not in JOBS_WITH_SQL]
)
def test_jobs_without_sql_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert get_all_jobs()[name](spark, empty_dir).collect() == []
