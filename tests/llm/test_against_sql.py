import pytest

from bidlane.llm import queries
from bidlane.llm.sql import load_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_same_rows(
        query(spark, medium_data), run_sql(load_sql(query.__name__), medium_data)
    )
