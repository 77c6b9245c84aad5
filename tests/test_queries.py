"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from tickloom.plans.catalog import QUERIES, sql_for

WITH_SQL = [name for name in QUERIES if sql_for(name)]
# These queries report on a fixed list of models, even when there is no training data.
EMPTY_INPUT_ROW_COUNTS = {"price_prediction_job": 3, "tree_depth_search": 4}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), sql_for(name), data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
