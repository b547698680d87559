"""Test that each query with a reference SQL statement returns the same columns and rows."""

import pytest

from tests.support.comparing import assert_matches_sql
from tests.support.plans import assert_scalable, only_scalable_writes
from tillmap.queries import sql
from tillmap.queries.catalog import all_queries

STATEMENTS = sql.load_statements()
QUERIES = {name: query for name, query in all_queries().items() if name in STATEMENTS}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, spoilt_dir, name):
    with only_scalable_writes():
        result = QUERIES[name](spark, spoilt_dir)
    assert_scalable(result)
    assert_matches_sql(result, STATEMENTS[name], spoilt_dir)
