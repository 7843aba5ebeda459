"""Check each query against its reference SQL statement, where one exists."""

import pytest

from tests.support import assert_matches_sql
from tripmart import crosscheck
from tripmart.cli import get_named_queries

STATEMENTS = crosscheck.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        get_named_queries()[name](spark, str(data_dir)), STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, odd_folder, name):
    assert_matches_sql(
        get_named_queries()[name](spark, odd_folder), STATEMENTS[name], odd_folder
    )


@pytest.mark.parametrize("name", get_named_queries())
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = get_named_queries()[name](spark, empty_folder)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], empty_folder)
    else:
        assert result_df.collect() == []
