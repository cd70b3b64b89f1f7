"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

import deskpulse
from deskpulse.catalog import get_all_queries
from deskpulse.sql import load_sql_definition
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, run_sql, settings

SQL_QUERY_NAMES = {path.stem for path in Path(deskpulse.__file__).parent.rglob("*.sql")}
QUERIES = {
    name: query for name, query in get_all_queries().items() if name in SQL_QUERY_NAMES
}

parametrize_queries = pytest.mark.parametrize("name", QUERIES)


def assert_matches_sql(spark, name: str, data_dir: str) -> int:
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(load_sql_definition(name), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return expected.num_rows


def test_every_sql_definition_has_registered_query():
    assert SQL_QUERY_NAMES - set(QUERIES) == {"cleaned_tables"}


def test_unknown_sql_definition_raises():
    with pytest.raises(LookupError):
        load_sql_definition("no_such_report")


@pytest.mark.side_by_side
@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.side_by_side
@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_input_settings(spark, awkward_dir, name):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert assert_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.side_by_side
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)
