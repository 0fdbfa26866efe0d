"""Tests that every plan with a reference SQL query returns the same result as that query."""

from quoteloom.cli import COMMANDS
from tests.support import (
    assert_tables_equal,
    parametrize_all_datasets,
    run_sql,
    sql_for,
)


@parametrize_all_datasets(*filter(sql_for, COMMANDS.values()))
def test_plan_matches_reference_sql(plan, data, data_dir, result):
    expected = run_sql(sql_for(plan), data_dir)
    assert expected.num_rows or data == "empty"
    assert_tables_equal(result, expected)
