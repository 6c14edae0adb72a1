"""Check that every query expressible in plain SQL returns the same rows as its reference SQL."""

import pytest

from shiftledger.operators.skew import TASK_ROWS_CONF
from shiftledger.plans import sql
from shiftledger.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql

DATA_DIR_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(name, data_dir)
    assert len(expected) > 0 or folder == "empty_dir"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name, rows_per_task",
    [
        ("job_run_history", 3),
        ("shift_time_log", 5),
        ("line_timeline", 22),
        ("plant_setup_peaks", 22),
        ("changeover_matrix", 22),
        ("issue_lost_bottles", 80),
        ("production_order_report", 80),
        ("filler_warehouse_balance", 300),
        ("changeover_print_gap", 320),
        ("job_warehouse_output", 320),
    ],
)
@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_splitting_skewed_keys_preserves_results(
    spark, request, settings, folder, name, rows_per_task
):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(name, data_dir))


@pytest.mark.parametrize(
    "name, statement",
    [
        ("shift_report_outbox", "message_headers"),
        ("scheduled_shift_reports", "requested_message_headers"),
    ],
)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_messages_match_reference_sql_excluding_body(
    spark, request, folder, name, statement
):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir).drop("body"), run_sql(statement, data_dir)
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in sql.names()])
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
