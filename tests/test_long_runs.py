"""Tests that start or finish times off by centuries give correct results without a slowdown."""

from datetime import datetime

import pytest

from shiftledger.plans.catalog import QUERIES
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.tables import MONDAY, at, hourly_snapshots, plan, make_run

FAR_PAST = datetime(1900, 1, 1)
FAR_FUTURE = datetime(9999, 12, 31)


def make_long_run_tables(make_tables, past=FAR_PAST, future=FAR_FUTURE):
    long_run = make_run(1, at("22:30"), future, setup_time=100)
    return make_tables(
        job_plan=[plan(0, 0, 0, 0), plan(1), plan(2)],
        job_runs=[
            long_run,
            long_run,
            make_run(2, past, at("23:10")),
            make_run(2, at("01:00", 1), at("01:30", 1)),
            make_run(0, past, future, line="9"),
            make_run(0, at("10:15", 15), future),
        ],
        line_hours=hourly_snapshots(at("22:00"), 5)
        + hourly_snapshots(at("10:00", 15), 3),
        job_run_changes=[
            dict(long_run, finish_time=at("00:00", 2), op="update", change_id=1)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_performance",
        "selected_line_performance",
        "off_hourly",
        "off_time_by_line",
        "job_hour_setup_minutes",
        "job_filler_output",
    ],
)
def test_long_runs_match_runs_clipped_just_outside_data_range(spark, make_tables, name):
    expected = run_sql(
        name, make_long_run_tables(make_tables, at("00:00", -30), at("00:00", 30))
    )
    boundary_cols = {
        "start_time",
        "finish_time",
        "setup_date",
        "setup_end",
        "minutes_since_off_start",
    }
    compare_cols = [
        column for column in expected.column_names if column not in boundary_cols
    ]
    assert len(expected) > 0
    actual_df = QUERIES[name](spark, make_long_run_tables(make_tables))
    assert_same_rows(actual_df.select(compare_cols), expected.select(compare_cols))


def test_detects_overlaps_with_long_runs(spark, make_tables):
    name = "overlapping_job_runs"
    data_dir = make_long_run_tables(make_tables)
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(name, data_dir))


def test_shortening_long_run_restates_affected_shifts(spark, make_tables):
    restated_df = QUERIES["restate_after_job_changes"](
        spark, make_long_run_tables(make_tables)
    )
    shifts = [
        ((day - MONDAY).days, shift)
        for day, shift in sorted_records(restated_df, "shift_date", "shift")
    ]
    assert shifts == [(0, 3), (1, 1), (15, 2)]


def test_lists_every_shift_of_long_run(spark, make_tables):
    data_dir = make_tables(
        job_runs=[make_run(1, at("09:00"), at("17:00", 2000), setup_time=70)]
    )
    assert_same_rows(
        QUERIES["job_setup_end"](spark, data_dir), run_sql("job_setup_end", data_dir)
    )
