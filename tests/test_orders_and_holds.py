"""Tests for production order reports and quality hold tracing, using hand-computed cases."""

import pytest

from shiftledger.operators.skew import TASK_ROWS_CONF
from shiftledger.plans.production import quality_hold_trace
from tests.compare import assert_same_rows, run_sql
from tests.messy import generate_messy_rows
from tests.tables import at, make_log_entry, make_label, plan, make_run, snapshot


def seconds(time_of_day: str) -> int:
    return (at(time_of_day) - at("00:00")).seconds


def make_hold(start: str, end: str, description: str = "Quality hold") -> dict:
    return make_log_entry(
        description=description, starttime=seconds(start), endtime=seconds(end)
    )


def test_aggregates_order_across_lines(ask):
    assert ask(
        "production_order_report",
        job_plan=[plan(0), plan(1), plan(2, duration=0)],
        job_runs=[make_run(1, at("08:00"), at("08:50"), line) for line in "889"],
        line_hours=[
            snapshot(at("09:00"), "8", cnt=2000),
            snapshot(at("09:00"), "9", cnt=1500),
        ],
        print_log=[
            make_label(at("07:59"), 70),
            make_label(at("09:05"), 1800),
            make_label(at("08:40"), 1200, "9"),
        ],
    ) == [(1, 2, 6000, 3500, 3000, 0.5, 0, 0, 0), (2, 0, 0, 0, 0, None, 0, 0, 0)]


def test_infers_mistyped_order_number_from_job_run(ask):
    def make_order_entry(prodid: str | None, start: str, hours: float) -> dict:
        return make_log_entry(prodid=prodid, starttime=seconds(start), hours=hours)

    report = ask(
        "production_order_report",
        job_runs=[
            make_run(1, at("08:00"), at("08:30")),
            make_run(2, at("08:00"), at("08:30")),
            make_run(0, at("10:00"), at("11:00")),
            make_run(3, at("08:00"), at("09:00"), "9"),
        ],
        time_log=[
            make_order_entry("WO1", "07:00", 1),
            make_order_entry("WO1", "10:30", -2),
            make_order_entry("wo1", "08:00", 4),
            make_order_entry("WO01", "09:59", 8),
            make_order_entry("WO3", "09:00", 16),
            make_order_entry(None, "07:59", 32),
            make_order_entry(None, "10:00", 64),
            make_order_entry("WO0", "09:00", 128),
        ],
    )
    assert [(row[0], *row[-3:]) for row in report] == [
        (1, 2, 1, 0),
        (2, 3, 28, 3),
        (3, 0, 0, 0),
    ]


def test_hold_window_spans_one_hour_before_start_until_end(ask):
    label_times = [
        "07:59:59.5",
        "08:00",
        "09:10",
        "09:10",
        "09:20",
        "10:00",
        "12:00",
        "23:59",
    ]
    assert ask(
        "quality_hold_trace",
        time_log=[
            make_hold("09:00", "10:00"),
            make_hold("09:00", "10:00", " QUALITY HOLD "),
            make_hold("09:15", "09:20"),
            make_hold("12:00", "13:00", "Quality check"),
            make_hold("23:30", "00:15"),
        ],
        print_log=[
            *(make_label(at(label_time), 6) for label_time in label_times),
            make_label(at("09:30"), -6),
        ],
        job_runs=[
            make_run(4, at("09:10"), at("09:11")),
            make_run(0, at("09:11"), None),
        ],
    ) == [
        ("8", at("08:00"), 6, 0, 1, at("09:00"), at("10:00")),
        ("8", at("09:10"), 6, 4, 2, at("09:00"), at("10:00")),
        ("8", at("09:20"), 6, 4, 1, at("09:00"), at("10:00")),
        ("8", at("23:59"), 6, 4, 1, at("23:30"), at("00:15", 1)),
    ]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 300])
def test_overlapping_holds_match_range_join(
    spark, make_tables, settings, rows_per_task
):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    rows = generate_messy_rows(seed=3)
    rows["time_log"] = [
        {**row, "description": "quality Hold "} for row in rows["time_log"]
    ]
    data_dir = make_tables(**rows)
    expected = run_sql("quality_hold_trace", data_dir)
    assert max(expected["holds"].to_pylist()) > 3
    assert_same_rows(quality_hold_trace(spark, data_dir), expected)
