"""Edge cases of the rules that allocate runs to hours, with hand-computed expected values."""

import random
from datetime import datetime, time, timedelta

import pytest

from shiftledger.functions.allocation import OVERLAP_RULE, REPORT_RULE
from shiftledger.functions.shifts import DEFAULT_BREAKS, Break
from shiftledger.operators import runs
from shiftledger.plans import hours, reports
from shiftledger.sources.schemas import schema_ddl
from tests.compare import sorted_records
from tests.tables import (
    arrow_table,
    at,
    hourly_snapshots,
    make_label,
    plan,
    make_run,
    snapshot,
)

AS_OF = at("09:45")


def make_runs_df(spark, *rows):
    return spark.createDataFrame(
        arrow_table("job_runs", list(rows)), schema_ddl("job_runs")
    )


def allocated_by_hour(spark, row, rule, column):
    """Return a run's ``column`` value for each hour it is allocated to between 08:00 and 11:00."""
    allocations = sorted_records(
        runs.run_hours(make_runs_df(spark, row), AS_OF, rule), "hour_end", column
    )
    return [
        value
        for hour_end, value in allocations
        if at("09:00") <= hour_end <= at("11:00")
    ]


@pytest.mark.parametrize(
    "row, by_report, by_overlap",
    [
        (make_run(1, at("08:50"), at("09:10")), [20, 10], [10, 10]),
        (make_run(1, at("08:10"), at("08:20"), active_time=30), [50], [10]),
        (make_run(1, at("07:00"), at("09:00")), [60, 0], [60, 0]),
        (make_run(1, at("08:20"), None), [40, 45, -15], [40, 45, 0]),
        (make_run(1, at("08:20"), None, active_time=600), [None, 45, -15], [40, 45, 0]),
        (make_run(1, at("10:10"), at("08:10")), [], []),
    ],
)
def test_job_minutes(spark, row, by_report, by_overlap):
    assert allocated_by_hour(spark, row, REPORT_RULE, "job_minutes") == by_report
    assert allocated_by_hour(spark, row, OVERLAP_RULE, "job_minutes") == by_overlap


@pytest.mark.parametrize(
    "row, by_report, by_overlap",
    [
        (
            make_run(1, at("07:50"), at("12:00"), setup_time=90),
            [3600, 1200, 0],
            [3600, 1200, 0],
        ),
        (make_run(1, at("07:50"), at("08:10"), setup_time=40), [600], [600]),
        (make_run(1, at("08:10"), at("08:20"), setup_time=30), [1800], [600]),
        (make_run(1, at("08:10"), at("09:30"), setup_time=None), [3000, 0], [0, 0]),
    ],
)
def test_setup_seconds(spark, row, by_report, by_overlap):
    assert allocated_by_hour(spark, row, REPORT_RULE, "setup_seconds") == by_report
    assert allocated_by_hour(spark, row, OVERLAP_RULE, "setup_seconds") == by_overlap


def test_only_report_rule_extends_off_period_to_end_of_first_hour(spark):
    off_run = make_run(0, at("08:10"), at("08:25"))
    assert allocated_by_hour(spark, off_run, REPORT_RULE, "off_minutes") == [50]
    assert allocated_by_hour(spark, off_run, OVERLAP_RULE, "off_minutes") == [15]


def test_open_run_spans_61_hours(spark):
    assert (
        runs.run_hours(
            make_runs_df(spark, make_run(1, at("08:20"), None)), AS_OF
        ).count()
        == 61
    )


@pytest.mark.parametrize(
    "start, setup, end",
    [
        ("09:40", 20, "10:10"),
        ("12:35", 5, "12:40"),
        ("09:50", 180, "13:00"),
        ("10:05", 10, "10:20"),
        ("10:00:00.500", 5, "10:05:00.500"),
    ],
)
def test_only_first_overlapping_break_extends_setup(spark, start, setup, end):
    runs_df = make_runs_df(spark, make_run(1, at(start), at("15:00"), setup_time=setup))
    assert sorted_records(runs.explode_run_shifts(runs_df), "setup_end") == [(at(end),)]


def test_setup_end_uses_custom_breaks(spark):
    breaks = [Break(2, time(8, 30), 5), Break(2, time(9), 5), Break(2, time(14), 25)]
    runs_df = make_runs_df(spark, make_run(1, at("13:50"), at("17:00"), setup_time=20))
    result_df = runs.explode_run_shifts(runs_df, breaks)
    assert sorted_records(result_df, "shift", "setup_end") == [
        (2, at("14:35")),
        (3, at("14:10")),
    ]


def simulate_work_by_minute(start: datetime, minutes: int) -> tuple[datetime, int]:
    now, seen_breaks = start, set()
    while minutes:
        second_of_day = now.hour * 3600 + now.minute * 60
        active_breaks = {
            (now.date(), brk)
            for brk in DEFAULT_BREAKS
            if brk.start <= second_of_day < brk.end
        }
        seen_breaks |= active_breaks
        minutes -= not active_breaks
        now += timedelta(minutes=1)
    return now, len(seen_breaks)


def test_setup_end_across_breaks_matches_per_minute_simulation(spark):
    rng = random.Random(3)
    rows = [
        make_run(
            job,
            at("00:00") + timedelta(minutes=5 * rng.randrange(288)),
            None,
            setup_time=minutes,
        )
        for job, minutes in enumerate(
            rng.choices([5, 10, 30, 135, 1350, 4000], k=400), start=1
        )
    ]
    actual = sorted_records(
        runs.setup_end_all_breaks(make_runs_df(spark, *rows)),
        "job",
        "setup_end",
        "breaks_met",
    )
    assert actual == [
        (row["job"], *simulate_work_by_minute(row["start_time"], row["setup_time"]))
        for row in rows
    ]


def test_snapshots_round_to_nearest_hour_end(spark, make_tables):
    times_by_line = {"a": "08:59:58", "b": "09:29:59.999", "c": "09:30"}
    data_dir = make_tables(
        line_hours=[
            snapshot(at(time_of_day), line)
            for line, time_of_day in times_by_line.items()
        ]
    )
    assert sorted_records(
        hours.hourly_counters(spark, data_dir), "line", "hour_end"
    ) == [
        ("a", at("09:00")),
        ("b", at("09:00")),
        ("c", at("10:00")),
    ]


def test_negative_target_adds_back_break_time_then_clamps_to_zero(spark, make_tables):
    data_dir = make_tables(
        line_hours=[
            snapshot(at("09:00"), "a", time_break=1200),
            snapshot(at("09:00"), "b"),
        ],
        job_runs=[
            make_run(1, at("07:00"), at("12:00"), "a"),
            make_run(1, at("07:00"), at("12:00"), "b", setup_time=90),
            *(make_run(0, at("08:10"), at("09:00"), line) for line in "ab"),
        ],
        job_plan=[plan(1, 600, 10)],
    )
    cells_df = reports.shift_report_cells(spark, data_dir)
    assert sorted_records(
        cells_df, "line", "off_time", "off_net_of_break", "scheduled_bottles"
    ) == [
        ("a", 50, 30, 1000),
        ("b", 50, 50, 0),
    ]


def test_full_hour_break_has_null_rate_and_last_second_of_day_is_included(
    spark, make_tables
):
    data_dir = make_tables(
        line_hours=[snapshot(at("00:00", day=1), cnt=5, time_break=3600)],
        job_runs=[make_run(1, at("20:00"), None)],
        job_plan=[plan(1)],
        print_log=[
            make_label(at("23:59:59.900"), 7),
            make_label(at("00:00", day=1), 100),
        ],
    )
    assert sorted_records(hours.hourly_performance(spark, data_dir), "actual_rate") == [
        (None,)
    ]
    cells_df = reports.shift_report_cells(spark, data_dir)
    actual = sorted_records(
        cells_df, "shift", "label", "filler_bpm", "warehouse_bottles"
    )
    assert actual == [(3, "23-24", 0, 7)]


def test_missing_hour_shifts_columns_left_without_reallocating_off_time(
    spark, make_tables
):
    snapshots = hourly_snapshots(at("09:00"), 4)
    del snapshots[1]
    data_dir = make_tables(
        line_hours=snapshots,
        job_runs=[
            make_run(1, at("07:00"), at("11:20")),
            make_run(0, at("11:20"), at("13:00")),
        ],
        job_plan=[plan(1), plan(0, 0, 0)],
    )
    off_time_df = reports.shift_report(spark, data_dir).filter("metric = 'Off Time'")
    assert sorted_records(off_time_df, "h0", "h1", "h2", "h3", "total") == [
        (0, 0, 40, None, 40)
    ]
