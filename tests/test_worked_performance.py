"""Test attainment and machine performance metrics against hand-computed results.

The test job plan runs at 100 bottles per minute, so an uninterrupted hour has a target of 6,000.
"""

from datetime import timedelta

from pytest import approx

from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    make_label,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)


def make_hourly_output_tables(*hourly_outputs):
    """Build tables with one full hour of the test job plan per (line, hour_end, bottles) tuple."""
    one_hour = timedelta(hours=1)
    return {
        "job_plan": [plan(1)],
        "job_runs": [
            make_run(1, end - 2 * one_hour, end, line)
            for line, end, _ in hourly_outputs
        ],
        "line_hours": [snapshot(end, line, cnt=1) for line, end, _ in hourly_outputs],
        "print_log": [
            make_label(end - one_hour, bottles, line)
            for line, end, bottles in hourly_outputs
        ],
    }


def test_attainment_rollup(ask):
    tables = make_hourly_output_tables(
        ("a", at("08:00"), 6000),
        ("a", at("12:00"), 3000),
        ("b", at("12:00"), 0),
        ("unlisted", at("12:00"), 1),
    )
    assert ask(
        "schedule_attainment_rollup", **tables, plant_lines=make_plant_lines("a", "b")
    ) == [
        ("all", None, None, None, 3, 1, 18000, 9000, 3, 0, 0.5),
        ("day", 1, "a", MONDAY, 2, 1, 12000, 9000, 2, 0, 0.75),
        ("day", 1, "b", MONDAY, 1, 0, 6000, 0, 1, 0, 0),
        ("line", 1, "a", None, 2, 1, 12000, 9000, 2, 0, 0.75),
        ("line", 1, "b", None, 1, 0, 6000, 0, 1, 0, 0),
        ("plant", 1, None, None, 3, 1, 18000, 9000, 3, 0, 0.5),
    ]


def test_shortfall_split(ask):
    assert ask(
        "shift_shortfall_split",
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("08:00"), at("12:00"), setup_time=5)],
        line_hours=[
            snapshot(at("09:00"), cnt=4000, time_stp=600, time_setup=480),
            snapshot(at("10:00"), cnt=None),
        ],
        print_log=[make_label(at("08:30"), 3950)],
    ) == [("8", MONDAY, 2, 1, 1550, 1000, 300, 200, 50, 0)]


def test_rolling_24_hour_window_excludes_lower_bound(ask):
    outputs = [(at("09:00"), 600), (at("13:00"), 1200), (at("09:00", 1), 1800)]
    rows = ask(
        "rolling_line_performance",
        **make_hourly_output_tables(*(("8", *output) for output in outputs)),
    )
    assert [row[2:] for row in rows] == [
        (1, 6000, 600, 0, 0.1),
        (2, 12000, 1800, 0, 0.15),
        (2, 12000, 3000, 0, 0.25),
    ]


def test_worst_shifts_break_ties_by_time_and_line(ask):
    tables = make_hourly_output_tables(
        *((line, at("12:00"), 5000) for line in "bac"), ("c", at("04:00"), 5000)
    )
    entries = [
        make_log_entry(lineid="La", description=name, hours=hours, starttime=start)
        for name, hours, start in [
            ("later", 0.5, 2),
            (" Jam", 0.5, 1),
            ("open", None, 0),
        ]
    ]
    assert ask(
        "worst_shifts", **tables, plant_lines=make_plant_lines(*"abc"), time_log=entries
    ) == [
        (1, MONDAY, 1, "c", MONDAY, 1, 1000, 0, None, None),
        (1, MONDAY, 2, "a", MONDAY, 2, 1000, 3, " Jam", 30),
        (1, MONDAY, 3, "b", MONDAY, 2, 1000, 0, None, None),
    ]


def test_tied_lines_share_weekly_rank(ask):
    outputs = [
        ("a", 6, 3000),
        ("b", 0, 3000),
        ("c", 0, 1500),
        ("c", 7, 6000),
        ("a", 14, 0),
    ]
    tables = make_hourly_output_tables(
        *((line, at("12:00", day), n) for line, day, n in outputs)
    )
    rows = ask("weekly_line_ranking", **tables)
    assert [(line, (week - MONDAY).days, *rest[2:]) for line, week, *rest in rows] == [
        ("a", 0, 0.5, 1, None, None),
        ("a", 14, 0, 1, None, None),
        ("b", 0, 0.5, 1, None, None),
        ("c", 0, 0.25, 3, None, None),
        ("c", 7, 1, 1, 0.75, 2),
    ]


def test_overlap_rule_shortens_off_period(ask):
    assert ask(
        "shift_targets_overlap",
        job_plan=[plan(1)],
        job_runs=[
            make_run(1, at("07:00"), at("12:00")),
            make_run(0, at("08:10"), at("08:25")),
        ],
        line_hours=[snapshot(at("09:00")), snapshot(at("10:00"))],
    ) == [("8", MONDAY, 2, 7000, 0, 50, 10500, 0, 15, 1)]


def test_shift_oee(ask):
    counters = {
        "time_ava": 3600,
        "time_run": 1800,
        "sch_rate": 100,
        "cnt": 2400,
        "cnt_rej": 600,
    }
    rows = [snapshot(at("08:00"), **counters), snapshot(at("09:00"))]
    rows += [snapshot(at("07:00"), **counters | {"cnt_rej": None})]
    assert ask("shift_oee", line_hours=rows) == [
        ("8", MONDAY, 1, 1, 0.5, 0.8, 0.75, approx(0.3)),
        ("8", MONDAY, 2, 1, None, None, None, None),
    ]


def test_stop_cause_pareto_breaks_ties_by_name(ask):
    stop_snapshot = snapshot(
        at("09:00"), time_usrstp=200, time_outstp=100, time_miscstp=100, cnt_usrstp=3
    )
    rows = ask(
        "stop_cause_pareto",
        line_hours=[stop_snapshot, stop_snapshot, snapshot(at("09:00"), "idle")],
    )
    assert [row[1:] for row in rows[:6]] == [
        ("fltstp", 0, 0, 4, 0, 1),
        ("infstp", 0, 0, 5, 0, 1),
        ("miscstp", 100, 0, 2, 0.25, 0.75),
        ("outstp", 100, 0, 3, 0.25, 1),
        ("safstp", 0, 0, 6, 0, 1),
        ("usrstp", 200, 3, 1, 0.5, 0.5),
    ]
    assert {row[5:] for row in rows[6:]} == {(None, None)}


def test_missing_or_idle_hour_ends_fault_free_streak(ask):
    rows = [snapshot(at(f"0{hour}:00"), time_run=600) for hour in (0, 1, 2, 4, 5, 7)]
    rows += [
        snapshot(at("06:00")),
        snapshot(at("08:00"), cnt_fltstp=2, time_fltstp=360),
    ]
    assert ask("line_reliability", line_hours=rows) == [
        ("8", MONDAY - timedelta(days=7), 1, 0, None, None, 1),
        ("8", MONDAY, 7, 2, 25, 3, 2),
    ]


def test_break_compliance(ask):
    break_seconds = {"10:00": 60, "11:00": 0, "13:00": 1500, "04:00": None}
    rows = [
        snapshot(at(end), time_break=seconds, is_24_7=True)
        for end, seconds in break_seconds.items()
    ]
    assert ask("break_compliance", line_hours=rows) == [
        ("8", MONDAY, 2, 1800, 1560, 360, 1, True)
    ]


def test_fault_drift_cusum_is_floored_at_zero_and_resets_after_alarm(ask):
    fault_seconds = [900, 0, 0, 0, 2100, None, 2100, 3899, 300, 302]
    rows = [
        snapshot(at("09:00", day), time_fltstp=seconds)
        for day, seconds in enumerate(fault_seconds)
    ]
    assert ask("fault_drift_alarms", line_hours=rows * 2) == [
        ("8", at("09:00", 6), 1, 3600, 2),
        ("8", at("09:00", 9), 2, 3601, 3),
    ]


def test_balance_excludes_labels_without_filler_count(ask):
    assert ask(
        "filler_warehouse_balance",
        line_hours=[snapshot(at("09:00"), cnt=100), snapshot(at("11:00"), cnt=10)],
        print_log=[
            make_label(at("08:00"), 70),
            make_label(at("09:00"), 25),
            make_label(at("10:59"), 50),
        ],
    ) == [
        ("8", at("09:00"), 100, 70, 30, 30, 0),
        ("8", at("10:00"), None, 25, None, 30, 25),
        ("8", at("11:00"), 10, 50, -40, -10, 25),
    ]
