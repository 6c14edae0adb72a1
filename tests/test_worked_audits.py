"""Test the data quality checks on small inputs against hand-computed results."""

from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    hourly_snapshots,
    make_label,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)


def test_snapshot_audit(ask):
    rows = [
        snapshot(at("09:01:00"), cnt=1, time_stp=3000, time_setup=600),
        snapshot(at("09:01:01"), cnt=1, time_stp=3000, time_break=601),
        snapshot(at("09:59:30"), cnt=-1),
        snapshot(at("11:00")),
        snapshot(at("12:00"), cnt=None, time_fltstp=1),
        snapshot(at("13:00"), cnt=1, time_stp=None, time_setup=9999, time_usrstp=5),
    ]
    assert ask("snapshot_audit", line_hours=rows) == [("8", 6, 1, 1, 1, 2, 1, 1, 1, 1)]


def test_stale_counters_require_three_consecutive_hours_with_output(ask):
    rows = hourly_snapshots(at("01:00"), 3, cnt=50) * 2 + hourly_snapshots(
        at("05:00"), 2, cnt=50
    )
    rows += [
        snapshot(at("07:00"), cnt=50, time_stp=1),
        *hourly_snapshots(at("10:00"), 4),
    ]
    assert ask("frozen_counters", line_hours=rows) == [
        ("8", at("01:00"), at("03:00"), 3, 50, 100)
    ]


def test_job_run_audit(ask):
    runs = [
        make_run(1, at("08:00"), at("08:30"), setup_time=30),
        make_run(1, at("08:00"), at("08:30"), setup_time=31),
        make_run(2, at("10:00"), at("09:00"), setup_time=None),
        make_run(3, at("11:59", 20), None),
        make_run(0, at("12:00", 20), None),
    ]
    plans = [plan(0, 0, 0, 0), plan(1), plan(2, run_rate=0)]
    assert ask("job_run_audit", job_runs=runs, job_plan=plans) == [
        ("8", 5, 1, 1, 1, 1, 2, 1, 1, 1)
    ]


def test_duplicate_prints(ask):
    labels = [make_label(at("07:59:59"), 10)] * 3 + [
        make_label(at("07:59:59"), None)
    ] * 2
    labels += [
        make_label(at("07:59:59"), -4),
        make_label(at("08:00"), 10),
        make_label(None, 1),
        make_label(None, 1),
    ]
    assert ask("repeated_prints", print_log=labels) == [("8", MONDAY, 1, 6, 3, 26, 6)]


def test_unreported_hours(ask):
    assert ask(
        "unreported_hours",
        job_plan=[plan(1)],
        job_runs=[
            make_run(1, at("08:00"), at("09:00")),
            make_run(2, at("10:10"), at("10:20")),
        ],
        line_hours=hourly_snapshots(at("10:00"), 3, cnt=7),
        print_log=[
            make_label(at("08:59"), 5),
            make_label(at("09:00"), 6),
            make_label(at("11:00"), 2),
        ],
    ) == [
        ("8", at("09:00"), "no_snapshot", None, 5),
        ("8", at("11:00"), "no_plan", 7, 0),
        ("8", at("12:00"), "no_run", 7, 2),
    ]


def test_missed_shift_reports_exclude_first_and_last_date(ask):
    run_times = [
        at("08:05", 2),
        at("08:00", 3),
        at("15:59", 3),
        *[at("16:00", 3)] * 2,
        at("08:05", 4),
    ]
    report_runs = [{"plant_id": 1, "run_time": run_time} for run_time in run_times]
    assert ask("missed_shift_reports", report_runs=report_runs) == [
        (1, MONDAY, 1, 2, "repeated", at("08:00", 3), at("15:59", 3)),
        (1, MONDAY, 3, 0, "missed", None, None),
    ]


def test_printer_outages(ask):
    snapshots = [*hourly_snapshots(at("01:00"), 6, cnt=10), snapshot(at("07:00"))]
    assert ask(
        "silent_printers", line_hours=snapshots, print_log=[make_label(at("03:00"), 0)]
    ) == [("8", at("01:00"), at("03:00"), 3, 30)]


def test_repair_request_validation(ask):
    requests = [
        {"line": "8", "hour": h, "requested_at": at("11:00")}
        for h in (9, 10, 11, 11, 12)
    ]
    results = ask(
        "repair_request_review",
        repair_requests=requests,
        line_hours=[snapshot(at("09:29"))],
        print_log=[make_label(at("08:30"), 4), make_label(at("09:30"), 5)],
    )
    assert [(row[1].hour, row[2], *row[4:]) for row in results] == [
        (9, 1, 4, "already_present"),
        (10, 1, 5, "line_was_producing"),
        (11, 2, 0, "plausible"),
        (12, 1, 0, "future_hour"),
    ]


def test_time_log_audit(ask):
    valid_entry = make_log_entry(
        description="Jam", hours=0.5, starttime=28800, endtime=30660
    )
    rows = [
        valid_entry,
        valid_entry | {"endtime": 30661, "description": "  "},
        valid_entry | {"starttime": 28799, "endtime": 30599},
        valid_entry | {"shiftid": "SHIFT-3", "starttime": 85800, "endtime": 1200},
        valid_entry | {"shiftid": "OVERTIME", "hours": None},
        valid_entry | {"lineid": "l8"},
    ]
    assert ask("time_log_audit", time_log=rows) == [
        ("L8", 5, 1, 1, 1, 1, 1),
        ("l8", 1, 1, 0, 0, 0, 0),
    ]


def test_line_registry_audit(ask):
    assert ask(
        "line_register_audit",
        plant_lines=make_plant_lines("8", "9"),
        time_log=[make_log_entry()],
        print_log=[make_label(at("08:00"), 1, "08")] * 2,
        job_runs=[make_run(1, at("08:00"), None, "08")],
    ) == [("08", 0, 1, 2, 0, "unlisted"), ("9", 0, 0, 0, 0, "no_data")]
