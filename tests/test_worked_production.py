"""Test timelines, changeovers and per-job output against hand-computed results."""

from datetime import timedelta

from tests.tables import (
    MONDAY,
    at,
    make_label,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)


def test_adjacent_runs_do_not_overlap(ask):
    runs = [
        make_run(2, at("08:00"), at("10:00")),
        make_run(2, at("08:00"), None),
        make_run(1, at("08:00"), at("08:30")),
        make_run(0, at("09:00"), at("11:00")),
        make_run(3, at("11:00"), at("12:00")),
        make_run(4, at("09:30"), at("09:30")),
    ]
    assert ask("overlapping_job_runs", job_runs=runs) == [
        ("8", 1, at("08:00"), 2, at("08:00"), at("08:30"), 1800),
        ("8", 2, at("08:00"), 0, at("09:00"), at("10:00"), 3600),
    ]


def test_line_timeline(ask):
    runs = [
        make_run(1, at("08:00"), at("09:00")),
        make_run(2, at("09:00"), at("10:00")),
        make_run(0, at("09:45"), at("10:30")),
        make_run(3, at("12:00"), None),
        make_run(4, at("11:00"), at("10:00")),
    ]
    assert ask("line_timeline", job_runs=runs) == [
        ("8", at("08:00"), at("09:45"), "production", 6300),
        ("8", at("09:45"), at("10:00"), "conflict", 900),
        ("8", at("10:00"), at("10:30"), "off", 1800),
        ("8", at("10:30"), at("12:00"), "uncovered", 5400),
        ("8", at("12:00"), at("00:00", 3), "production", 216000),
    ]


def test_peak_concurrent_setups_count_distinct_lines_and_span_midnight(ask):
    runs = [
        make_run(1, at("08:00"), None, "a", setup_time=30),
        make_run(2, at("08:10"), None, "a", setup_time=20),
        make_run(3, at("08:30"), None, "b", setup_time=30),
        make_run(0, at("08:40"), None, "a", setup_time=30),
        make_run(4, at("23:40"), None, "a", setup_time=20),
        make_run(5, at("23:50"), None, "b", setup_time=20),
        make_run(6, at("23:55"), None, "unlisted", setup_time=20),
    ]
    assert ask(
        "plant_setup_peaks", job_runs=runs, plant_lines=make_plant_lines("a", "b")
    ) == [
        (1, MONDAY, 2, at("23:50")),
        (1, MONDAY + timedelta(days=1), 1, at("00:00", 1)),
    ]


def test_changeover_matrix_skips_off_time_but_not_unplanned_runs(ask):
    job_setups = [(1, 5), (0, 5), (2, 10), (2, 99), (9, 5), (1, 5), (2, 25), (3, None)]
    runs = [
        make_run(job, at(f"0{hour}:00"), None, setup_time=setup)
        for hour, (job, setup) in enumerate(job_setups)
    ]
    plans = [plan(1, pack_size=6), plan(2, pack_size=12), plan(3, pack_size=12)]
    assert ask(
        "changeover_matrix",
        job_runs=runs,
        job_plan=plans,
        plant_lines=make_plant_lines("8"),
    ) == [
        (1, 6, 12, 2, 17.5, 17.5),
        (1, 12, 12, 1, None, None),
    ]


def test_changeover_print_gap(ask):
    runs = [
        make_run(1, at("08:00"), None, setup_time=30),
        make_run(2, at("07:00"), None, setup_time=-5),
    ]
    labels = [
        make_label(at("08:30"), 1),
        make_label(at("08:40"), 0),
        make_label(at("08:30", 2), 1),
    ]
    assert ask("changeover_print_gap", job_runs=runs, print_log=labels) == [
        ("8", 1, at("08:00"), at("08:30"), at("08:30"), at("08:30", 2), 172800, 172800),
        ("8", 2, at("07:00"), at("07:00"), None, at("08:30"), None, 5400),
    ]


def test_labels_are_attributed_to_most_recently_started_job(ask):
    runs = [make_run(job, at("08:00"), at("08:10")) for job in (1, 2)] + [
        make_run(0, at("08:20"), None)
    ]
    prints = [
        ("07:59", None),
        ("08:00", 60),
        ("08:30", 50),
        ("08:30", -11),
        ("09:00", 1),
    ]
    prints += [("09:30", -7)]
    assert ask(
        "job_warehouse_output",
        job_runs=runs,
        job_plan=[plan(2, run_rate=5, pack_size=10, duration=2)],
        print_log=[make_label(at(time), bottles) for time, bottles in prints],
    ) == [
        ("8", 0, 1, 0, at("07:59"), at("07:59"), None, None),
        ("8", 2, 5, 93, at("08:00"), at("09:30"), 100, at("09:00")),
    ]


def test_filler_output_is_prorated_by_run_minutes(ask):
    intervals = [(1, "08:00", "08:10"), (0, "08:10", "08:30"), (2, "08:30", "10:00")]
    assert ask(
        "job_filler_output",
        job_runs=[make_run(job, at(start), at(end)) for job, start, end in intervals],
        job_plan=[plan(0), plan(1), plan(2)],
        line_hours=[
            snapshot(at("09:00"), cnt=400, time_fltstp=240),
            snapshot(at("10:00"), cnt=None),
            snapshot(at("11:00"), cnt=999),
        ],
    ) == [("8", 1, 1, 10, 100, 1), ("8", 2, 2, 90, 300, 3)]
