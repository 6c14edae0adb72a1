"""Test the crew time log queries against hand-computed results. Log comments are synthetic."""

from datetime import timedelta

import pytest

from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.operators.skew import TASK_ROWS_CONF
from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)


def make_entry_with_event_links(*event_ids, **overrides):
    return make_log_entry(
        problemdetails=" ".join(
            f"{EVENT_BASE_URL}{event_id}" for event_id in event_ids
        ),
        **overrides,
    )


def test_log_coverage(ask):
    assert ask(
        "shift_log_coverage",
        line_hours=[
            snapshot(at("09:00"), time_fltstp=1800, time_setup=600, time_usrstp=None),
            snapshot(at("08:00"), time_stp=600),
        ],
        time_log=[
            make_log_entry(hours=1),
            make_log_entry(hours=-0.5),
            make_log_entry(),
            make_log_entry(shiftid="SHIFT-3", hours=1),
        ],
    ) == [
        ("8", MONDAY, 1, 1, 0, 0, False, 0, None),
        ("8", MONDAY, 2, 1, 40, 3, True, 30, 0.75),
        ("8", MONDAY, 3, 0, 0, 1, True, 60, None),
    ]


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_issue_pareto_cutoff_is_exactly_eighty_percent(ask, settings, rows_per_task):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    issues = [(" JAM ", 4, "L8"), ("jam", 2, "L9"), ("leak", 2, "L8"), ("", 2, "L8")]
    issues += [("negative", -1, "L8")]
    entries = [
        make_log_entry(description=name, hours=hours, lineid=line)
        for name, hours, line in issues
    ]
    assert ask(
        "issue_pareto", time_log=entries, plant_lines=make_plant_lines("8", "9")
    ) == [
        (1, "(none)", 1, 1, 120, 2, 0.8, True),
        (1, "jam", 2, 2, 360, 1, 0.6, True),
        (1, "leak", 1, 1, 120, 3, 1, False),
    ]


@pytest.mark.parametrize("rate", [0, 1e-9, 1e13, -1e300, float("inf")])
def test_issue_lost_bottles_handles_extreme_rates(ask, rate):
    rows = ask(
        "issue_lost_bottles",
        job_plan=[
            plan(1, rate, pack_size=6),
            plan(2, run_rate=0.1),
            plan(3, run_rate=None),
        ],
        job_runs=[
            make_run(1, at("08:00"), at("08:10")),
            make_run(2, at("23:00"), None),
            make_run(3, at("08:00"), None),
        ],
        time_log=[
            make_log_entry(description="early", starttime=0, endtime=40000),
            make_log_entry(description="past midnight", starttime=84600, endtime=1800),
            make_log_entry(lineid="L9", starttime=0, endtime=1),
        ],
    )
    assert rows == [
        ("8", "early", 1, 600, pytest.approx(rate, rel=1e-11, abs=0)),
        ("8", "past midnight", 1, 3600, pytest.approx(1, rel=1e-11)),
        ("9", "(none)", 1, 0, 0),
    ]


def test_issue_recurrence_window_is_24_hours_inclusive(ask):
    issue_starts = [
        ("Jam", 0),
        ("Jam", 0),
        (" jam", 86400),
        ("JAM", 86460),
        ("jam", 172861),
        ("", 1),
    ]
    entries = [
        make_log_entry(description=name, starttime=start)
        for name, start in issue_starts
    ]
    assert ask("repeat_issues", time_log=entries) == [
        ("8", "jam", at("00:00"), at("00:01", 1), 3, 60)
    ]


def test_association_rules_require_min_support_of_two_shifts(ask):
    entries = [
        make_log_entry(description=name, transdate=MONDAY + timedelta(days=day))
        for day, basket in enumerate(["abb", "Abc", "a", "d"])
        for name in basket
    ]
    assert ask("issue_association_rules", time_log=entries) == [
        (["a"], "b", 2, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        (["b"], "a", 2, 1, pytest.approx(4 / 3)),
    ]


def test_frequent_problems_require_min_support_of_half_a_percent(ask):
    problems = (
        [" Jam"] * 3 + ["jam"] * 2 + ["leak"] * 3 + [f"one-off {n}" for n in range(992)]
    )
    entries = [
        make_log_entry(problemdescription=problem) for problem in [*problems, "", None]
    ]
    assert ask("frequent_problems_approx", time_log=entries) == [("jam", 5, 1000)]


def test_breakdown_event_summary(ask):
    tuesday = MONDAY + timedelta(days=1)
    entries = [
        make_entry_with_event_links(7, "007", 8, hours=1),
        make_entry_with_event_links(7, lineid="L9", transdate=tuesday, hours=-0.25),
    ]
    entries += [
        make_entry_with_event_links("9" * 19),
        make_entry_with_event_links(5, shiftid="OVERTIME"),
    ]
    assert ask("breakdown_event_summary", time_log=entries) == [
        (7, 2, 2, 2, 45, MONDAY, tuesday),
        (8, 1, 1, 1, 60, MONDAY, MONDAY),
    ]


def test_incidents_group_transitively_linked_events(ask):
    entries = [
        make_entry_with_event_links(4, 3),
        make_entry_with_event_links(4, 3),
        make_entry_with_event_links(2, 4, lineid=None),
        make_entry_with_event_links(9),
    ]
    assert ask("breakdown_incident_groups", time_log=entries) == [
        (2, 2, 3, 3),
        (3, 2, 3, 3),
        (4, 2, 3, 3),
        (9, 9, 1, 1),
    ]
