"""Tests that snapshot-to-hour assignment matches a brute-force search."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from shiftledger.operators.skew import TASK_ROWS_CONF
from tests.tables import MONDAY, at, plan, make_run, snapshot

HOUR = timedelta(hours=1)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def searched(line: str, readings: list[tuple[datetime, int]]) -> list[tuple]:
    def score_assignment(hour_ends: tuple[datetime, ...]) -> tuple:
        match_count = sum(
            end.hour == hour for end, (_, hour) in zip(hour_ends, readings)
        )
        distance = sum(
            (abs(end - timestamp) for end, (timestamp, _) in zip(hour_ends, readings)),
            timedelta(),
        )
        return match_count, len(set(hour_ends)), -distance, hour_ends

    candidates = [
        [
            end
            for end in (truncate_to_hour(timestamp), truncate_to_hour(timestamp) + HOUR)
            if abs(end - timestamp) < HOUR
        ]
        for timestamp, _ in readings
    ]
    hour_ends = max(
        (ends for ends in product(*candidates) if list(ends) == sorted(ends)),
        key=score_assignment,
    )
    rounded_ends = [truncate_to_hour(timestamp + HOUR / 2) for timestamp, _ in readings]
    return [
        (
            line,
            *reading,
            end,
            rounded_end,
            end not in rounded_ends,
            rounded_end not in hour_ends,
        )
        for reading, end, rounded_end in zip(readings, hour_ends, rounded_ends)
    ]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 2])
def test_assignment_matches_brute_force_on_random_data(ask, settings, rows_per_task):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    rng, readings_by_line = random.Random(1), {}
    for line in map(str, range(1000, 1500)):
        span_hours = rng.choice([1, 3, 6, 9])
        error_rate = rng.choice([0, 0.5, 1, 1])
        readings = set()
        for _ in range(rng.randint(1, 9)):
            minutes = rng.choice([0, 1e-6, 10, 20, 30, 30, 30, 40, 50])
            timestamp = at("21:00") + timedelta(
                hours=rng.randrange(span_hours), minutes=minutes
            )
            plausible_hour = (timestamp.hour + rng.randrange(2)) % 24
            readings.add(
                (
                    timestamp,
                    (
                        rng.choice([-1, 12, 24])
                        if rng.random() < error_rate
                        else plausible_hour
                    ),
                )
            )
        readings_by_line[line] = sorted(readings)
    rows = [
        snapshot(timestamp, line, hour=hour)
        for line in readings_by_line
        for timestamp, hour in readings_by_line[line]
    ]
    actual = ask("snapshot_hour_assignment", line_hours=rows[::-1] + rows[::3])
    assert actual == [
        row
        for line, readings in readings_by_line.items()
        for row in searched(line, readings)
    ]


def test_late_snapshot_fills_gap_and_restates_shift(ask):
    snapshots = [
        snapshot(at("07:00")),
        snapshot(at("08:41"), hour=8),
        snapshot(at("09:00:02")),
    ]
    assert [
        row[3:] for row in ask("snapshot_hour_assignment", line_hours=snapshots)
    ] == [
        (at("07:00"), at("07:00"), False, False),
        (at("08:00"), at("09:00"), True, False),
        (at("09:00"), at("09:00"), False, False),
    ]
    job_tables = {
        "job_plan": [plan(1)],
        "job_runs": [make_run(1, at("05:00"), at("12:00"))],
    }
    assert ask("restate_after_hour_assignment", line_hours=snapshots, **job_tables) == [
        ("8", MONDAY, 1, "changed", 1, 2, 6000, 12000, 0, 0, 0, 0)
    ]


def test_resolves_year_long_chain_of_ambiguous_snapshots(ask):
    timestamps = [at("00:10") + i * HOUR for i in range(8760)]
    rows = [snapshot(timestamp, hour=-1) for timestamp in (at("00:00"), *timestamps)]
    hour_ends = [row[3] for row in ask("snapshot_hour_assignment", line_hours=rows)]
    assert hour_ends == [at("00:00") + i * HOUR for i in range(8761)]
