"""Tests for break compliance, break audits and OEE under plant-specific shift calendars."""

import pytest

from shiftledger import PlantTables
from shiftledger.plans import performance
from tests.compare import assert_same_rows
from tests.plant_settings import pattern
from tests.tables import at, hourly_snapshots, make_plant_lines, snapshot


def test_breaks_are_split_by_hour_and_overlaps_count_once(ask):
    break_seconds_by_hour = {
        at("13:00"): 2700,
        at("00:00", 1): 900,
        at("06:00", 1): 1200,
    }
    shifts = ask(
        "plant_calendar_breaks",
        plant_lines=make_plant_lines("8"),
        shift_calendar=pattern(
            1, at("06:00"), "6 12:00+30 12:20+20", "18 23:45+30 29:50+20"
        ),
        line_hours=[
            {**row, "time_break": break_seconds_by_hour.get(row["t_stamp"], 0)}
            for row in hourly_snapshots(at("01:00"), 30)
        ],
    )
    assert sorted((row[4], *row[6:10]) for row in shifts) == [
        (at("00:00"), 1200, 0, 0, 1),
        (at("06:00"), 600 + 2400, 2700, 300, 1),
        (at("18:00"), 900 + 900 + 600, 2100, 600, 1),
    ]


def test_audit_detects_break_configured_one_hour_early(ask):
    def make_daily_snapshots(
        time_of_day, break_seconds, days=5, line="8", cnt=1, **flags
    ):
        counters = dict(cnt=cnt, time_break=break_seconds, **flags)
        return [snapshot(at(time_of_day, day), line, **counters) for day in range(days)]

    findings = ask(
        "plant_calendar_audit",
        plant_lines=make_plant_lines("8", "idle", "relieved"),
        shift_calendar=pattern(1, None, "6 9:00+15 11:00+30"),
        line_hours=[
            *make_daily_snapshots("10:00", 900),
            *make_daily_snapshots("10:00", 0, line="idle", cnt=0),
            *make_daily_snapshots("10:00", 0, line="relieved", is_24_7=True),
            *make_daily_snapshots("12:00", 0),
            *make_daily_snapshots("13:00", 1800),
            *make_daily_snapshots("14:00", 60, days=4),
        ],
    )
    assert [row[2:] for row in findings] == [
        (9, 900, 5, 5, 900, "agrees"),
        (11, 1800, 5, 0, None, "unused_break"),
        (12, 0, 5, 5, 1800, "unlisted_break"),
        (13, 0, 4, 4, 60, "too_few_hours"),
    ]


@pytest.mark.parametrize(
    "own, standard",
    [
        (performance.plant_calendar_breaks, performance.break_compliance),
        (performance.plant_calendar_oee, performance.shift_oee),
    ],
)
def test_empty_calendar_matches_standard_metrics(spark, messy_dir, own, standard):
    tables = PlantTables.from_parquet(spark, messy_dir)
    empty_calendar_tables = tables.replaced(
        shift_calendar=tables.shift_calendar.limit(0)
    )
    expected = standard(spark, tables).join(tables.plant_lines, "line", "left_semi")
    assert_same_rows(
        own(spark, empty_calendar_tables).select(expected.columns), expected
    )
