"""Tests for shifts and breaks defined by an effective-dated calendar table."""

from datetime import datetime

import pytest

from shiftledger import PlantTables
from shiftledger.operators.calendars import CalendarError
from shiftledger.plans import reports
from tests.compare import sorted_records
from tests.plant_settings import pattern
from tests.tables import MONDAY, at, hourly_snapshots, make_plant_lines, plan, make_run

DAY_NIGHT_SHIFTS = "6 9:00+15", "18 23:45+30 29:50+20 24:00+0"


def test_report_supports_different_shift_patterns_per_plant(spark, make_tables):
    data_dir = make_tables(
        plant_lines=[
            *make_plant_lines("8"),
            {"line": "9", "plant_id": 2, "report_from": MONDAY},
        ],
        shift_calendar=pattern(1, None, *DAY_NIGHT_SHIFTS),
        job_plan=[plan(1)],
        job_runs=[
            make_run(1, at("23:30"), at("09:00", 1), line, setup_time=40)
            for line in "789"
        ],
        line_hours=[
            row for line in "789" for row in hourly_snapshots(at("00:00", 1), 9, line)
        ],
    )
    report_df = reports.plant_calendar_report(spark, data_dir)
    columns = "line", "shift", "shift_start", "shift_end", "hours", "scheduled_setup"
    assert sorted_records(report_df, *columns) == [
        ("8", 1, at("06:00", 1), at("18:00", 1), 2, 0),
        ("8", 2, at("18:00"), at("06:00", 1), 7, 70),
        ("9", 1, at("00:00", 1), at("08:00", 1), 8, 10),
        ("9", 3, at("16:00"), at("00:00", 1), 1, 30),
    ]


def test_pattern_change_truncates_both_shifts_and_preserves_breaks(spark, make_tables):
    data_dir = make_tables(
        plant_lines=make_plant_lines("8"),
        shift_calendar=pattern(1, at("03:00"), *DAY_NIGHT_SHIFTS),
    )
    due_shifts_df = reports.plant_calendar_scope(
        spark, data_dir, as_of=at("18:30")
    ).orderBy("shift_start")
    night_breaks = [(at("23:45", -1), 30), (at("05:50"), 20), (at("00:00"), 0)]
    assert [row[2:] for row in due_shifts_df.collect()] == [
        (MONDAY, 1, at("00:00"), at("03:00"), [(at("03:30"), 20), (at("06:00"), 10)]),
        (MONDAY, 2, at("03:00"), at("06:00"), night_breaks),
        (MONDAY, 1, at("06:00"), at("18:00"), [(at("09:00"), 15)]),
    ]


@pytest.mark.parametrize("breaks", [None, []])
def test_empty_calendar_matches_standard_shift_totals(spark, messy_dir, breaks):
    tables = PlantTables.from_parquet(spark, messy_dir).with_breaks(breaks)
    empty_calendar_tables = tables.replaced(
        shift_calendar=tables.shift_calendar.limit(0)
    )
    expected = reports.shift_totals(spark, tables).drop("filler_bpm")
    actual = reports.plant_calendar_report(spark, empty_calendar_tables).select(
        expected.columns
    )
    assert sorted_records(actual) == sorted_records(
        expected.join(tables.plant_lines, "line", "left_semi")
    )


@pytest.mark.parametrize(
    "rows, fault",
    [
        (pattern(1, datetime(2024, 1, 1, 6, 30), "6"), "not on the hour"),
        (pattern(1, None, "24"), "not an hour of the day"),
        (pattern(1, None, "6", "6"), "same hour"),
        (pattern(1, None, "6 9:00+-5"), "negative length"),
        ([{"plant_id": 1, "start_hour": 6}], "missing"),
    ],
)
def test_invalid_calendar_raises_error(spark, make_tables, rows, fault):
    with pytest.raises(CalendarError, match=fault):
        reports.plant_calendar_report(spark, make_tables(shift_calendar=rows))
