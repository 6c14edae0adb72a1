"""Tests for event-time closing of plant calendar shifts, including calendar corrections."""

from datetime import datetime
from functools import partial

import pytest

from shiftledger import PlantTables
from shiftledger.plans import live
from shiftledger.sources.stored_table import StoredTable
from shiftledger.streaming.calendar_closing import CalendarClosing
from shiftledger.streaming.feeds import read_table_stream
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.plant_settings import pattern
from tests.tables import MONDAY, at, hourly_snapshots, make_plant_lines, snapshot

DAY_NIGHT_PATTERN = pattern(1, None, "6", "18")

close = partial(live.plant_calendar_closing, files_per_batch=100, as_of=at("06:00", 1))


def notices(spark, output_dir) -> list[tuple]:
    columns = (
        "line",
        "shift_start",
        "shift_end",
        "notice_no",
        "status",
        "hours",
        "filled",
    )
    return sorted_records(StoredTable(spark, f"{output_dir}/notices").read(), *columns)


def test_night_shift_closes_once_and_is_revised_by_late_data_from_either_date(
    spark, site
):
    day_shift = (at("06:00"), at("18:00"))
    night_shift = (at("18:00"), at("06:00", 1))
    site.catch_up(
        close,
        plant_lines=[
            *make_plant_lines("8"),
            {"line": "standard", "plant_id": 2, "report_from": MONDAY},
        ],
        shift_calendar=DAY_NIGHT_PATTERN,
        line_hours=[
            *hourly_snapshots(at("07:00"), 23, cnt=10),
            snapshot(at("08:00", 1), "other"),
        ],
    )
    day_notice, *timeout_notices = notices(spark, site.output)
    assert day_notice == ("8", *day_shift, 1, "complete", 12, 120)
    assert [(row[0], row[4]) for row in timeout_notices] == [
        ("standard", "timed_out")
    ] * 3

    # A timestamp with a mistyped year times out the night shift, but no shift past the as_of cutoff.
    site.catch_up(close, line_hours=[snapshot(datetime(9024, 1, 8), "other")])
    site.catch_up(close, line_hours=[snapshot(at("06:00", 1), cnt=None)])
    site.catch_up(
        close, line_hours=[snapshot(at("19:00"), cnt=4), snapshot(at("08:00"), cnt=99)]
    )
    assert notices(spark, site.output) == [
        day_notice,
        ("8", *night_shift, 1, "timed_out", 11, 110),
        ("8", *night_shift, 2, "complete", 12, 110),
        ("8", *night_shift, 3, "complete", 12, 104),
        *timeout_notices,
    ]
    assert (
        spark.read.format("statestore").load(f"{site.output}/checkpoint").count() == 2
    )


def test_calendar_correction_withdraws_old_shifts_and_emits_new_ones(
    spark, site, make_tables
):
    def run_with_calendar(calendar):
        settings_dir = make_tables(
            plant_lines=make_plant_lines("8"), shift_calendar=calendar
        )
        tables = PlantTables.from_parquet(spark, settings_dir)
        stream_df = read_table_stream(
            spark, site.input, "line_hours", site.output, files_per_batch=100
        )
        CalendarClosing(spark, site.output, tables, at("06:00", 1)).catch_up(stream_df)
        return [row[1:] for row in notices(spark, site.output)]

    site.deliver(line_hours=hourly_snapshots(at("07:00"), 24, cnt=1))
    day_notice, night_notice = run_with_calendar(DAY_NIGHT_PATTERN)
    assert night_notice == (at("18:00"), at("06:00", 1), 1, "complete", 12, 12)

    # Interrupt the run that applies a correction, then revert the correction.
    with stopped_before_commit("patterns", 3):
        run_with_calendar([*DAY_NIGHT_PATTERN, *pattern(1, at("02:00", 1), "6")])
    assert run_with_calendar(DAY_NIGHT_PATTERN) == [
        day_notice,
        (at("18:00"), at("02:00", 1), 1, "complete", 8, 8),
        (at("18:00"), at("02:00", 1), 2, "withdrawn", None, None),
        night_notice,
        (*night_notice[:2], 2, "withdrawn", None, None),
        (*night_notice[:2], 3, "complete", 12, 12),
        (at("02:00", 1), at("06:00", 1), 1, "complete", 4, 4),
        (at("02:00", 1), at("06:00", 1), 2, "withdrawn", None, None),
    ]


def test_notices_past_as_of_are_deferred_until_it_advances(spark, site):
    site.catch_up(
        close, plant_lines=make_plant_lines("8"), shift_calendar=DAY_NIGHT_PATTERN
    )
    site.catch_up(
        partial(close, as_of=at("18:00")),
        line_hours=[snapshot(at("12:00", 1), "other")],
    )
    assert [row[1] for row in notices(spark, site.output)] == [at("06:00")]
    assert sorted_records(site.catch_up(close), "status") == [("timed_out",)] * 2


@pytest.mark.parametrize("table", ["hours", "notices"])
def test_notices_are_written_exactly_once_after_restart(
    spark, messy_dir, tmp_path, table
):
    with stopped_before_commit(table, 2):
        live.plant_calendar_closing(spark, messy_dir, str(tmp_path))
    shifts = live.plant_calendar_closing(spark, messy_dir, str(tmp_path)).toArrow()
    assert_same_rows(shifts, run_sql("plant_calendar_closing", messy_dir))

    latest_notices = {}
    for row in notices(spark, tmp_path):
        notice_no, metrics = latest_notices.get(row[:3], (0, None))
        assert row[3] == notice_no + 1 and row[4:] != metrics
        latest_notices[row[:3]] = row[3], row[4:]
    final_shifts = sorted_records(
        shifts, "line", "shift_start", "shift_end", "status", "hours", "filled"
    )
    closed_shifts = [row for row in final_shifts if row[3] != "open"]
    assert [
        (*shift, *metrics) for shift, (_, metrics) in latest_notices.items()
    ] == closed_shifts
