"""Tests for time logs, report grids and stored reports under plant-specific shift calendars."""

from itertools import groupby

from shiftledger import PlantTables
from shiftledger.plans import reports
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.stored_table import StoredTable
from tests.compare import sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.plain_parts import pack_sequentially, render_row_html
from tests.plant_settings import pattern
from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    hourly_snapshots,
    make_plant_lines,
    plan,
    read_rows,
    make_run,
)

DAY_NIGHT_SHIFTS = "6 9:00+15", "18 23:45+30"
TUESDAY = at("00:00", 1).date()


def test_log_entries_accept_plant_or_standard_shift_ids(spark, make_tables):
    def make_entry(prodid, shift, start_hour, day=MONDAY):
        start_seconds = None if start_hour is None else int(start_hour * 3600)
        return make_log_entry(
            prodid=prodid,
            shiftid=f"SHIFT-{shift}",
            starttime=start_seconds,
            transdate=day,
        )

    data_dir = make_tables(
        plant_lines=make_plant_lines("8"),
        shift_calendar=pattern(1, None, *DAY_NIGHT_SHIFTS),
        time_log=[
            make_entry("own, evening", 2, 20),
            make_entry("own, past midnight", 2, 27),
            make_entry("standard, before the change", 3, 17.99),
            make_entry("standard, at the change", 3, 18),
            make_entry("standard, next morning", 1, 5, TUESDAY),
            make_entry("no start", 3, None),
            make_entry("start in neither", 2, 3),
            make_log_entry(prodid="unlisted", lineid="L9"),
        ],
    )
    log_df = reports.plant_calendar_log(spark, data_dir)
    assert sorted_records(log_df, "shift_start", "row_no", "prodid") == [
        (at("06:00"), 1, "no start"),
        (at("06:00"), 2, "start in neither"),
        (at("06:00"), 3, "standard, before the change"),
        (at("18:00"), 1, "standard, at the change"),
        (at("18:00"), 2, "own, evening"),
        (at("18:00"), 3, "own, past midnight"),
        (at("18:00"), 4, "standard, next morning"),
    ]


def test_empty_calendar_matches_standard_time_log(spark, messy_dir):
    tables = PlantTables.from_parquet(spark, messy_dir)
    empty_calendar_tables = tables.replaced(
        shift_calendar=tables.shift_calendar.limit(0)
    )
    expected = reports.shift_time_log(spark, tables).join(
        tables.plant_lines, "line", "left_semi"
    )
    assert sorted_records(
        reports.plant_calendar_log(spark, empty_calendar_tables), *expected.columns
    ) == sorted_records(expected)


def test_report_parts_match_reference_packing(spark, messy_dir):
    plant_by_line = {
        row["line"]: row["plant_id"] for row in read_rows(messy_dir, "plant_lines")
    }
    recipients = {
        row["plant_id"]: row["recipients"] for row in read_rows(messy_dir, "plants")
    }
    report_runs = read_rows(messy_dir, "report_runs")
    sections = sorted(
        ((plant_by_line[line], *row[:4]), line, *row[4:])
        for line, *row in sorted_records(run_sql("plant_calendar_sections", messy_dir))
    )
    expected = []
    for key, rows in groupby(sections, lambda row: row[0]):
        plant, _, _, start, end = key
        is_triggered = any(
            row["plant_id"] == plant and end <= row["run_time"] <= AS_OF
            for row in report_runs
        )
        if is_triggered and plant in recipients:
            html_rows = [
                (line, render_row_html(line, cells)) for _, line, _, _, cells in rows
            ]
            parts = pack_sequentially(html_rows, 700)
            for part_no, (first, last, body) in enumerate(parts, 1):
                subject = f"Report for Shift: {start} ({part_no}/{len(parts)})"
                header = part_no, len(parts), recipients[plant], subject
                expected.append((*key, *header, first, last, len(body.encode()), body))
    assert len({part[4] - part[3] for part in expected}) > 1
    assert (
        sorted_records(reports.plant_calendar_outbox(spark, messy_dir, max_bytes=700))
        == expected
    )


def test_outbox_backfills_reports_and_applies_calendar_corrections(
    spark, make_tables, tmp_path
):
    parts_table = StoredTable(spark, tmp_path / "calendar-parts")

    def run_outbox(run_time, calendar, rate=600, **options):
        data_dir = make_tables(
            plants=[{"plant_id": 1}],
            plant_lines=make_plant_lines("8"),
            shift_calendar=calendar,
            report_runs=[{"plant_id": 1, "run_time": run_time}],
            job_plan=[plan(1, rate)],
            job_runs=[make_run(1, at("00:00"), at("12:00", 2))],
            line_hours=hourly_snapshots(at("01:00"), 60),
        )
        parts_df = reports.plant_calendar_outbox(
            spark, data_dir, str(tmp_path), **options
        )
        return sorted_records(parts_df, "shift_start", "shift_end", "body")

    def report_matches(report, start, end, bottles_per_hour):
        hours = int((end - start).total_seconds()) // 3600
        targets = [
            "Scheduled Bottles",
            *[str(bottles_per_hour)] * hours,
            str(bottles_per_hour * hours),
        ]
        return report[:2] == (start, end) and render_row_html("8", targets) in report[2]

    base_calendar = pattern(1, None, *DAY_NIGHT_SHIFTS)
    day_report, night_report, tuesday_report = initial_reports = run_outbox(
        at("08:05", 2), base_calendar, wait_hours=3
    )
    assert report_matches(day_report, at("06:00"), at("18:00"), 6000)
    assert report_matches(night_report, at("18:00"), at("06:00", 1), 6000)
    assert report_matches(tuesday_report, at("06:00", 1), at("18:00", 1), 6000)

    initial_files = set(parts_table.read().inputFiles())
    assert run_outbox(at("00:05", 1), base_calendar, rate=1200) == initial_reports
    assert set(parts_table.read().inputFiles()) == initial_files

    corrected_calendar = [*base_calendar, *pattern(1, at("06:00", 1), "6", "14")]
    with stopped_before_commit("calendar-parts", 2):
        run_outbox(at("08:05", 2), corrected_calendar, rate=1200)
    assert set(parts_table.read().inputFiles()) == initial_files

    early_report, late_report = run_outbox(
        at("08:05", 2), corrected_calendar, rate=1200, first_date=TUESDAY
    )
    assert report_matches(early_report, at("06:00", 1), at("14:00", 1), 12000)
    assert report_matches(late_report, at("14:00", 1), at("06:00", 2), 12000)
    assert set(parts_table.read({(str(MONDAY),)}).inputFiles()) < initial_files

    longer_break_calendar = [
        *pattern(1, None, "6 9:00+20", DAY_NIGHT_SHIFTS[1]),
        *corrected_calendar[len(base_calendar) :],
    ]
    restated_report, *other_reports = run_outbox(
        at("08:05", 2), longer_break_calendar, rate=1800
    )
    assert report_matches(restated_report, at("06:00"), at("18:00"), 18000)
    assert other_reports == [night_report, early_report, late_report]
