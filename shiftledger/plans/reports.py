"""Shift report queries, from hourly cells to published messages."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.allocation import ALLOCATION_RULES
from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.jobs.calendar_outbox import CalendarOutbox
from shiftledger.jobs.handover import get_handover_runs, find_active_runs
from shiftledger.jobs.publish import Outbox, MultipartOutbox
from shiftledger.jobs.report_history import NUM_LINE_GROUPS, ReportHistory
from shiftledger.operators import (
    calendars,
    messages,
    report,
    rotas,
    scope,
    timelog,
    zones,
)
from shiftledger.plans.defaults import AS_OF, MAX_PART_BYTES
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import Source, open_tables
from shiftledger.sources.selection import Selection
from shiftledger.sources.workspace import new_work_path, materialize_as_parquet


def scheduled_shift_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lookback_hours: int = scope.LOOKBACK_HOURS,
    as_of: datetime = AS_OF,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Write a rendered message for each requested plant and shift. Triggered after every shift."""
    outbox = Outbox(spark, output or new_work_path(spark, "outbox"), event_url)
    return outbox.answer_firings(open_tables(spark, source), as_of, lookback_hours)


def shift_report_outbox(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    shift: int | None = None,
    as_of: datetime = AS_OF,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Publish messages for all shifts, or republish them for the selected shifts."""
    outbox = Outbox(spark, output or new_work_path(spark, "outbox"), event_url)
    tables = open_tables(spark, source)
    return outbox.publish(tables, as_of, first_date, last_date, shift)


def shift_report_parts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_bytes: int = MAX_PART_BYTES,
    first_date: date | None = None,
    last_date: date | None = None,
    shift: int | None = None,
    plant_ids: Sequence[int] | None = None,
    as_of: datetime = AS_OF,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Publish each plant's shift report as numbered parts that are small enough to email."""
    outbox = MultipartOutbox(
        spark, output or new_work_path(spark, "outbox"), max_bytes, event_url
    )
    tables = open_tables(spark, source)
    return outbox.publish(tables, as_of, first_date, last_date, shift, plant_ids)


def shift_report(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    last_date: date | None = None,
    lines: Sequence[str] | None = None,
    as_of: datetime = AS_OF,
    rule: str = "report",
) -> DataFrame:
    """Build the grid of hourly and total target, output and minutes for each line and shift."""
    selection = Selection.of_dates(first_date, last_date, lines)
    tables = open_tables(spark, source).narrowed(selection)
    return report.build_shift_grid(
        report.build_report_cells(tables, as_of, ALLOCATION_RULES[rule])
    )


def shift_report_cells(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, rule: str = "report"
) -> DataFrame:
    """Compute the rounded report metrics and bottle target per line and hour."""
    return report.build_report_cells(
        open_tables(spark, source), as_of, ALLOCATION_RULES[rule]
    )


def shift_totals(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, rule: str = "report"
) -> DataFrame:
    """Aggregate to one row per line and shift, including filler totals omitted from the grid."""
    return report.shift_totals(shift_report_cells(spark, source, as_of, rule))


def shift_report_sections(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each line's grid and issue log as ordered, renderer-agnostic text rows."""
    tables = open_tables(spark, source)
    return messages.build_report_sections(
        scope.due_shifts(tables.plant_lines, as_of),
        report.build_report_cells(tables, as_of),
        timelog.shift_time_log(tables.time_log),
    )


def line_report_pages(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Render a separate HTML report per line and shift, for plants too large for one message."""
    tables = open_tables(spark, source)
    return messages.line_pages(
        scope.due_shifts(tables.plant_lines, as_of),
        report.build_report_cells(tables, as_of),
        timelog.shift_time_log(tables.time_log),
        event_url,
    )


def report_scope(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """List every line and shift to report, with the shift's time window and breaks."""
    tables = open_tables(spark, source)
    return scope.report_scope(tables.plant_lines, as_of, tables.breaks)


def plant_calendar_scope(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """List every line and shift to report using each plant's calendar, with window and breaks."""
    return calendars.ShiftCalendar.of(open_tables(spark, source)).due_shifts(as_of)


def plant_calendar_report(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, rule: str = "report"
) -> DataFrame:
    """Compute shift totals per line using each plant's effective-dated shift and break calendar."""
    tables = open_tables(spark, source)
    calendar = calendars.ShiftCalendar.of(tables)
    return calendars.aggregate_calendar_totals(
        calendars.build_calendar_cells(tables, calendar, as_of, ALLOCATION_RULES[rule])
    )


def plant_calendar_log(spark: SparkSession, source: Source) -> DataFrame:
    """Build the formatted, ordered issue log per line and shift using each plant's calendar."""
    tables = open_tables(spark, source)
    return calendars.build_calendar_log(
        tables.time_log, calendars.ShiftCalendar.of(tables)
    )


def plant_calendar_sections(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each line's grid and log as text rows, sizing the grid to the plant's shift length."""
    tables = open_tables(spark, source)
    calendar = calendars.ShiftCalendar.of(tables)
    return messages.build_report_sections(
        calendar.due_shifts(as_of),
        calendars.build_calendar_cells(tables, calendar, as_of),
        calendars.build_calendar_log(tables.time_log, calendar),
        calendars.LINE_SHIFT_KEY,
    )


def plant_calendar_outbox(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_bytes: int = MAX_PART_BYTES,
    first_date: date | None = None,
    wait_hours: int = 0,
    as_of: datetime = AS_OF,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Write reports for new or corrected shifts in each plant's calendar. Can run at any time."""
    outbox = CalendarOutbox(
        spark, output or new_work_path(spark, "outbox"), max_bytes, event_url
    )
    return outbox.catch_up(open_tables(spark, source), as_of, first_date, wait_hours)


def report_request_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    refresh_from: date | None = None,
    line_groups: int = NUM_LINE_GROUPS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve a batch of report requests, each for a line and time range, from stored history."""
    tables = open_tables(spark, source)
    history = ReportHistory(
        spark, output or new_work_path(spark, "report-history"), line_groups
    )
    if refresh_from or not history.exists():
        history.record(tables, refresh_from)
    return history.answer(tables.report_requests, as_of, tables.breaks)


def shift_progress_by_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's current shift progress at a UTC instant, using its plant's time zone."""
    tables = open_tables(spark, source)
    clocks_df = zones.build_plant_clocks(tables.clock_readings, tables.plant_zones)
    return zones.compute_shift_progress(tables, clocks_df)


def plant_calendar_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's current shift progress at a UTC instant, using its plant's calendar."""
    tables = open_tables(spark, source)
    calendar = calendars.ShiftCalendar.of(tables)
    clocks_df = zones.build_plant_clocks(
        tables.clock_readings, tables.plant_zones, calendar
    )
    return zones.compute_shift_progress(tables, clocks_df, calendar)


def shift_handover_runs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lookback_hours: int = scope.LOOKBACK_HOURS,
) -> DataFrame:
    """Find stored runs still active at the end of each shift requested by the scheduler."""
    tables = open_tables(spark, source)
    runs_table = PlantStore(
        spark, output or new_work_path(spark, "store")
    ).working_copy("job_runs", tables)
    requested_shifts_df = scope.build_shift_requests(tables.report_runs, lookback_hours)
    return get_handover_runs(runs_table, requested_shifts_df, tables.plant_lines)


def crew_shifts(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the crew for each plant and shift, with its preceding rest time and weekly hours."""
    return rotas.with_workload(
        rotas.CrewRota.of(open_tables(spark, source)).due_shifts(as_of)
    )


def crew_handover_runs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_date: date | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find stored runs active at each crew handover, including those with no incoming crew."""
    tables = open_tables(spark, source)
    handovers_df = materialize_as_parquet(
        rotas.CrewRota.of(tables).handovers(as_of, first_date), "handovers"
    )
    runs_table = PlantStore(
        spark, output or new_work_path(spark, "store")
    ).working_copy("job_runs", tables)
    return find_active_runs(runs_table, handovers_df, tables.plant_lines)


def shift_time_log(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    last_date: date | None = None,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Build the formatted, ordered issue log per line and shift."""
    selection = Selection.of_dates(first_date, last_date, lines)
    return timelog.shift_time_log(
        open_tables(spark, source).narrowed(selection).time_log
    )


def log_event_links(
    spark: SparkSession, source: Source, event_url: str = EVENT_BASE_URL
) -> DataFrame:
    """Return log entries that reference breakdown events, with each URL rendered as a safe link."""
    return timelog.render_event_links(shift_time_log(spark, source), event_url)
