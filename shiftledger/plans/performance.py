"""Line and machine performance queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import attainment, crews, machines, output
from shiftledger.operators.calendars import (
    ShiftCalendar,
    build_calendar_cells,
    aggregate_calendar_totals,
)
from shiftledger.operators.rotas import CrewRota
from shiftledger.plans.defaults import AS_OF
from shiftledger.plans.reports import shift_report_cells, shift_totals
from shiftledger.sources.plant_tables import Source, open_tables


def schedule_attainment_rollup(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up warehouse output against target from line and day to line, plant and company."""
    plant_lines_df = open_tables(spark, source).plant_lines
    return attainment.rollup_attainment(
        shift_totals(spark, source, as_of), plant_lines_df
    )


def shift_shortfall_split(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each shift's shortfall against target by cause."""
    return attainment.decompose_shortfall(shift_report_cells(spark, source, as_of))


def rolling_line_performance(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute rolling 24-hour target, output and downtime for each reported hour."""
    return attainment.compute_rolling_24h_totals(
        shift_report_cells(spark, source, as_of)
    )


def worst_shifts(
    spark: SparkSession, source: Source, count: int = 3, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the shifts furthest below target per plant and week, with their longest logged issue."""
    tables = open_tables(spark, source)
    totals_df = shift_totals(spark, source, as_of)
    return attainment.worst_shifts(
        totals_df, tables.plant_lines, tables.time_log, count
    )


def weekly_line_ranking(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all lines by weekly attainment, with the week-over-week change."""
    return attainment.rank_lines_by_week(shift_totals(spark, source, as_of))


def shift_targets_overlap(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each shift's target under the report and overlap allocation rules."""
    return attainment.compare_targets_by_rule(open_tables(spark, source), as_of)


def shift_oee(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per line and shift."""
    return machines.shift_oee(open_tables(spark, source).line_hours)


def stop_cause_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each line's stop causes by downtime."""
    return machines.stop_cause_pareto(open_tables(spark, source).line_hours)


def line_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly time between faults, repair time and longest fault-free streak per line."""
    return machines.line_reliability(open_tables(spark, source).line_hours)


def break_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare recorded break time with the break calendar per line and shift."""
    tables = open_tables(spark, source)
    return machines.break_compliance(tables.line_hours, tables.breaks)


def plant_calendar_oee(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overall equipment effectiveness per line and shift using each plant's calendar."""
    tables = open_tables(spark, source)
    return machines.compute_calendar_oee(tables.line_hours, ShiftCalendar.of(tables))


def plant_calendar_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compare recorded break time with each plant's calendar per line and shift."""
    tables = open_tables(spark, source)
    return machines.compute_calendar_break_compliance(
        tables.line_hours, ShiftCalendar.of(tables)
    )


def plant_calendar_audit(
    spark: SparkSession, source: Source, min_hours: int = machines.MIN_AUDIT_HOURS
) -> DataFrame:
    """Find breaks listed in a plant's calendar but not recorded by its machines, and vice versa."""
    tables = open_tables(spark, source)
    return machines.audit_calendar(
        tables.line_hours, ShiftCalendar.of(tables), min_hours
    )


def crew_performance(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each crew's output with target and with other crews on the same lines and shifts."""
    tables = open_tables(spark, source)
    rota = CrewRota.of(tables)
    totals_df = aggregate_calendar_totals(
        build_calendar_cells(tables, rota.calendar, as_of)
    )
    return crews.compute_crew_performance(totals_df, rota.due_shifts(as_of))


def fault_drift_alarms(spark: SparkSession, source: Source) -> DataFrame:
    """Flag lines whose cumulative fault time in excess of the allowance reaches one hour."""
    return machines.fault_drift_alarms(open_tables(spark, source).line_hours)


def rate_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate filler rate quantiles per plant and shift number."""
    tables = open_tables(spark, source)
    return machines.compute_rate_quantiles(tables.line_hours, tables.plant_lines)


def print_gap_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of time between labels per line, to set stall thresholds."""
    return output.compute_print_gap_quantiles(open_tables(spark, source).print_log)


def filler_warehouse_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's running balance of bottles filled but not yet labelled."""
    tables = open_tables(spark, source)
    return output.filler_warehouse_balance(tables.line_hours, tables.print_log)
