"""Queries at hourly granularity."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.allocation import ALLOCATION_RULES
from shiftledger.functions.shifts import Break
from shiftledger.jobs.bucketing import BucketedTables
from shiftledger.operators import hourly, offtime, snapshots, warehouse
from shiftledger.plans.defaults import AS_OF, OFF_TIME_LINES, ON_DEMAND_BREAKS
from shiftledger.sources.plant_tables import Source, open_tables
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.selection import Selection
from shiftledger.sources.workspace import new_work_path


def hourly_performance(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    rule: str = "report",
    lines: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare scheduled rate and setup with counters and warehouse output per line and hour."""
    tables = open_tables(spark, source).narrowed(Selection(start, end, lines))
    return hourly.hourly_performance(tables, as_of, ALLOCATION_RULES[rule])


def hourly_report_on_demand(
    spark: SparkSession,
    source: Source,
    line: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime = AS_OF,
    breaks: Sequence[Break] | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Build the full hourly report with row numbers for the given line, time range and breaks."""
    selection = Selection(start, end, lines=None if line is None else [line])
    tables = open_tables(spark, source).narrowed(selection)
    if breaks is not None or tables.own_breaks is None:
        tables = tables.with_breaks(ON_DEMAND_BREAKS if breaks is None else breaks)
    report_df = hourly.with_hour_row_numbers(hourly.hourly_performance(tables, as_of))
    return report_df.orderBy("line", "row_no") if in_time_order else report_df


def selected_line_performance(
    spark: SparkSession,
    source: Source,
    pattern: str = "%8",
    start: datetime = datetime(2024, 1, 22, 8),
    end: datetime = datetime(2024, 1, 25, 16),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the main hourly metrics for lines matching a pattern within a time range."""
    selection = Selection(start, end, line_pattern=pattern)
    tables = open_tables(spark, source).narrowed(selection)
    schedule_cols = [
        "number_of_jobs",
        "total_running",
        "sch_bottles_per_minute",
        "time_sch_setup",
    ]
    return hourly.hourly_performance(tables, as_of).select(
        *SHIFT_KEY,
        "hour_end",
        *schedule_cols,
        "cnt",
        "running",
        "actual_rate",
        "warehouse",
    )


def catalog_hourly_performance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the hourly report from bucketed catalog tables, publishing them first if needed."""
    tables = open_tables(spark, source)
    database = database or f"plants_{uuid.uuid4().hex}"
    bucketed_tables = BucketedTables(
        spark, database, output or new_work_path(spark, "catalog")
    )
    bucketed_tables.publish(tables, buckets)
    return hourly.hourly_performance(bucketed_tables.over(tables), as_of)


def hourly_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stoppage minutes, running minutes and actual rate per line and hour."""
    return snapshots.hourly_counters(open_tables(spark, source).line_hours)


def warehouse_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the bottles labelled for the warehouse per line and hour."""
    return warehouse.warehouse_hourly(open_tables(spark, source).print_log)


def off_hourly(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, rule: str = "report"
) -> DataFrame:
    """Compute off minutes per line and hour."""
    tables = open_tables(spark, source)
    return offtime.off_hourly(
        tables.line_hours, tables.job_runs, as_of, ALLOCATION_RULES[rule]
    )


def off_time_by_line(
    spark: SparkSession,
    source: Source,
    lines: Sequence[str] = OFF_TIME_LINES,
    first_stamp: datetime | None = None,
    last_stamp: datetime | None = None,
    as_of: datetime = AS_OF,
    rule: str = "report",
) -> DataFrame:
    """Pivot hourly off minutes by selected line, with two diagnostic columns across all lines."""
    tables = open_tables(spark, source)
    return offtime.off_time_by_line(
        tables.line_hours,
        tables.job_runs,
        lines,
        as_of,
        first_stamp,
        last_stamp,
        ALLOCATION_RULES[rule],
    )
