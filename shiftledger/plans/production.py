"""Queries about job runs: durations, setups, overlaps and output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import changeovers, holds, job_mix, orders, output, timeline
from shiftledger.functions.allocation import OVERLAP_RULE, REPORT_RULE, AllocationRule
from shiftledger.operators import runs
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.plant_tables import Source, open_tables


def _load_job_hours(
    spark: SparkSession, source: Source, as_of: datetime, rule: AllocationRule
) -> DataFrame:
    return runs.build_job_hours(open_tables(spark, source), as_of, rule)


def job_hour_minutes(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute job minutes and scheduled rate per planned run and hour using the report rule."""
    return _load_job_hours(spark, source, as_of, REPORT_RULE).drop(
        "setup_end", "setup_minutes"
    )


def job_hour_setup_minutes(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute scheduled setup minutes per planned run and hour using the report rule."""
    return _load_job_hours(spark, source, as_of, REPORT_RULE).drop(
        "job_minutes", "scheduled_rate"
    )


def job_hour_overlap(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute job and setup minutes per planned run and hour using exact interval overlaps."""
    return _load_job_hours(spark, source, as_of, OVERLAP_RULE).drop("setup_end")


def job_setup_end(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the scheduled setup end per run and shift, delayed by the first break."""
    tables = open_tables(spark, source)
    job_runs_df = tables.job_runs.select(
        "line", "job", "start_time", "finish_time", "setup_time"
    )
    return runs.explode_run_shifts(runs.split_runs(job_runs_df), tables.breaks)


def setup_end_all_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each setup's end time, assuming work pauses for every overlapping break."""
    tables = open_tables(spark, source)
    return runs.setup_end_all_breaks(tables.job_runs, tables.breaks)


def job_durations(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the duration, assumed end time and scheduled rate of every run and off period."""
    tables = open_tables(spark, source)
    return runs.compute_job_durations(tables.job_runs, tables.job_plan, as_of)


def overlapping_job_runs(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find pairs of runs that overlap in time on the same line."""
    return timeline.find_overlapping_runs(open_tables(spark, source).job_runs, as_of)


def line_timeline(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each line's gap-free timeline of production, off time, conflicts and uncovered time."""
    return timeline.line_timeline(open_tables(spark, source).job_runs, as_of)


def plant_setup_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent line setups per plant and day, for sizing changeover crews."""
    tables = open_tables(spark, source)
    return changeovers.plant_setup_peaks(tables.job_runs, tables.plant_lines)


def changeover_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count changeovers between pack sizes per plant, with their scheduled setup time."""
    tables = open_tables(spark, source)
    return changeovers.changeover_matrix(
        tables.job_runs, tables.job_plan, tables.plant_lines
    )


def changeover_print_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the gap between warehouse labels around each scheduled setup end."""
    tables = open_tables(spark, source)
    return changeovers.changeover_print_gap(tables.job_runs, tables.print_log)


def job_warehouse_output(spark: SparkSession, source: Source) -> DataFrame:
    """Compute labelled bottles per job and the time each job reached its planned quantity."""
    tables = open_tables(spark, source)
    return output.job_warehouse_output(
        tables.print_log, tables.job_runs, tables.job_plan
    )


def job_filler_output(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute filled bottles and fault time per job."""
    tables = open_tables(spark, source)
    return output.job_filler_output(
        tables.line_hours, tables.job_runs, tables.job_plan, as_of
    )


def production_order_report(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize planned, filled and labelled bottles and logged issues per order across lines."""
    return orders.build_order_report(open_tables(spark, source), as_of)


def quality_hold_trace(
    spark: SparkSession, source: Source, lead_minutes: int = holds.LEAD_MINUTES
) -> DataFrame:
    """Find labels printed during or shortly before a logged quality hold, with their job."""
    tables = open_tables(spark, source)
    holds_df = holds.extract_quality_holds(tables.time_log, lead_minutes)
    return holds.find_held_labels(holds_df, tables.print_log, tables.job_runs)


def distinct_jobs_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of jobs started per plant and week, with rollup totals."""
    tables = open_tables(spark, source)
    return job_mix.distinct_jobs(tables.job_runs, tables.plant_lines)
