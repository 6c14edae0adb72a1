"""Data quality checks on the report's source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import audits, reversals
from shiftledger.operators import gaps, hour_assignment
from shiftledger.operators.scope import LOOKBACK_HOURS
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.plant_tables import Source, open_tables


def missing_hours(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find expected hours that have no snapshot, with their labelled output."""
    tables = open_tables(spark, source)
    return gaps.missing_hours(
        tables.plant_lines, tables.line_hours, tables.print_log, as_of
    )


def unreported_hours(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find hours that have counters or labels but are excluded from the report, with the reason."""
    return audits.unreported_hours(open_tables(spark, source), as_of)


def missed_shift_reports(
    spark: SparkSession, source: Source, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Find shifts that the scheduler never reported or reported more than once."""
    report_runs_df = open_tables(spark, source).report_runs
    return audits.missed_shift_reports(report_runs_df, lookback_hours)


def snapshot_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each line for snapshots that violate the report's assumptions."""
    return audits.snapshot_audit(open_tables(spark, source).line_hours)


def snapshot_hour_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each snapshot to the hour it covers, and report the gaps this fills or creates."""
    return hour_assignment.assign_hours(open_tables(spark, source).line_hours)


def frozen_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which a machine repeatedly sent the same non-zero counter values."""
    return audits.frozen_counters(open_tables(spark, source).line_hours)


def job_run_audit(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit each line for runs that distort the report or are excluded from it."""
    tables = open_tables(spark, source)
    return audits.job_run_audit(tables.job_runs, tables.job_plan, as_of)


def repeated_prints(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate labels inflate each shift's warehouse total."""
    return audits.repeated_prints(open_tables(spark, source).print_log)


def label_reversal_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each reversal to the label it cancels, and flag cross-shift matches."""
    return reversals.match_reversals(open_tables(spark, source).print_log)


def reversal_shift_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute warehouse adjustments per shift from moving each reversal to its label's shift."""
    return reversals.compute_reversal_adjustments(
        label_reversal_matching(spark, source)
    )


def silent_printers(
    spark: SparkSession, source: Source, min_hours: int = 3
) -> DataFrame:
    """Find periods in which a line filled bottles but printed no labels."""
    tables = open_tables(spark, source)
    return audits.silent_printers(tables.line_hours, tables.print_log, min_hours)


def repair_request_review(spark: SparkSession, source: Source) -> DataFrame:
    """Classify repair requests as plausible, unnecessary, misdated or contradicted by labels."""
    tables = open_tables(spark, source)
    return audits.repair_request_review(
        tables.repair_requests, tables.line_hours, tables.print_log
    )


def time_log_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the time log for unreported or internally inconsistent rows, per raw line name."""
    return audits.time_log_audit(open_tables(spark, source).time_log)


def line_register_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines that have data but no plant reporting them, and registered lines with no data."""
    return audits.line_register_audit(open_tables(spark, source))
