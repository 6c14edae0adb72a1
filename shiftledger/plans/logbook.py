"""Queries about the issues and breakdowns that crews log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import breakdowns, issues, similar_issues
from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.plant_tables import Source, open_tables


def shift_log_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare machine-recorded stops with crew log entries per line and shift."""
    tables = open_tables(spark, source)
    return issues.compute_log_coverage(tables.line_hours, tables.time_log)


def issue_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each plant's logged activities by total minutes."""
    tables = open_tables(spark, source)
    return issues.issue_pareto(tables.time_log, tables.plant_lines)


def issue_lost_bottles(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate bottles lost to logged issues from the output scheduled during each issue."""
    tables = open_tables(spark, source)
    return issues.estimate_lost_bottles(
        tables.time_log, tables.job_runs, tables.job_plan, as_of
    )


def repeat_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Find issues that recur on the same line within a day."""
    return issues.repeat_issues(open_tables(spark, source).time_log)


def similar_past_issues(
    spark: SparkSession,
    source: Source,
    matches: int = similar_issues.MATCHES,
    min_similarity: float = similar_issues.MIN_SIMILARITY,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """For each log entry, find the most similar entries from earlier shifts at the same plant."""
    tables = open_tables(spark, source)
    return similar_issues.similar_past_issues(
        tables.time_log, tables.plant_lines, matches, min_similarity, event_url
    )


def issue_association_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Mine association rules for activities that co-occur on the same line and shift."""
    return issues.mine_association_rules(open_tables(spark, source).time_log)


def frequent_problems_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find the approximate most frequent problem descriptions across all plants."""
    return issues.find_frequent_problems(open_tables(spark, source).time_log)


def breakdown_event_summary(
    spark: SparkSession, source: Source, event_url: str = EVENT_BASE_URL
) -> DataFrame:
    """Summarize the log entries, minutes, shifts and lines for each referenced breakdown event."""
    return breakdowns.summarize_events(open_tables(spark, source).time_log, event_url)


def breakdown_incident_groups(
    spark: SparkSession, source: Source, event_url: str = EVENT_BASE_URL
) -> DataFrame:
    """Group breakdown events into incidents, linking those referenced by the same log entry."""
    return breakdowns.group_events_into_incidents(
        open_tables(spark, source).time_log, event_url
    )
