"""Queries that fit a model."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.models import (
    output_regression,
    shift_forecast,
    speed_effects,
    stop_profiles,
)
from shiftledger.models.fault_risk import predict_fault_risk
from shiftledger.models.issue_category import suggest_activities
from shiftledger.models.issue_themes import MIN_ENTRIES, extract_issue_themes
from shiftledger.models.missing_counts import estimate_missing_hours
from shiftledger.models.run_length import predict_run_lengths
from shiftledger.operators.hourly import (
    build_hourly_schedule,
    join_counters_with_schedule,
)
from shiftledger.plans.defaults import AS_OF, LEARN_UNTIL
from shiftledger.plans.hours import hourly_counters
from shiftledger.sources.plant_tables import Source, open_tables

_FIRST_PREDICTED_DATE = LEARN_UNTIL.date()


def line_output_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each line's baseline hourly output and the output lost per minute of downtime."""
    return output_regression.fit_line_output_regression(hourly_counters(spark, source))


def unusual_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Find hours whose bottle count is an outlier given their recorded stops, setup and breaks."""
    return output_regression.find_outlier_hours(hourly_counters(spark, source))


def line_and_pack_effects(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the separate effects of line and pack size on production speed."""
    tables = open_tables(spark, source)
    counters_df = hourly_counters(spark, tables)
    hourly_df = join_counters_with_schedule(
        counters_df, build_hourly_schedule(tables, counters_df, as_of)
    )
    return speed_effects.fit_line_and_pack_effects(speed_effects.speed_cells(hourly_df))


def shift_output_forecast(
    spark: SparkSession, source: Source, first_date: date = _FIRST_PREDICTED_DATE
) -> DataFrame:
    """Forecast warehouse output per line and shift from ``first_date`` onward."""
    tables = open_tables(spark, source)
    shift_output_df = shift_forecast.compute_shift_output(
        tables.line_hours, tables.print_log
    )
    return shift_forecast.forecast_output(shift_output_df, first_date)


def fault_risk_next_hour(
    spark: SparkSession, source: Source, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Predict, at the start of each hour, the probability of ten or more fault minutes in it."""
    return predict_fault_risk(open_tables(spark, source).line_hours, learn_until)


def missing_hour_estimates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    learn_until: datetime = LEARN_UNTIL,
) -> DataFrame:
    """Impute filled bottle counts for hours without a snapshot, and backtest on observed hours."""
    return estimate_missing_hours(open_tables(spark, source), as_of, learn_until)


def run_length_model(
    spark: SparkSession, source: Source, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Predict each run's duration as of its start time."""
    tables = open_tables(spark, source)
    return predict_run_lengths(tables.job_runs, tables.job_plan, learn_until)


def issue_category_model(
    spark: SparkSession, source: Source, first_date: date = _FIRST_PREDICTED_DATE
) -> DataFrame:
    """Suggest activities for recent log entries and for entries with no activity."""
    return suggest_activities(open_tables(spark, source).time_log, first_date)


def stop_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 4
) -> DataFrame:
    """Cluster weekly line profiles by their distribution of stop causes."""
    profiles_df = stop_profiles.stop_profiles(open_tables(spark, source).line_hours)
    return stop_profiles.cluster_profiles(profiles_df, clusters)


def issue_topics(
    spark: SparkSession, source: Source, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Extract recurring themes from log comments, with the minutes lost to each."""
    return extract_issue_themes(open_tables(spark, source).time_log, min_entries)
