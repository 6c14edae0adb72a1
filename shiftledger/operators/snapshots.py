"""Aggregate raw machine snapshots into one reading per line and hour.

An hour can have several snapshots due to duplicates, rewrites and manual entries. These are
partially aggregated before the shuffle, so a line's row count is then bounded by the calendar,
however skewed the table is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    round_to_hour,
    start_hour_of_day,
)
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.sources.schemas import FILED_HOUR, HOUR_KEY, SHIFT_KEY

# Maps each report timer column (in minutes) to its source column (in seconds).
REPORTED_TIMERS = {
    "time_fltstp": "time_fltstp",
    "time_infstp": "time_infstp",
    "time_outstp": "time_outstp",
    "time_safstp": "time_safstp",
    "time_setup": "time_setup",
    "time_ro": "time_runout",
    "time_miscstp": "time_miscstp",
    "time_usrstp": "time_usrstp",
    "time_break": "time_break",
    "time_stp": "time_stp",
}

# Counters used to calculate the report's targets.
CORE_COUNTERS = ("cnt", "time_stp", "time_setup", "time_break")

# Minimum fault downtime for an hour to be classified as faulty.
FAULTY_HOUR_SECONDS = 10 * SECONDS_PER_MINUTE

_READING_COLUMNS = ["cnt", *REPORTED_TIMERS, "running", "actual_rate", "is_24_7"]


def is_placeholder() -> Column:
    """Return whether all core counters are 0 (not null), which suggests a manual entry."""
    return F.least(*(F.col(name).eqNullSafe(0) for name in CORE_COUNTERS))


def with_hour_end(line_hours: DataFrame) -> DataFrame:
    """Add ``hour_end``, the end of the hour a snapshot covers, which is its rounded timestamp."""
    hour_end = (
        F.col(FILED_HOUR)
        if FILED_HOUR in line_hours.columns
        else round_to_hour("t_stamp")
    )
    return line_hours.withColumn("hour_end", hour_end)


def aggregate_snapshots_by_hour(line_hours: DataFrame, *columns: str) -> DataFrame:
    """Aggregate snapshots to one row per line and hour, taking the minimum of each given column."""
    snapshots_df = with_hour_end(line_hours)
    if not columns:
        return snapshots_df.select(*HOUR_KEY).distinct()
    return snapshots_df.groupBy(*HOUR_KEY).agg(
        *(F.min(name).alias(name) for name in columns)
    )


def snapshots_to_readings(line_hours: DataFrame) -> DataFrame:
    """Convert snapshots to report units: timer minutes, running minutes and bottles per minute.

    Seconds are summed before a single division, so half-minute values stay exact for rounding.
    """
    return with_hour_end(line_hours).selectExpr(
        *HOUR_KEY,
        "cnt",
        *(
            f"{source_column} / {SECONDS_PER_MINUTE} AS {name}"
            for name, source_column in REPORTED_TIMERS.items()
        ),
        f"({SECONDS_PER_HOUR} - time_stp - time_setup - time_break) / {SECONDS_PER_MINUTE} AS running",
        f"try_divide(cnt * {SECONDS_PER_MINUTE}D, {SECONDS_PER_HOUR} - time_break) AS actual_rate",
        "is_24_7",
    )


def combine_readings(readings: DataFrame) -> DataFrame:
    """Aggregate per line and hour, taking the max rate and the min of other columns. Idempotent."""
    aggregates = [
        (F.max if name == "actual_rate" else F.min)(name).alias(name)
        for name in _READING_COLUMNS
    ]
    return readings.groupBy(*HOUR_KEY).agg(*aggregates)


def assign_readings_to_shifts(readings: DataFrame) -> DataFrame:
    """Add the shift columns and the starting ``hour`` of day to hourly readings."""
    with_shift_df = readings.withColumns(
        {
            **shift_columns_from_hour_end("hour_end"),
            "hour": start_hour_of_day("hour_end"),
        }
    )
    return with_shift_df.select(*SHIFT_KEY, "hour_end", "hour", *_READING_COLUMNS)


def hourly_counters(line_hours: DataFrame) -> DataFrame:
    """Compute bottle count, stoppage minutes, running minutes and actual rate per line and hour."""
    return assign_readings_to_shifts(
        combine_readings(snapshots_to_readings(line_hours))
    )
