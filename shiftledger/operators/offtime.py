"""Compute off time: the minutes in which a line was not scheduled to run and has no target."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.allocation import REPORT_RULE, AllocationRule
from shiftledger.functions.clock import (
    to_clock_seconds,
    minute_boundaries_between,
    timestamp_ntz_literal,
)
from shiftledger.operators.runs import clip_runs, is_off, run_hours
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour, with_hour_end
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.selection import Selection


def off_hourly(
    line_hours: DataFrame,
    job_runs: DataFrame,
    as_of: datetime,
    rule: AllocationRule = REPORT_RULE,
) -> DataFrame:
    """Return the off minutes and off period count for each line and hour that has a snapshot."""
    hours = aggregate_snapshots_by_hour(line_hours)
    off_time = (
        run_hours(clip_runs(job_runs.filter(is_off()), hours), as_of, rule)
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("off_minutes").alias("off_minutes"), F.count("*").alias("off_periods")
        )
    )
    return hours.join(off_time, HOUR_KEY, "left").fillna(0)


def off_time_by_line(
    line_hours: DataFrame,
    job_runs: DataFrame,
    lines: Sequence[str],
    as_of: datetime,
    min_timestamp: datetime | None = None,
    max_timestamp: datetime | None = None,
    rule: AllocationRule = REPORT_RULE,
) -> DataFrame:
    """Pivot hourly off minutes into one ``line_<name>`` column for each of ``lines``.

    An hour is included if any line has a snapshot for it with a timestamp in the given inclusive
    range. Two diagnostic columns cover all lines: the number of off periods overlapping the hour,
    and the total minutes from their starts to the end of the hour.
    """
    if min_timestamp:
        line_hours = line_hours.filter(
            F.col("t_stamp") >= timestamp_ntz_literal(min_timestamp)
        )
    if max_timestamp:
        line_hours = line_hours.filter(
            F.col("t_stamp") <= timestamp_ntz_literal(max_timestamp)
        )
    hours = with_hour_end(line_hours).select("hour_end").distinct()

    off_periods = job_runs.filter(
        is_off() & Selection.around(min_timestamp, max_timestamp).needs("job_runs")
    )
    line_sums = [
        F.sum(F.when(F.col("line") == line, F.col("off_minutes"))).alias(
            f"line_{position}"
        )
        for position, line in enumerate(lines)
    ]
    minutes_since_start = minute_boundaries_between(
        to_clock_seconds("start_time"), to_clock_seconds("hour_end")
    )
    off_time = (
        run_hours(clip_runs(off_periods, hours), as_of, rule)
        .groupBy("hour_end")
        .agg(
            *line_sums,
            F.count("*").alias("periods"),
            F.sum(minutes_since_start).alias("since_start"),
        )
    )
    line_cols = [f"line_{line}" for line in lines]
    return (
        hours.join(off_time, "hour_end", "left")
        .fillna(0)
        .toDF("hour_end", *line_cols, "off_periods", "minutes_since_off_start")
    )
