"""Build the hourly report by joining the schedule, machine counters and warehouse output.

Each input is aggregated to one row per line and hour before the joins. The aggregations shuffle on
the same key, so the joins need no additional shuffle and cannot be skewed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.allocation import REPORT_RULE, AllocationRule
from shiftledger.functions.clock import SECONDS_PER_MINUTE
from shiftledger.functions.numeric import as_column, null_to_zero, total
from shiftledger.operators.runs import (
    bottles_per_hour,
    clip_runs,
    is_off,
    run_hours,
    with_plan,
)
from shiftledger.operators.snapshots import REPORTED_TIMERS, hourly_counters
from shiftledger.operators.warehouse import with_warehouse
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import FILED_HOUR, HOUR_KEY, SHIFT_KEY

_SCHEDULE_COLUMNS = [
    "duration",
    "total_running",
    "sch_bottles_per_minute",
    "number_of_jobs",
    "start_time",
    "setup_date",
    "time_sch_setup",
]


def build_hourly_schedule(
    tables: PlantTables,
    hours: DataFrame,
    as_of: datetime,
    rule: AllocationRule = REPORT_RULE,
) -> DataFrame:
    """Build the schedule for hours that overlap a run. Only ``hours`` are guaranteed complete."""
    runs = with_plan(clip_runs(tables.job_runs, hours), tables.job_plan)
    return aggregate_schedule(run_hours(runs, as_of, rule, tables.breaks))


def aggregate_schedule(allocations: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate the hourly ``allocations`` of runs, joined to their plans, by line and hour.

    Only planned runs are counted, so ``number_of_jobs`` is 0 where no run has a plan.
    ``off_minutes`` is the exception: a line is off whether or not the off job is in the plan.
    """
    is_planned = F.col("planned")

    def when_planned(value: Column | str) -> Column:
        return F.when(is_planned, as_column(value))

    # The divisor is the full hour, so minutes not covered by any run lower the rate.
    scheduled_rate = F.sum(F.col("job_minutes") * bottles_per_hour()) / (60 * 60)
    setup_seconds = when_planned("setup_seconds")
    setup_minutes = (
        null_to_zero(
            F.when(F.sum(setup_seconds) > 0, F.sum(F.when(~is_off(), setup_seconds)))
        )
        / SECONDS_PER_MINUTE
    )
    return allocations.groupBy(*HOUR_KEY).agg(
        F.min("duration").alias("duration"),
        F.sum(when_planned("job_minutes")).alias("total_running"),
        scheduled_rate.alias("sch_bottles_per_minute"),
        F.count_if(is_planned).alias("number_of_jobs"),
        F.max(when_planned("start_time")).alias("start_time"),
        F.max(when_planned("setup_end")).alias("setup_date"),
        setup_minutes.alias("time_sch_setup"),
        total(F.when(is_off(), F.col("off_minutes"))).alias("off_minutes"),
        F.max("pack_size").alias("largest_pack"),
        *extra_aggregates,
    )


def join_counters_with_schedule(counters: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join counters to the schedule, keeping hours with both a snapshot and a planned run."""
    return counters.join(schedule.filter(F.col("number_of_jobs") > 0), HOUR_KEY)


def build_reported_hours(
    tables: PlantTables,
    as_of: datetime,
    rule: AllocationRule = REPORT_RULE,
    counters: DataFrame | None = None,
) -> DataFrame:
    """Return all metrics for each reported hour. ``counters``, if given, replaces the snapshots."""
    if counters is None:
        counters = hourly_counters(tables.table("line_hours", [FILED_HOUR]))
    hours = join_counters_with_schedule(
        counters, build_hourly_schedule(tables, counters, as_of, rule)
    )
    return with_warehouse(hours, tables.table("print_log", [FILED_HOUR]))


def hourly_performance(
    tables: PlantTables, as_of: datetime, rule: AllocationRule = REPORT_RULE
) -> DataFrame:
    """Return the scheduled rate and setup, counters and warehouse output per line and hour."""
    return build_reported_hours(tables, as_of, rule).select(
        *SHIFT_KEY,
        "hour_end",
        "hour",
        *_SCHEDULE_COLUMNS,
        "cnt",
        *REPORTED_TIMERS,
        "running",
        F.lit(60).alias("total"),
        "actual_rate",
        "warehouse",
        "is_24_7",
    )


def with_hour_row_numbers(hours: DataFrame) -> DataFrame:
    """Add ``row_no``, which numbers each line's hours from 1.

    The window has at most one row per calendar hour, which bounds its size.
    """
    row_no = F.row_number().over(Window.partitionBy("line").orderBy("hour_end"))
    return hours.select(
        "line", row_no.cast("long").alias("row_no"), *hours.drop("line").columns
    )
