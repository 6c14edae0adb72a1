"""Target attainment metrics: rollups, rolling totals, rankings and shortfall analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.allocation import OVERLAP_RULE, REPORT_RULE
from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    to_clock_seconds,
    week_start,
)
from shiftledger.functions.numeric import null_to_zero, total, integer_divide
from shiftledger.operators.hourly import (
    build_hourly_schedule,
    join_counters_with_schedule,
)
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.ordered import with_running_sums
from shiftledger.operators.report import with_targets
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.snapshots import hourly_counters
from shiftledger.operators.timelog import log_entries
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import HOUR_KEY, SHIFT_KEY
from shiftledger.sources.workspace import checkpoint_dataframe

_TRAILING_PERIOD_SECONDS = 4 * SECONDS_PER_WEEK

# Approximate ranking buckets per unit of attainment. Buckets are log-scaled and widen away from 0.
_BUCKETS_PER_UNIT = 10_000


def _attainment_ratio() -> Column:
    return F.try_divide("warehouse_bottles", "scheduled_bottles")


def rollup_attainment(shift_totals: DataFrame, plant_lines: DataFrame) -> DataFrame:
    """Roll up shift totals and attainment by line and day, by line, by plant and overall."""
    sum_cols = ["scheduled_bottles", "warehouse_bottles", "filler_bottles", "off_time"]
    metric_cols = ["shifts", "shifts_on_target", *sum_cols]
    is_on_target = F.expr(
        "scheduled_bottles > 0 AND warehouse_bottles >= scheduled_bottles"
    )
    level = F.get(F.lit(["day", "line", "plant", "all"]), F.bit_count(F.grouping_id()))
    return (
        shift_totals.join(plant_lines, "line")
        .withColumns({"shifts": F.lit(1), "shifts_on_target": is_on_target.cast("int")})
        .rollup("plant_id", "line", "shift_date")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("level", "plant_id", "line", "shift_date", *metric_cols)
        .withColumn("attainment", _attainment_ratio())
    )


def decompose_shortfall(hourly_report: DataFrame) -> DataFrame:
    """Split each shift's shortfall into stop, setup overrun, speed and packing losses."""
    loss_exprs = {
        "stop_loss": "scheduled_bpm * (stopped_recorded - off_time)",
        "setup_loss": "scheduled_bpm * (setup_recorded - scheduled_setup)",
        "speed_loss": "scheduled_bpm * running_recorded - filler_bottles",
        "packing_loss": "filler_bottles - warehouse_bottles",
    }
    return (
        hourly_report.filter(
            F.isnotnull("scheduled_bottles") & F.isnotnull("filler_bottles")
        )
        .groupBy(*SHIFT_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.sum(F.expr("scheduled_bottles - warehouse_bottles")).alias("shortfall"),
            *(F.sum(F.expr(expr)).alias(name) for name, expr in loss_exprs.items()),
        )
        .withColumn(
            "adjustment", F.col("shortfall") - sum(F.col(name) for name in loss_exprs)
        )
    )


def compute_rolling_24h_totals(hourly_report: DataFrame) -> DataFrame:
    """Compute rolling 24-hour target, output and stopped time for each reported hour.

    Hours without a target are excluded from the sums, so output is never compared with a missing
    target. Each line's history is partitioned into periods, and the last day of each period is
    replicated into the next so that windows are complete at the boundary.
    """
    clock = F.col("clock")
    row_period, last_period = (
        integer_divide(seconds, _TRAILING_PERIOD_SECONDS)
        for seconds in (clock, clock + SECONDS_PER_DAY - 1)
    )
    window_24h = (
        Window.partitionBy("line", "period")
        .orderBy(clock)
        .rangeBetween(1 - SECONDS_PER_DAY, 0)
    )
    has_target = F.isnotnull("scheduled_bottles")
    source_cols = {
        "scheduled_24h": "scheduled_bottles",
        "warehouse_24h": "warehouse_bottles",
        "stopped_24h": "stopped_recorded",
    }
    rolling_sums = {
        name: null_to_zero(
            F.sum(F.when(has_target, F.col(source_col))).over(window_24h)
        )
        for name, source_col in source_cols.items()
    }
    return (
        hourly_report.withColumn("clock", to_clock_seconds("hour_end"))
        .withColumn("period", explode_range(row_period, last_period))
        .withColumns({"hours": F.count("*").over(window_24h), **rolling_sums})
        .filter(F.col("period") == row_period)
        .select(*HOUR_KEY, "hours", *source_cols)
        .withColumn("attainment_24h", F.try_divide("warehouse_24h", "scheduled_24h"))
    )


def worst_shifts(
    shift_totals: DataFrame, plant_lines: DataFrame, time_log: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top shifts by shortfall per plant and week, each with its longest logged issue.

    Spark applies the top-N limit in each task before the shuffle, which avoids a full sort of a
    large plant.
    """
    shortfall_window = Window.partitionBy("plant_id", "week_start").orderBy(
        F.desc("shortfall"), "shift_date", "shift", "line"
    )
    worst_shifts = (
        shift_totals.withColumn(
            "shortfall", F.expr("scheduled_bottles - warehouse_bottles")
        )
        .filter(F.col("shortfall") > 0)
        .join(plant_lines, "line")
        .withColumn("week_start", week_start("shift_date"))
        .withColumn("position", F.row_number().over(shortfall_window))
        .filter(F.col("position") <= count)
    )

    # Break ties by log order. Sort keys after the description cannot affect the result.
    issue_sort_key = F.struct(
        -F.col("minutes"), "starttime", "endtime", "prodid", "description", "minutes"
    )
    issues = (
        log_entries(time_log)
        .groupBy(*SHIFT_KEY)
        .agg(
            F.count("*").alias("log_entries"),
            F.min(F.when(F.isnotnull("minutes"), issue_sort_key)).alias("top"),
        )
    )
    return worst_shifts.join(issues, SHIFT_KEY, "left").select(
        "plant_id",
        "week_start",
        "position",
        *SHIFT_KEY,
        "shortfall",
        null_to_zero("log_entries").alias("log_entries"),
        F.col("top.description").alias("top_issue"),
        F.col("top.minutes").alias("top_issue_minutes"),
    )


def rank_lines_by_week(shift_totals: DataFrame) -> DataFrame:
    """Rank all lines by weekly attainment and compute the week-over-week change.

    A window partitioned by week would sort every line in one partition. Instead, lines are counted
    per distinct attainment, and ranks come from a running sum of those counts, highest first.
    """
    weekly_totals = checkpoint_dataframe(
        shift_totals.groupBy("line", week_start("shift_date").alias("week_start"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("scheduled_bottles", "warehouse_bottles")
            )
        )
        .filter(F.col("scheduled_bottles") > 0)
        .withColumn("attainment", _attainment_ratio())
    )

    rank_keys = ["week_start", "attainment"]
    bucket = -F.floor(
        F.signum("attainment") * F.log1p(F.abs("attainment")) * _BUCKETS_PER_UNIT
    )
    tie_counts = weekly_totals.groupBy(*rank_keys).count().withColumn("block", bucket)
    running_counts = with_running_sums(
        tie_counts, ["week_start"], [F.desc("attainment")], {"from_top": "count"}
    )
    position = F.min(F.col("from_top") - F.col("count") + 1).alias("position")

    line_window = Window.partitionBy("line").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(line_window) == F.date_sub(
        "week_start", 7
    )

    def weekly_change(name: str) -> Column:
        return F.when(is_consecutive_week, F.col(name) - F.lag(name).over(line_window))

    return weekly_totals.join(
        build_lookup_table(running_counts, rank_keys, position), rank_keys
    ).select(
        *weekly_totals.columns,
        "position",
        weekly_change("attainment").alias("attainment_change"),
        (-weekly_change("position")).alias("places_gained"),
    )


def compare_targets_by_rule(tables: PlantTables, as_of: datetime) -> DataFrame:
    """Compare each shift's target, scheduled setup and off time under the report and overlap rules."""
    metric_cols = ["scheduled_bottles", "scheduled_setup", "off_time"]
    overlap_cols = [f"overlap_{name}" for name in metric_cols]
    counters = hourly_counters(tables.line_hours)
    report_targets, overlap_targets = (
        with_targets(
            join_counters_with_schedule(
                counters, build_hourly_schedule(tables, counters, as_of, rule)
            )
        )
        for rule in (REPORT_RULE, OVERLAP_RULE)
    )
    target_differs = ~F.col("scheduled_bottles").eqNullSafe(
        F.col("overlap_scheduled_bottles")
    )
    return (
        report_targets.join(
            overlap_targets.select(*HOUR_KEY, *metric_cols).toDF(
                *HOUR_KEY, *overlap_cols
            ),
            HOUR_KEY,
        )
        .groupBy(*SHIFT_KEY)
        .agg(
            *(total(name).alias(name) for name in metric_cols + overlap_cols),
            F.count_if(target_differs).alias("hours_changed"),
        )
    )
