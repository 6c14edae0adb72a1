"""Machine counter analytics: OEE, stop causes, reliability and break compliance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    start_hour_of_day,
    week_start,
)
from shiftledger.functions.numeric import clip_at_zero, divide_if_positive, total
from shiftledger.functions.shifts import (
    Break,
    break_allowance_seconds,
    shift_columns_from_hour_end,
)
from shiftledger.operators.calendars import WINDOW_COLUMNS, ShiftCalendar
from shiftledger.operators.ordered import cumulative_frame, with_streaks
from shiftledger.operators.snapshots import hourly_counters, aggregate_snapshots_by_hour
from shiftledger.sources.schemas import SHIFT_KEY, STOP_CAUSES

# Accuracy for percentile_approx. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Minimum number of worked hours needed to audit a calendar at a given hour of the day.
MIN_AUDIT_HOURS = 5

_OEE_COUNTERS = ["time_ava", "time_run", "sch_rate", "cnt", "cnt_rej"]


def _get_snapshot_hours_with_shift(line_hours: DataFrame, *columns: str) -> DataFrame:
    return aggregate_snapshots_by_hour(line_hours, *columns).withColumns(
        shift_columns_from_hour_end("hour_end")
    )


def shift_oee(line_hours: DataFrame) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) and its three factors per line and shift."""
    return _aggregate_oee(
        _get_snapshot_hours_with_shift(line_hours, *_OEE_COUNTERS), SHIFT_KEY
    )


def compute_calendar_oee(line_hours: DataFrame, calendar: ShiftCalendar) -> DataFrame:
    """Like :func:`shift_oee`, but for the calendar's lines, using each plant's shifts."""
    hours = calendar.place_hours(
        aggregate_snapshots_by_hour(line_hours, *_OEE_COUNTERS)
    )
    return _aggregate_oee(hours, WINDOW_COLUMNS)


def _aggregate_oee(hours: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    filled = F.sum("cnt")
    ideal_output = F.sum(F.col("sch_rate") * F.col("time_run")) / SECONDS_PER_MINUTE
    return (
        hours.dropna(subset=_OEE_COUNTERS)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("hours"),
            divide_if_positive(F.sum("time_run"), F.sum("time_ava")).alias(
                "availability"
            ),
            divide_if_positive(filled, ideal_output).alias("performance"),
            divide_if_positive(filled - F.sum("cnt_rej"), filled).alias("quality"),
        )
        .withColumn("oee", F.expr("availability * performance * quality"))
    )


def stop_cause_pareto(line_hours: DataFrame) -> DataFrame:
    """Rank each line's six stop causes by downtime, with individual and cumulative shares."""
    counters = [f"{kind}_{cause}" for cause in STOP_CAUSES for kind in ("time", "cnt")]
    stack_args = [
        arg
        for cause in STOP_CAUSES
        for arg in (F.lit(cause), f"time_{cause}", f"cnt_{cause}")
    ]
    rank_window = Window.partitionBy("line").orderBy(F.desc("seconds"), "cause")
    total_seconds = F.sum("seconds").over(Window.partitionBy("line"))
    return (
        aggregate_snapshots_by_hour(line_hours, *counters)
        .groupBy("line")
        .agg(*(total(name).alias(name) for name in counters))
        .select(
            "line",
            F.stack(F.lit(len(STOP_CAUSES)), *stack_args).alias(
                "cause", "seconds", "stops"
            ),
        )
        .select(
            "*",
            F.row_number().over(rank_window).alias("position"),
            F.try_divide("seconds", total_seconds).alias("share"),
            F.try_divide(F.sum("seconds").over(rank_window), total_seconds).alias(
                "cumulative_share"
            ),
        )
    )


def line_reliability(line_hours: DataFrame) -> DataFrame:
    """Compute MTBF, MTTR and the longest streak of fault-free running hours per line and week."""
    counters = ["cnt_fltstp", "time_fltstp", "time_run"]
    week_key = ["line", "week_start"]
    hours = (
        _get_snapshot_hours_with_shift(line_hours, *counters)
        .dropna(subset=counters)
        .withColumn("week_start", week_start("shift_date"))
        .withColumn("is_clean", F.expr("cnt_fltstp = 0 AND time_run > 0"))
        .repartition(*week_key)
    )
    fault_count = F.sum("cnt_fltstp")
    return (
        with_streaks(hours, [*week_key, "is_clean"])
        .groupBy(*week_key, "is_clean", "streak")
        .agg(
            F.count("*").alias("length"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .groupBy(*week_key)
        .agg(
            F.sum("length").alias("hours"),
            fault_count.alias("faults"),
            divide_if_positive(
                F.sum("time_run") / SECONDS_PER_MINUTE, fault_count
            ).alias("minutes_between_faults"),
            divide_if_positive(
                F.sum("time_fltstp") / SECONDS_PER_MINUTE, fault_count
            ).alias("minutes_to_repair"),
            F.max(F.expr("if(is_clean, length, 0)")).alias("longest_clean_hours"),
        )
    )


def break_compliance(line_hours: DataFrame, breaks: Sequence[Break]) -> DataFrame:
    """Compare recorded break time with scheduled breaks, per line and shift."""
    hours = _get_snapshot_hours_with_shift(line_hours, "time_break", "is_24_7")
    allowed = break_allowance_seconds(start_hour_of_day("hour_end"), breaks)
    return _aggregate_break_compliance(hours.withColumn("allowed", allowed), SHIFT_KEY)


def compute_calendar_break_compliance(
    line_hours: DataFrame, calendar: ShiftCalendar
) -> DataFrame:
    """Compute break compliance for the calendar's lines, using each plant's shifts and breaks."""
    hours = calendar.break_hours(
        aggregate_snapshots_by_hour(line_hours, "time_break", "is_24_7")
    )
    return _aggregate_break_compliance(hours, WINDOW_COLUMNS)


def _aggregate_break_compliance(
    hours: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    allowed = F.col("allowed")
    recorded = F.col("time_break")
    return (
        hours.filter(recorded.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.sum(allowed).alias("allowed_seconds"),
            F.sum(recorded).alias("recorded_seconds"),
            F.sum(clip_at_zero(recorded - allowed)).alias("overrun_seconds"),
            F.count_if((allowed > 0) & (recorded == 0)).alias("skipped_breaks"),
            F.bool_and("is_24_7").alias("is_24_7"),
        )
    )


def audit_calendar(
    line_hours: DataFrame, calendar: ShiftCalendar, min_hours: int = MIN_AUDIT_HOURS
) -> DataFrame:
    """Validate calendar breaks against machine data, per plant, shift pattern and hour of the day.

    Calendars are entered manually, and an incorrect break distorts every setup and target that
    overlaps it. ``finding`` is ``unlisted_break`` if most hours record an unscheduled break, and
    ``unused_break`` if most hours skip a scheduled one. Only hours with filled bottles count.
    24/7 hours are excluded because those crews take breaks without stopping the line.
    """
    hours = calendar.break_hours(
        aggregate_snapshots_by_hour(line_hours, "time_break", "cnt", "is_24_7")
    )
    positive_break_seconds = F.when(F.col("time_break") > 0, F.col("time_break"))
    finding = (
        F.when(F.col("hours") < min_hours, "too_few_hours")
        .when(
            F.expr("allowed_seconds = 0 AND 2 * hours_with_break > hours"),
            "unlisted_break",
        )
        .when(
            F.expr("allowed_seconds > 0 AND 2 * hours_with_break < hours"),
            "unused_break",
        )
        .otherwise("agrees")
    )
    return (
        hours.filter("time_break IS NOT NULL AND cnt > 0 AND is_24_7 IS NOT TRUE")
        .groupBy(
            "plant_id",
            "valid_from",
            start_hour_of_day("hour_end").alias("hour"),
            F.col("allowed").alias("allowed_seconds"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.count(positive_break_seconds).alias("hours_with_break"),
            F.avg(positive_break_seconds).alias("usual_seconds"),
        )
        .withColumn("finding", finding)
    )


def compute_rate_quantiles(line_hours: DataFrame, plant_lines: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 filler rates per plant and shift number."""
    quantiles = F.percentile_approx("actual_rate", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        hourly_counters(line_hours)
        .filter(F.col("actual_rate") > 0)
        .join(plant_lines, "line")
        .groupBy("plant_id", "shift")
        .agg(
            F.count("*").alias("hours"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def fault_drift_alarms(
    line_hours: DataFrame, allowance: int = 300, limit: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return CUSUM alarms where fault seconds above an hourly ``allowance`` add up to ``limit``.

    The CUSUM level is floored at 0 and resets at each alarm, so it must be computed sequentially.
    The level without resets is an upper bound that can be computed with window functions. Each
    line's history is split into segments wherever that bound is 0, and only segments where it
    reaches the limit are scanned.
    """
    cumulative_window = cumulative_frame(Window.partitionBy("line").orderBy("hour_end"))
    drift = F.col("drift")
    upper_bound = F.col("ceiling")
    segments = (
        aggregate_snapshots_by_hour(line_hours, "time_fltstp")
        .filter(F.isnotnull("time_fltstp"))
        .withColumn("excess", F.col("time_fltstp") - allowance)
        .withColumn("drift", F.sum("excess").over(cumulative_window))
        .withColumn(
            "ceiling", drift - F.least(F.min(drift).over(cumulative_window), F.lit(0))
        )
        .withColumn("stretch", F.count_if(upper_bound == 0).over(cumulative_window))
        .filter(upper_bound > 0)
        .groupBy("line", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_end", "excess"))).alias("hours"),
            F.max(upper_bound).alias("peak"),
        )
        .filter(F.col("peak") >= limit)
    )
    return segments.select(
        "line", F.inline(_cusum_alarms(F.col("hours"), limit))
    ).select(
        "line",
        "hour_end",
        F.count("*").over(cumulative_window).alias("alarm_no"),
        "level",
        "hours_rising",
    )


def _cusum_alarms(hours: Column, limit: int) -> Column:
    """Return the CUSUM alarms for a time-ordered array of hours, starting from level 0."""
    zero = F.lit(0).cast("long")
    empty_alarms = F.array().cast(
        "array<struct<hour_end:timestamp_ntz,level:long,hours_rising:long>>"
    )

    def build_state(level: Column, hours_rising: Column, alarms: Column) -> Column:
        return F.struct(
            level.alias("level"), hours_rising.alias("rising"), alarms.alias("alarms")
        )

    def update_state(acc: Column, hour: Column) -> Column:
        level = acc["level"] + hour["excess"]
        hours_rising = acc["rising"] + 1
        alarm = F.struct(
            hour["hour_end"].alias("hour_end"),
            level.alias("level"),
            hours_rising.alias("hours_rising"),
        )
        return (
            F.when(
                level >= limit,
                build_state(zero, zero, F.array_append(acc["alarms"], alarm)),
            )
            .when(level <= 0, build_state(zero, zero, acc["alarms"]))
            .otherwise(build_state(level, hours_rising, acc["alarms"]))
        )

    return F.aggregate(hours, build_state(zero, zero, empty_alarms), update_state)[
        "alarms"
    ]
