"""Data quality and scheduling checks for problems that distort the report or leave gaps in it."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    start_of_day,
    timestamp_ntz_literal,
)
from shiftledger.functions.numeric import total, integer_divide
from shiftledger.functions.shifts import SHIFT_SECONDS, shift_columns_from_timestamp
from shiftledger.functions.text import normalize_text
from shiftledger.operators import scope, timelog
from shiftledger.operators.gaps import deduplicate_requests
from shiftledger.operators.hourly import build_hourly_schedule
from shiftledger.operators.ordered import aggregate_hour_streaks
from shiftledger.operators.runs import is_off, setup_seconds, with_plan
from shiftledger.operators.snapshots import (
    CORE_COUNTERS,
    is_placeholder,
    aggregate_snapshots_by_hour,
    with_hour_end,
)
from shiftledger.operators.warehouse import (
    filter_valid_prints,
    warehouse_hourly,
    with_warehouse,
)
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.run_index import effective_finish_time
from shiftledger.sources.schemas import HOUR_KEY, MESSAGE_KEY, SHIFT_KEY, STOP_CAUSES


def _count_if_exprs(checks: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(check).alias(name) for name, check in checks.items()]


def _sum_exprs(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def snapshot_audit(line_hours: DataFrame) -> DataFrame:
    """Count the snapshots per line that violate each of the report's assumptions."""
    core_counters = [F.col(name) for name in CORE_COUNTERS]
    checks = {
        "off_clock": F.expr("abs(t_stamp - hour_end) > INTERVAL '60' SECOND"),
        "wrong_hour": F.col("hour") != F.hour("hour_end"),
        "incomplete": F.greatest(*(counter.isNull() for counter in core_counters)),
        "all_zero": is_placeholder(),
        "negative": F.least(*core_counters) < 0,
        "over_full": F.expr("time_stp + time_setup + time_break") > SECONDS_PER_HOUR,
        "causes_exceed": sum(F.col(f"time_{cause}") for cause in STOP_CAUSES)
        > F.col("time_stp"),
    }
    duplicate_count = F.sum("snapshots") - F.count("*")
    return (
        with_hour_end(line_hours)
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("snapshots"), *_count_if_exprs(checks))
        .groupBy("line")
        .agg(
            *_sum_exprs("snapshots"),
            duplicate_count.alias("surplus"),
            *_sum_exprs(*checks),
        )
    )


def frozen_counters(line_hours: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find streaks of hours with unchanged counters and estimate the overcounted bottles."""
    hourly_counters = aggregate_snapshots_by_hour(line_hours, "cnt", "time_stp").filter(
        "cnt > 0 AND time_stp IS NOT NULL"
    )
    return (
        aggregate_hour_streaks(hourly_counters, ["line", "cnt", "time_stp"], min_hours)
        .select("line", "first_hour_end", "last_hour_end", "hours", "cnt")
        .withColumn("suspect_bottles", F.expr("cnt * (hours - 1)"))
    )


def job_run_audit(
    job_runs: DataFrame, job_plan: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the job runs per line that are unplanned, reversed, duplicated or never closed."""
    is_open = F.isnull("finish_time")
    finish_time = F.col("finish_time")
    has_valid_rate = F.expr("(run_rate > 0 AND pack_size > 0) IS TRUE")
    checks = {
        "unplanned": ~F.col("planned"),
        "unrated": F.col("planned") & ~is_off() & ~has_valid_rate,
        "reversed": finish_time < F.col("start_time"),
        "still_open": is_open,
        "past_cap": is_open & (effective_finish_time() < timestamp_ntz_literal(as_of)),
        "setup_too_long": add_seconds("start_time", setup_seconds()) > finish_time,
    }
    # Every open run is superseded except those with the line's latest start time.
    superseded_count = F.sum("still_open") - F.max_by("still_open", "start_time")
    return (
        with_plan(job_runs.drop("active_time"), job_plan)
        .groupBy("line", "start_time", "job")
        .agg(
            F.count("*").alias("runs"),
            (F.count("*") - 1).alias("surplus"),
            *_count_if_exprs(checks),
        )
        .groupBy("line", "start_time")
        .agg(*_sum_exprs("runs", "surplus", *checks))
        .groupBy("line")
        .agg(
            *_sum_exprs(
                "runs", "surplus", "unplanned", "unrated", "reversed", "still_open"
            ),
            superseded_count.alias("superseded"),
            *_sum_exprs("past_cap", "setup_too_long"),
        )
    )


def repeated_prints(print_log: DataFrame) -> DataFrame:
    """Find shifts with duplicate label prints, with totals before and after deduplication."""
    return (
        filter_valid_prints(print_log)
        .groupBy("line", "man_t_stamp", "erp_quantity")
        .agg(F.count("*").alias("copies"))
        .withColumns(shift_columns_from_timestamp("man_t_stamp"))
        .groupBy(*SHIFT_KEY)
        .agg(
            F.sum("copies").alias("prints"),
            (F.sum("copies") - F.count("*")).alias("surplus_prints"),
            total(F.col("copies") * F.col("erp_quantity")).alias("warehouse"),
            total("erp_quantity").alias("distinct_warehouse"),
        )
        .filter(F.col("surplus_prints") > 0)
    )


def unreported_hours(tables: PlantTables, as_of: datetime) -> DataFrame:
    """Find hours that have counters or labels but are excluded from the report, with the reason."""
    counters = aggregate_snapshots_by_hour(tables.line_hours, "cnt").withColumn(
        "has_snapshot", F.lit(True)
    )
    schedule = build_hourly_schedule(tables, counters, as_of)
    reason = (
        F.when(F.isnull("has_snapshot"), "no_snapshot")
        .when(F.isnull("number_of_jobs"), "no_run")
        .when(F.col("number_of_jobs") == 0, "no_plan")
    )
    return (
        with_warehouse(
            counters.join(schedule, HOUR_KEY, "left"), tables.print_log, "full"
        )
        .select(*HOUR_KEY, reason.alias("reason"), "cnt", "warehouse")
        .filter(F.isnotnull("reason"))
    )


def missed_shift_reports(
    report_runs: DataFrame, lookback_hours: int = scope.LOOKBACK_HOURS
) -> DataFrame:
    """Find shifts that a plant's scheduler never requested, or requested more than once.

    Each plant's first and last dates are excluded, since they may be only partially covered.
    """
    requests = scope.build_shift_requests(report_runs, lookback_hours)
    date_ranges = requests.groupBy("plant_id").agg(
        F.date_add(F.min("shift_date"), 1).alias("from_date"),
        F.max("shift_date").alias("until_date"),
    )
    return (
        scope.explode_shifts(
            date_ranges, start_of_day("from_date"), start_of_day("until_date")
        )
        .join(scope.count_requests(requests), MESSAGE_KEY, "left")
        .fillna({"runs": 0})
        .filter(F.col("runs") != 1)
        .withColumn(
            "status", F.when(F.col("runs") == 0, "missed").otherwise("repeated")
        )
        .select(*MESSAGE_KEY, "runs", "status", "first_run_time", "last_run_time")
    )


def silent_printers(
    line_hours: DataFrame, print_log: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find streaks of hours in which a line filled bottles but printed no labels.

    The report shows these hours as lost output, although the likely cause is a printer fault.
    """
    producing_hours = aggregate_snapshots_by_hour(line_hours, "cnt").filter(
        F.col("cnt") > 0
    )
    unlabelled_hours = producing_hours.join(
        warehouse_hourly(print_log), HOUR_KEY, "left_anti"
    )
    return aggregate_hour_streaks(
        unlabelled_hours, ["line"], min_hours, F.sum("cnt").alias("unlabelled_bottles")
    )


def repair_request_review(
    repair_requests: DataFrame, line_hours: DataFrame, print_log: DataFrame
) -> DataFrame:
    """Assign a verdict to each requested hour, for review before the repairs are applied.

    A request's date is derived from its entry time, so a request entered after midnight for the
    previous evening refers to a future hour.
    """
    snapshot_hours = aggregate_snapshots_by_hour(line_hours).withColumn(
        "has_snapshot", F.lit(True)
    )
    verdict = (
        F.when(F.col("hour_end") > F.col("requested_at"), "future_hour")
        .when(F.col("has_snapshot"), "already_present")
        .when(F.col("warehouse") > 0, "line_was_producing")
        .otherwise("plausible")
    )
    requested_hours = deduplicate_requests(repair_requests).join(
        snapshot_hours, HOUR_KEY, "left"
    )
    return with_warehouse(requested_hours, print_log).select(
        *HOUR_KEY, "requests", "requested_at", "warehouse", verdict.alias("verdict")
    )


def time_log_audit(time_log: DataFrame) -> DataFrame:
    """Count the unreported, incomplete and inconsistent time log rows per raw ``lineid``."""
    start = F.col("starttime").cast("long")
    end = F.col("endtime").cast("long")
    duration_seconds = end - start + F.when(end < start, SECONDS_PER_DAY).otherwise(0)
    is_reported = (
        timelog.has_valid_line() & timelog.has_valid_shift() & F.isnotnull("transdate")
    )
    starts_in_shift = (start >= 0) & (
        integer_divide(start, SHIFT_SECONDS) + 1 == timelog.parse_shift_number()
    )
    checks = {
        "unreported": ~is_reported.eqNullSafe(True),
        "no_activity": normalize_text("description").isNull(),
        "no_length": ~(F.col("hours") > 0).eqNullSafe(True),
        "length_mismatch": F.abs(F.col("hours") * SECONDS_PER_HOUR - duration_seconds)
        > SECONDS_PER_MINUTE,
        "outside_shift": timelog.has_valid_shift() & ~starts_in_shift,
    }
    return time_log.groupBy("lineid").agg(
        F.count("*").alias("entries"), *_count_if_exprs(checks)
    )


def line_register_audit(tables: PlantTables) -> DataFrame:
    """Find lines that have data but are missing from ``plant_lines``, and listed lines with no data."""
    sources = {
        "snapshots": tables.line_hours,
        "runs": tables.job_runs,
        "prints": filter_valid_prints(tables.print_log),
        "log_entries": timelog.log_entries(tables.time_log),
        "listings": tables.plant_lines,
    }
    counts_by_source = [
        df.groupBy("line").agg(F.count("*").alias(name)) for name, df in sources.items()
    ]
    has_data = sum(F.col(name) for name in sources) > F.col("listings")
    status = F.when(F.col("listings") == 0, "unlisted").when(~has_data, "no_data")
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts_by_source
        )
        .groupBy("line")
        .agg(*(total(name).alias(name) for name in sources))
        .withColumn("status", status)
        .filter(F.isnotnull("status"))
        .drop("listings")
    )
