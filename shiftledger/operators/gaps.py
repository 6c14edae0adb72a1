"""Detect hours with no snapshot and backfill them with all-zero placeholders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    day_number,
    end_of_hour,
    hour_number,
    start_of_day,
    timestamp_ntz_literal,
    snapshot_hour_number,
)
from shiftledger.functions.numeric import null_to_zero, integer_divide
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.skew import repartition_across_cores
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour
from shiftledger.operators.warehouse import with_warehouse
from shiftledger.sources.schemas import HOUR_KEY, SCHEMAS, SHIFT_KEY

# Defaults for the optional snapshot settings in a repair request.
_DEFAULT_SETTINGS = {"sch_rate": 0.0, "time_runout": 0, "is_24_7": False}

_HOURS_PER_DAY = 24


def find_absent_hours(
    plant_lines: DataFrame, line_hours: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the hours with no snapshot between each listed line's ``report_from`` and ``as_of``.

    The hours present for each line and day are encoded as one bitmask, and only incomplete days are
    exploded, so the full cross product of lines and hours is never built or shuffled.
    """
    hour_no = F.col("hour_no")
    day_no = F.col("day_no")
    present_mask = null_to_zero("present")
    daily_masks = (
        line_hours.select("line", snapshot_hour_number("t_stamp").alias("hour_no"))
        .groupBy("line", integer_divide(hour_no, _HOURS_PER_DAY).alias("day_no"))
        .agg(
            F.expr(f"bit_or(shiftleft(1, int(hour_no % {_HOURS_PER_DAY})))").alias(
                "present"
            )
        )
    )
    expected_days = explode_range(
        day_number(start_of_day("report_from")),
        day_number(timestamp_ntz_literal(as_of)),
    )
    return (
        repartition_across_cores(plant_lines, "line")
        .withColumn("day_no", expected_days)
        .join(daily_masks, ["line", "day_no"], "left")
        .filter(F.bit_count(present_mask) < _HOURS_PER_DAY)
        .withColumn("hour", explode_range(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        .withColumn("hour_no", day_no * _HOURS_PER_DAY + F.col("hour"))
        .filter(
            (F.bit_get(present_mask, "hour") == 0)
            & (hour_no < hour_number(timestamp_ntz_literal(as_of)))
        )
        .select("plant_id", "line", end_of_hour(hour_no).alias("hour_end"))
    )


def missing_hours(
    plant_lines: DataFrame, line_hours: DataFrame, print_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return missing hours with their warehouse output, which an all-zero row would contradict."""
    return (
        with_warehouse(find_absent_hours(plant_lines, line_hours, as_of), print_log)
        .withColumns(shift_columns_from_hour_end("hour_end"))
        .select("plant_id", *SHIFT_KEY, "hour_end", "warehouse")
    )


def build_zero_snapshots(hours: DataFrame) -> DataFrame:
    """Build an all-zero snapshot, timestamped on the hour, for each ``line`` and ``hour_end``.

    Other snapshot columns present in ``hours`` are preserved. An all-zero snapshot is interpreted
    as 60 running minutes.
    """
    column_exprs = {name: name for name in hours.columns}
    column_exprs.update(hour="hour(hour_end)", t_stamp="hour_end")
    schema_fields = SCHEMAS["line_hours"].items()
    return hours.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 0)} AS {data_type}) AS {name}"
            for name, data_type in schema_fields
        )
    )


def _has_valid_hour() -> Column:
    return F.coalesce(F.col("hour").between(0, _HOURS_PER_DAY - 1), F.lit(False))


def filter_invalid_requests(repair_requests: DataFrame) -> DataFrame:
    """Return the repair requests whose ``hour`` is null or outside 0-23."""
    return repair_requests.filter(~_has_valid_hour())


def filter_valid_requests(repair_requests: DataFrame) -> DataFrame:
    """Return the valid requests, adding the requested ``hour_end`` on the date of submission."""
    hour_end = add_seconds(
        start_of_day(F.to_date("requested_at")),
        F.col("hour").cast("long") * SECONDS_PER_HOUR,
    )
    return repair_requests.filter(_has_valid_hour()).withColumn("hour_end", hour_end)


def deduplicate_requests(repair_requests: DataFrame) -> DataFrame:
    """Return the earliest request per line and hour, with its settings and a ``requests`` count."""
    earliest_request = F.min(F.struct("requested_at", *_DEFAULT_SETTINGS))
    return (
        filter_valid_requests(repair_requests)
        .fillna(_DEFAULT_SETTINGS)
        .groupBy(*HOUR_KEY)
        .agg(earliest_request.alias("winner"), F.count("*").alias("requests"))
        .select(*HOUR_KEY, "winner.*", "requests")
    )


def build_requested_snapshots(
    repair_requests: DataFrame, line_hours: DataFrame
) -> DataFrame:
    """Build placeholder snapshots for the requested hours that have no snapshot."""
    unique_requests = deduplicate_requests(repair_requests)
    return build_zero_snapshots(
        unique_requests.join(
            aggregate_snapshots_by_hour(line_hours), HOUR_KEY, "left_anti"
        )
    )
