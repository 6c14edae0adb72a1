"""Report scope: shifts that are due for a report and shifts requested by the scheduler."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import shifts
from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_clock_seconds,
    start_of_day,
    timestamp_ntz_literal,
)
from shiftledger.functions.numeric import integer_divide
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.skew import BROADCAST_ROWS, repartition_across_cores
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import (
    DATE_SOURCE_COLUMNS,
    LOG_LINE_PREFIX,
    MESSAGE_KEY,
    SHIFT_KEY,
)
from shiftledger.sources.selection import Selection

# The scheduler reports with a three-day lag, which gives crews time to finish their logs.
LOOKBACK_HOURS = 72

# Maximum number of lines to list in a predicate that is pushed down to the files or database.
_MAX_FILTER_LINES = 64


def filter_tables_for_lines(tables: PlantTables, plant_lines: DataFrame) -> PlantTables:
    """Filter the input tables to the given lines, so that reports skip work for other lines.

    Rows are filtered at read time, before any shuffle. If the line list is too large to broadcast,
    the tables are returned unfiltered, since shuffling raw rows by line costs more than it saves.
    """
    lines_df = plant_lines.select("line")
    line_ids = [row.line for row in lines_df.coalesce(1).take(_MAX_FILTER_LINES + 1)]
    if len(line_ids) <= _MAX_FILTER_LINES:
        return tables.narrowed(Selection(lines=line_ids))
    if lines_df.count() > BROADCAST_ROWS:
        return tables

    def filter_table(table_name: str, df: DataFrame) -> DataFrame:
        log_line_id = F.concat(F.lit(LOG_LINE_PREFIX), "line").alias("lineid")
        keys_df = lines_df.select(log_line_id) if table_name == "time_log" else lines_df
        return (
            df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
            if table_name in DATE_SOURCE_COLUMNS
            else df
        )

    return tables.transformed(filter_table)


def explode_shifts(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into the shifts from ``start`` (a shift boundary) that finish by ``end``."""
    first_shift, end_shift = (
        integer_divide(to_clock_seconds(bound), shifts.SHIFT_SECONDS)
        for bound in (start, end)
    )
    exploded_df = df.withColumn("_shift_no", explode_range(first_shift, end_shift - 1))
    return exploded_df.withColumns(shifts.shift_columns_from_number("_shift_no")).drop(
        "_shift_no"
    )


def due_shifts(
    plant_lines: DataFrame,
    as_of: datetime,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return one row per line and shift, from the line's ``report_from``, completed by ``as_of``."""
    first_date_col, last_date_col = (
        F.lit(day).cast("date") for day in (first_date, last_date)
    )
    start = start_of_day(F.greatest("report_from", first_date_col))
    end = F.least(
        timestamp_ntz_literal(as_of), start_of_day(F.date_add(last_date_col, 1))
    )
    return explode_shifts(
        repartition_across_cores(plant_lines, "line"), start, end
    ).select("plant_id", *SHIFT_KEY)


def report_scope(
    plant_lines: DataFrame, as_of: datetime, breaks: Sequence[shifts.Break]
) -> DataFrame:
    """Return the due shifts with their start times, end times and breaks."""
    columns = {
        "shift_start": shifts.shift_start("shift_date", "shift"),
        "shift_end": shifts.shift_end("shift_date", "shift"),
    }
    for break_no, (offset, minutes) in enumerate(
        shifts.shift_breaks(F.col("shift"), breaks), 1
    ):
        columns[f"break{break_no}_start"] = add_seconds(
            start_of_day("shift_date"), offset
        )
        columns[f"break{break_no}_minutes"] = minutes
    return due_shifts(plant_lines, as_of).withColumns(columns)


def build_shift_requests(
    report_runs: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return each distinct scheduler run with the shift it requests.

    The date is taken ``lookback_hours`` before the run, and the shift number from the most recently
    completed shift. An eight-hour lookback therefore requests the shift that has just ended.
    """
    lookback_shift = shifts.shift_columns_from_timestamp(
        add_seconds("run_time", -lookback_hours * SECONDS_PER_HOUR)
    )
    previous_shift = shifts.shift_columns_from_timestamp(
        add_seconds("run_time", -shifts.SHIFT_SECONDS)
    )
    requested_shift = {
        "shift_date": lookback_shift["shift_date"],
        "shift": previous_shift["shift"],
    }
    return (
        report_runs.withColumns(requested_shift)
        .select(*MESSAGE_KEY, "run_time")
        .distinct()
    )


def count_requests(requests_df: DataFrame) -> DataFrame:
    """Count scheduler runs per plant and requested shift, with the first and last run time."""
    return requests_df.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("runs"),
        F.min("run_time").alias("first_run_time"),
        F.max("run_time").alias("last_run_time"),
    )
