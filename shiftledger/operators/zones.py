"""Convert the server's UTC time to each plant's local time and current shift.

Stored timestamps remain in plant-local time. Only the current time is converted from UTC, and shift
boundaries are converted to UTC to get actual durations. The session time zone is never used.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import shifts
from shiftledger.functions.clock import SECONDS_PER_MINUTE, seconds_between
from shiftledger.functions.numeric import total, integer_divide
from shiftledger.operators.calendars import (
    LINE_SHIFT_KEY,
    ShiftCalendar,
    build_calendar_cells,
)
from shiftledger.operators.report import build_report_cells
from shiftledger.operators.scope import filter_tables_for_lines
from shiftledger.operators.skew import block_join
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.selection import Selection
from shiftledger.sources.workspace import materialize_as_parquet

_PROGRESS_COLUMNS = ("scheduled_bottles", "warehouse_bottles", "off_time")

# Approximate number of lines per block when joining a plant's lines to its clock readings.
_LINES_PER_BLOCK = 64


def utc_to_local(utc_time: Column | str, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_time)


def local_to_utc(local_time: Column | str, zone: Column) -> Column:
    """Convert a local timestamp in ``zone`` to UTC.

    Ambiguous times in a DST overlap resolve to the first occurrence. Nonexistent times in a DST gap
    use the offset before the transition, so a shift scheduled for the transition starts exactly then.
    """
    return F.convert_timezone(zone, F.lit("UTC"), local_time)


def build_plant_clocks(
    clock_readings: DataFrame,
    plant_zones: DataFrame,
    calendar: ShiftCalendar | None = None,
) -> DataFrame:
    """Return each plant's distinct ``now_utc`` with its ``zone``, local ``as_of`` and current shift.

    Shift boundaries are in UTC, so a shift spanning a DST transition lasts seven or nine hours, and
    ``elapsed_minutes`` disambiguates the repeated hour. Plants without a time zone are dropped. The
    query fails if a plant has conflicting zones or an unknown one. If ``calendar`` is given, it
    supplies plant-specific shifts, and the local ``shift_start`` and ``shift_end`` are included.
    """
    zone, min_zone = F.col("zone"), F.min("zone")
    conflict_error = F.raise_error(
        F.format_string("plant %d has more than one zone", "plant_id")
    )
    zones = plant_zones.dropna().groupBy("plant_id")
    zones = zones.agg(
        F.when(min_zone == F.max(zone), min_zone)
        .otherwise(conflict_error)
        .alias("zone")
    )
    readings_df = clock_readings.dropna().distinct().join(zones, "plant_id")
    localized_df = readings_df.withColumn("as_of", utc_to_local("now_utc", zone))
    if calendar is None:
        current_shifts_df = localized_df.withColumns(
            shifts.shift_columns_from_timestamp("as_of")
        )
        start = shifts.shift_start("shift_date", "shift")
        end = shifts.shift_end("shift_date", "shift")
    else:
        current_shifts_df = calendar.running_shifts(localized_df, "as_of")
        start = "shift_start"
        end = "shift_end"
    utc_bounds = {
        "shift_start_utc": local_to_utc(start, zone),
        "shift_end_utc": local_to_utc(end, zone),
    }
    elapsed_minutes = integer_divide(
        seconds_between("shift_start_utc", "now_utc"), SECONDS_PER_MINUTE
    )
    return current_shifts_df.withColumns(utc_bounds).withColumn(
        "elapsed_minutes", elapsed_minutes
    )


def compute_shift_progress(
    tables: PlantTables, clocks_df: DataFrame, calendar: ShiftCalendar | None = None
) -> DataFrame:
    """Aggregate the shift's completed hours per :func:`build_plant_clocks` row and plant line.

    An open run is allocated all of a completed hour for any ``as_of`` after that hour ends. Completed
    hours therefore do not depend on a plant's local time, and are computed once for all plants.
    ``calendar`` must be the same one that was used to build ``clocks_df``.
    """
    clocks_df = materialize_as_parquet(clocks_df, "plant-clocks")
    lines_df = tables.plant_lines.select("plant_id", "line")
    date_rows = (
        clocks_df.select(F.explode(F.array("shift_date", F.to_date("as_of"))))
        .distinct()
        .collect()
    )
    filtered_tables = filter_tables_for_lines(
        tables, lines_df.join(clocks_df, "plant_id", "left_semi")
    )
    filtered_tables = filtered_tables.narrowed(
        *Selection.covering_days(day for (day,) in date_rows)
    )
    if calendar is None:
        join_key = SHIFT_KEY
        cells_df = build_report_cells(filtered_tables, as_of=datetime.max)
    else:
        join_key = LINE_SHIFT_KEY
        cells_df = build_calendar_cells(filtered_tables, calendar, as_of=datetime.max)

    is_completed = F.col("hour_end") <= F.col("as_of")
    group_columns = ["plant_id", "line", *clocks_df.drop("plant_id").columns]
    return (
        block_join(lines_df, clocks_df, ["plant_id"], _LINES_PER_BLOCK)
        .join(
            cells_df.select(*join_key, "hour_end", *_PROGRESS_COLUMNS), join_key, "left"
        )
        .groupBy(*group_columns)
        .agg(
            F.count_if(is_completed).alias("hours"),
            *(
                total(F.when(is_completed, F.col(name))).alias(name)
                for name in _PROGRESS_COLUMNS
            ),
        )
    )
