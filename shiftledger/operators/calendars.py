"""Per-plant shift calendars: daily shift and break patterns with their validity periods.

A calendar table has one row per pattern, shift and break:

=====================  ==========================================================================
``plant_id``           the plant that the pattern applies to
``valid_from``         when the pattern takes effect, on the hour; null for a plant's first one
``shift``              the shift number used in reports
``start_hour``         the hour of day the shift starts; it lasts until the next shift starts
``break_no``           the break's position in the shift's list; the first takes precedence
``break_start_minute`` minutes from midnight of the day the shift starts; 1,440 and up is next day
``break_minutes``      break length, possibly 0; all three break columns are null without a break
=====================  ==========================================================================

A pattern is valid until the plant's next pattern, which truncates the shift in progress. Plants
missing from the table, and times before a plant's first pattern, use the standard three shifts.

The calendar is never exploded into days. Each pattern is one row with a validity period. Runs and
hours are joined to the periods they overlap and the shift is derived arithmetically, so the cost
does not depend on how many years a calendar covers.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.allocation import REPORT_RULE, AllocationRule
from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    from_day_number,
    from_clock_seconds,
    hour_number,
    start_of_day,
    minute_boundaries_between,
    timestamp_ntz_literal,
    start_hour_of_day,
)
from shiftledger.functions.numeric import total, integer_divide
from shiftledger.functions.shifts import (
    SHIFT_HOURS,
    SHIFTS,
    Break,
    first_break_delay_from_array,
)
from shiftledger.operators import runs, timelog
from shiftledger.operators.hourly import join_counters_with_schedule, aggregate_schedule
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.ordered import with_row_numbers
from shiftledger.operators.report import TOTALLED_CELLS, build_hourly_cells
from shiftledger.operators.skew import repartition_across_cores
from shiftledger.operators.snapshots import hourly_counters
from shiftledger.operators.warehouse import with_warehouse
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.workspace import materialize_as_parquet

# A pattern change can put two shifts with the same number on one date, so keys include the window.
_SHIFT_COLUMNS = ["shift_date", "shift", "shift_start", "shift_end"]
LINE_SHIFT_KEY = ["line", *_SHIFT_COLUMNS]
PLANT_SHIFT_KEY = ["plant_id", *_SHIFT_COLUMNS]
WINDOW_COLUMNS = ["plant_id", *LINE_SHIFT_KEY]

_HOURS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_HOUR

# Sentinel hour numbers that sort before and after any timestamp.
_EVER, _FOREVER = -_HOURS_PER_DAY, 2**40


class CalendarError(ValueError):
    """Raised when a calendar table does not define consecutive whole-hour shifts."""


class ShiftCalendar:
    """Resolves shifts for the lines in ``plant_lines`` using each plant's shift patterns."""

    def __init__(
        self, calendar_df: DataFrame, plant_lines: DataFrame, breaks: Sequence[Break]
    ):
        """``breaks`` applies to the standard shifts. Duplicate calendar rows are ignored."""
        patterns = materialize_as_parquet(
            _build_shift_patterns(calendar_df), "shift-patterns"
        )
        if invalid_row := patterns.filter(F.isnotnull("fault")).first():
            raise CalendarError(f"plant {invalid_row.plant_id}: {invalid_row.fault}")
        self._plant_periods = _periods(patterns, plant_lines, breaks)
        self._periods = plant_lines.join(self._plant_periods, "plant_id")

    @classmethod
    def of(cls, tables: PlantTables) -> "ShiftCalendar":
        """Build a calendar from the ``shift_calendar`` table."""
        return cls(tables.shift_calendar, tables.plant_lines, tables.breaks)

    def due_shifts(self, as_of: datetime, first_date: date | None = None) -> DataFrame:
        """Return each line's shifts that start on or after ``report_from`` and end by ``as_of``.

        Each row has the shift window and its ``breaks`` in listed order. Shifts before
        ``first_date`` are excluded.
        """
        start_date = F.greatest("report_from", F.lit(first_date).cast("date"))
        start_hour = hour_number(start_of_day(start_date))
        as_of_hour = hour_number(timestamp_ntz_literal(as_of))

        def format_break(shift_break: Column) -> Column:
            minutes = minute_boundaries_between(
                shift_break["begins"], shift_break["ends"]
            ).cast("int")
            start = from_clock_seconds(shift_break["begins"])
            return F.struct(start.alias("start"), minutes.alias("minutes"))

        return (
            _explode_shifts(
                repartition_across_cores(self._periods, "line"), start_hour, as_of_hour
            )
            .filter((F.col("_opens") >= start_hour) & (F.col("_closes") <= as_of_hour))
            .withColumns(_build_window_columns())
            .select(
                *WINDOW_COLUMNS,
                F.transform(_get_shift_breaks(), format_break).alias("breaks"),
            )
        )

    def run_hours(
        self, job_runs: DataFrame, as_of: datetime, rule: AllocationRule = REPORT_RULE
    ) -> DataFrame:
        """Like :func:`runs.run_hours` for listed lines, delaying setups by each plant's breaks."""
        delay = first_break_delay_from_array(
            F.col("_start"),
            F.col("_has_fraction"),
            runs.setup_seconds(),
            _get_shift_breaks(),
        )
        run_spans = runs.with_hour_span(job_runs).join(self._periods, "line")
        run_shifts = _explode_shifts(
            run_spans, F.col("_first_hour"), F.col("_last_hour")
        )
        shift_bounds = F.col("_opens"), F.col("_closes")
        return runs.explode_shift_hours(
            runs.with_setup_end(run_shifts, delay),
            *shift_bounds,
            job_runs.columns,
            as_of,
            rule,
        )

    def place_hours(self, hours: DataFrame) -> DataFrame:
        """Return the ``hours`` of listed lines with their plant and the shift they start in."""
        return _assign_shift_windows(hours, self._periods)

    def break_hours(self, hours: DataFrame) -> DataFrame:
        """Like :meth:`place_hours`, adding each hour's ``allowed`` break seconds.

        These are the seconds covered by any break of the active pattern at that time of day,
        regardless of which shift the break belongs to. ``valid_from`` identifies the pattern.
        """
        valid_from = F.when(
            F.col("_from_hour") >= 0,
            from_clock_seconds(F.col("_from_hour") * SECONDS_PER_HOUR),
        )
        allowed_seconds = F.get("_allowed", start_hour_of_day("hour_end"))
        periods = self._periods.withColumn("_allowed", _break_seconds_by_hour())
        return _assign_shift_windows(
            hours,
            periods,
            valid_from.alias("valid_from"),
            allowed_seconds.alias("allowed"),
        )

    def line_patterns(self) -> DataFrame:
        """Return one row per line and pattern, for detecting changes between calendar versions.

        ``edition`` hashes everything that determines the line's shifts and their windows, excluding
        breaks. Shifts before ``first_date`` do not depend on the row.
        """
        shift_fields = "_shifts.start_hour", "_shifts.shift"
        previous_day = from_day_number(integer_divide("_from_hour", _HOURS_PER_DAY) - 1)
        return self._periods.select(
            "line",
            F.greatest("report_from", previous_day).alias("first_date"),
            F.xxhash64("plant_id", "report_from", "_from_hour", *shift_fields).alias(
                "edition"
            ),
        )

    def running_shifts(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Return the rows of plants with listed lines and the shift active at ``timestamp_col``."""
        periods = df.join(self._plant_periods, "plant_id")
        return _match_hour_to_shift(periods, hour_number(timestamp_col)).select(
            *df.columns, *_SHIFT_COLUMNS
        )


def build_calendar_cells(
    tables: PlantTables,
    calendar: ShiftCalendar,
    as_of: datetime,
    rule: AllocationRule = REPORT_RULE,
) -> DataFrame:
    """Build the hourly report cells for the listed lines, using each plant's own shifts."""
    counters = hourly_counters(tables.line_hours)
    runs_with_plan = runs.with_plan(
        runs.clip_runs(tables.job_runs, counters), tables.job_plan
    )
    hours = join_counters_with_schedule(
        counters, aggregate_schedule(calendar.run_hours(runs_with_plan, as_of, rule))
    )
    cells = build_hourly_cells(with_warehouse(hours, tables.print_log))
    return calendar.place_hours(cells.drop("hour_index"))


def aggregate_calendar_totals(cells: DataFrame) -> DataFrame:
    """Sum the output of :func:`build_calendar_cells` per line and shift."""
    sums = [total(name).alias(name) for name in TOTALLED_CELLS if name != "filler_bpm"]
    return cells.groupBy(*WINDOW_COLUMNS).agg(F.count("*").alias("hours"), *sums)


def build_calendar_log(time_log: DataFrame, calendar: ShiftCalendar) -> DataFrame:
    """Build the formatted, ordered time log for the listed lines, using each plant's own shifts.

    Crews may log against either their plant's shifts or the standard ones. An entry that starts
    within the plant shift it references stays in that shift. Any other entry is assumed to
    reference a standard shift: its start time is clamped to that shift (defaulting to the shift
    start if null), and it is assigned to the plant shift containing the clamped time. No entry is
    dropped, and none is reassigned under the standard shifts.
    """
    logged_date = F.col("logged_date")
    logged_shift = F.col("logged_shift")

    def clamped_hour_end(first_hour: Column, num_hours: int) -> Column:
        hour = F.least(
            F.greatest(integer_divide("starttime", SECONDS_PER_HOUR), first_hour),
            first_hour + num_hours - 1,
        )
        return from_clock_seconds(
            (hour_number(start_of_day(logged_date)) + hour + 1) * SECONDS_PER_HOUR
        )

    entries = timelog.log_entries(time_log).withColumnsRenamed(
        {"shift_date": "logged_date", "shift": "logged_shift"}
    )
    assigned_by_start = calendar.place_hours(
        entries.withColumn("hour_end", clamped_hour_end(F.lit(0), 2 * _HOURS_PER_DAY))
    )
    matches_plant_shift = (
        (F.col("starttime") >= 0)
        & (F.col("shift_date") == logged_date)
        & (F.col("shift") == logged_shift)
    )
    standard_hour_end = clamped_hour_end((logged_shift - 1) * SHIFT_HOURS, SHIFT_HOURS)
    assigned = calendar.place_hours(
        assigned_by_start.withColumn(
            "hour_end",
            F.when(matches_plant_shift, F.col("hour_end")).otherwise(standard_hour_end),
        )
    )
    timestamped = assigned.withColumn(
        "began", add_seconds(start_of_day(logged_date), F.col("starttime"))
    )
    order_by = ["began", "logged_date", *timelog.LOG_ORDER]
    numbered = with_row_numbers(timestamped, LINE_SHIFT_KEY, order_by, "row_no")
    formatted = timelog.with_display_columns(numbered, "logged_date")
    return formatted.select(*LINE_SHIFT_KEY, "row_no", *timelog.DISPLAY_COLUMNS)


def _build_shift_patterns(calendar_df: DataFrame) -> DataFrame:
    """Return one row per plant and pattern, with sorted ``_shifts`` and any validation ``fault``."""
    valid_from = F.col("valid_from")
    from_hour = hour_number("valid_from")
    shift_break = F.struct(
        "break_no",
        (F.col("break_start_minute").cast("long") * SECONDS_PER_MINUTE).alias("offset"),
        (F.col("break_minutes").cast("long") * SECONDS_PER_MINUTE).alias("seconds"),
    )
    row_error = (
        F.when(
            valid_from != from_clock_seconds(from_hour * SECONDS_PER_HOUR),
            "valid_from is not on the hour",
        )
        .when(F.isnull("plant_id") | F.isnull("shift"), "plant_id or shift is missing")
        .when(F.expr("start_hour BETWEEN 0 AND 23").eqNullSafe(True), None)
        .otherwise("start_hour is not an hour of the day")
    )
    has_break = F.isnotnull("break_start_minute") & F.isnotnull("break_minutes")
    shift_error = F.coalesce(
        F.min(row_error),
        F.when(F.min("break_minutes") < 0, "a break has a negative length"),
        F.when(F.min("shift") < F.max("shift"), "two shifts start at the same hour"),
    )
    shifts = calendar_df.groupBy(
        "plant_id",
        F.coalesce(from_hour, F.lit(_EVER)).alias("_from_hour"),
        "start_hour",
    ).agg(
        F.min("shift").alias("shift"),
        F.sort_array(F.collect_set(F.when(has_break, shift_break))).alias("breaks"),
        shift_error.alias("fault"),
    )
    return shifts.groupBy("plant_id", "_from_hour").agg(
        F.sort_array(F.collect_list(F.struct("start_hour", "shift", "breaks"))).alias(
            "_shifts"
        ),
        F.min("fault").alias("fault"),
    )


def _build_standard_shifts(breaks: Sequence[Break]) -> Column:
    def build_breaks_sql(shift: int) -> str:
        shift_breaks = [
            shift_break for shift_break in breaks if shift_break.shift == shift
        ]
        return ", ".join(
            f"({n}, {shift_break.start}, {shift_break.seconds})"
            for n, shift_break in enumerate(shift_breaks, 1)
        )

    shifts = (
        f"({(shift - 1) * SHIFT_HOURS}, {shift}, array({build_breaks_sql(shift)}))"
        for shift in SHIFTS
    )
    return F.expr(f"array({', '.join(shifts)})")


def _periods(
    patterns: DataFrame, plant_lines: DataFrame, breaks: Sequence[Break]
) -> DataFrame:
    """Build validity periods that cover all time for every plant, each ending at ``_to_hour``.

    ``_begun`` holds, for each hour of the day, the number of that day's shifts started by then.
    """
    standard_shifts = _build_standard_shifts(breaks).cast(
        patterns.schema["_shifts"].dataType.simpleString()
    )
    default_patterns = plant_lines.select("plant_id").distinct()
    default_patterns = default_patterns.select(
        "plant_id",
        F.lit(_EVER - 1).alias("_from_hour"),
        standard_shifts.alias("_shifts"),
    )
    next_from_hour = F.lead("_from_hour").over(
        Window.partitionBy("plant_id").orderBy("_from_hour")
    )

    def count_started_shifts(hour: Column) -> Column:
        return F.size(F.filter("_shifts", lambda shift: shift["start_hour"] <= hour))

    return default_patterns.unionByName(patterns.drop("fault")).withColumns(
        {
            "_to_hour": F.coalesce(next_from_hour, F.lit(_FOREVER)),
            "_begun": F.transform(
                F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)), count_started_shifts
            ),
        }
    )


def _break_seconds_by_hour() -> Column:
    """Return, for each hour of the day, the seconds covered by any break in the row's pattern."""
    breaks = F.flatten("_shifts.breaks")

    def is_break(second: Column) -> Column:
        return F.exists(
            breaks,
            lambda shift_break: F.pmod(second - shift_break.offset, SECONDS_PER_DAY)
            < shift_break.seconds,
        )

    def count_break_seconds(hour_start: Column) -> Column:
        minute_starts = F.sequence(
            hour_start,
            hour_start + SECONDS_PER_HOUR - SECONDS_PER_MINUTE,
            F.lit(SECONDS_PER_MINUTE),
        )
        return (
            F.size(F.filter(minute_starts, is_break)).cast("long") * SECONDS_PER_MINUTE
        )

    return F.transform(
        F.sequence(
            F.lit(0), F.lit(SECONDS_PER_DAY - SECONDS_PER_HOUR), F.lit(SECONDS_PER_HOUR)
        ),
        count_break_seconds,
    )


def _assign_shift_windows(
    hours: DataFrame, periods: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Add each hour's shift window, plus ``extra_columns`` from the active period."""
    with_periods = hours.drop(*PLANT_SHIFT_KEY).join(periods, "line")
    matched = _match_hour_to_shift(with_periods, hour_number("hour_end") - 1)
    other_columns = [name for name in hours.columns if name not in WINDOW_COLUMNS]
    return matched.select(*WINDOW_COLUMNS, *other_columns, *extra_columns)


def _shift_number(hour_no: Column) -> Column:
    """Return the sequence number of the shift containing ``hour_no`` under the row's pattern.

    Numbering starts the day before the clock's epoch, since a night shift may begin on that day.
    """
    days_before = integer_divide(hour_no, _HOURS_PER_DAY) + 1
    return (
        days_before * F.size("_shifts")
        + F.get("_begun", (hour_no % _HOURS_PER_DAY).cast("int"))
        - 1
    )


def _get_shift(shift_no: Column) -> Column:
    return F.get("_shifts", (shift_no % F.size("_shifts")).cast("int"))


def _get_shift_day(shift_no: Column) -> Column:
    return integer_divide(shift_no, F.size("_shifts")) - 1


def _explode_shifts(df: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Explode each row into one row per shift of its period that overlaps the hour range."""
    overlap_start = F.greatest(first_hour, "_from_hour")
    overlap_end = F.least(last_hour, F.col("_to_hour") - 1)
    shift_no = explode_range(_shift_number(overlap_start), _shift_number(overlap_end))
    return _with_shift_bounds(
        df.filter(overlap_start <= overlap_end).withColumn("_shift_no", shift_no)
    )


def _match_hour_to_shift(df: DataFrame, hour_no: Column) -> DataFrame:
    """Filter to the rows whose period contains ``hour_no`` and add that hour's shift window."""
    matched = df.filter(hour_no.between(F.col("_from_hour"), F.col("_to_hour") - 1))
    return _with_shift_bounds(
        matched.withColumn("_shift_no", _shift_number(hour_no))
    ).withColumns(_build_window_columns())


def _with_shift_bounds(df: DataFrame) -> DataFrame:
    """Add the ``_opens`` and ``_closes`` hours of shift ``_shift_no``, clipped to its period."""

    def get_start_hour(shift_no: Column) -> Column:
        return (
            _get_shift_day(shift_no) * _HOURS_PER_DAY
            + _get_shift(shift_no)["start_hour"]
        )

    shift_no = F.col("_shift_no")
    return df.withColumns(
        {
            "_opens": F.greatest(get_start_hour(shift_no), "_from_hour"),
            "_closes": F.least(get_start_hour(shift_no + 1), "_to_hour"),
        }
    )


def _build_window_columns() -> dict[str, Column]:
    start = from_clock_seconds(F.col("_opens") * SECONDS_PER_HOUR)
    return {
        "shift_date": F.to_date(start),
        "shift": _get_shift(F.col("_shift_no"))["shift"],
        "shift_start": start,
        "shift_end": from_clock_seconds(F.col("_closes") * SECONDS_PER_HOUR),
    }


def _get_shift_breaks() -> Column:
    """Return the breaks of shift ``_shift_no`` in clock seconds. Truncated shifts keep them all."""
    shift_no = F.col("_shift_no")

    def to_clock_interval(shift_break: Column) -> Column:
        start = _get_shift_day(shift_no) * SECONDS_PER_DAY + shift_break["offset"]
        return F.struct(
            start.alias("begins"), (start + shift_break["seconds"]).alias("ends")
        )

    return F.transform(_get_shift(shift_no)["breaks"], to_clock_interval)
