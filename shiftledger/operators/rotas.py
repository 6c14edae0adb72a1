"""Crew assignment per shift, using multi-day cycles on top of each plant's daily shift pattern.

A shift calendar repeats daily. A rota describes longer cycles, such as weekends off or four days on
and four off. The rota table has one row per shift that a crew works in one cycle:

==============  =========================================================
``plant_id``    plant that the rota applies to
``valid_from``  effective date, which is also day 1 of the cycle
``cycle_days``  cycle length in days
``cycle_day``   1-based day of the cycle on which the shift starts
``shift``       shift number in the calendar pattern in effect that day
``crew``        crew assigned to the shift
==============  =========================================================

A rota is valid until the plant's next one, and any shift it omits is *unstaffed*. A row with a null
crew assigns no shift, so a rota with only that row represents a shutdown. Like the calendar, a rota
is never exploded into days: each shift is joined to the rota in effect, and its cycle day is
computed with modular arithmetic.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_WEEK, hour_number
from shiftledger.functions.numeric import clip_at_zero
from shiftledger.operators.calendars import (
    PLANT_SHIFT_KEY,
    CalendarError,
    ShiftCalendar,
)
from shiftledger.sources.plant_tables import PlantTables

STAFFED_SHIFT_COLUMNS = [*PLANT_SHIFT_KEY, "staffing", "crew"]

_ROTA_KEY = ["plant_id", "valid_from"]
_SLOT_KEY = [*_ROTA_KEY, "cycle_day", "shift"]
_HOURS_PER_WEEK = SECONDS_PER_WEEK // SECONDS_PER_HOUR


class CrewRota:
    """Crew assignments for all plants, based on the shifts in ``calendar``."""

    def __init__(self, rota_df: DataFrame, calendar: ShiftCalendar):
        """Validate and deduplicate the rota. Raises ``CalendarError`` if it is inconsistent."""
        if error_row := _find_rota_errors(rota_df).first():
            raise CalendarError(f"plant {error_row.plant_id}: {error_row.fault}")
        self.calendar = calendar
        self._slots = (
            rota_df.filter(F.isnotnull("crew")).select(*_SLOT_KEY, "crew").distinct()
        )
        valid_until = F.lead("valid_from").over(
            Window.partitionBy("plant_id").orderBy("valid_from")
        )
        self._cycles = (
            rota_df.select(*_ROTA_KEY, "cycle_days")
            .distinct()
            .withColumn("until", valid_until)
        )

    @classmethod
    def of(cls, tables: PlantTables) -> "CrewRota":
        """Build a rota from the ``crew_rota`` and ``shift_calendar`` tables."""
        return cls(tables.crew_rota, ShiftCalendar.of(tables))

    def due_shifts(self, as_of: datetime, first_date: date | None = None) -> DataFrame:
        """Return the distinct shifts that are due for any line of their plant, with staffing."""
        return self.staff(self.calendar.due_shifts(as_of, first_date))

    def staff(self, shifts_df: DataFrame) -> DataFrame:
        """Return one row per plant and shift in ``shifts_df``, with ``staffing`` and ``crew``.

        ``staffing`` is ``staffed``, ``unstaffed`` or, before a plant's first rota, ``no_rota``.
        """
        shift_date = F.col("shift_date")
        is_effective = (F.col("valid_from") <= shift_date) & (
            F.isnull("until") | (shift_date < F.col("until"))
        )
        cycles_df = self._cycles.withColumnRenamed("plant_id", "rota_plant")
        staffing = (
            F.when(F.isnotnull("crew"), "staffed")
            .when(F.isnotnull("valid_from"), "unstaffed")
            .otherwise("no_rota")
        )
        return (
            shifts_df.select(PLANT_SHIFT_KEY)
            .distinct()
            .join(
                cycles_df,
                (F.col("plant_id") == F.col("rota_plant")) & is_effective,
                "left",
            )
            .withColumn(
                "cycle_day",
                F.datediff(shift_date, "valid_from") % F.col("cycle_days") + 1,
            )
            .join(self._slots, _SLOT_KEY, "left")
            .withColumn("staffing", staffing)
            .select(STAFFED_SHIFT_COLUMNS)
        )

    def handovers(self, as_of: datetime, first_date: date | None = None) -> DataFrame:
        """Return the crew changes at the end of due shifts; a null crew means none is assigned.

        Consecutive shifts worked by the same crew do not produce a handover.
        """
        outgoing_df = self.due_shifts(as_of, first_date).selectExpr(
            "plant_id", "shift_end AS handed_over_at", "crew AS from_crew"
        )
        incoming_df = self.staff(
            self.calendar.running_shifts(outgoing_df, "handed_over_at")
        ).selectExpr("plant_id", "shift_start AS handed_over_at", "crew AS to_crew")
        is_crew_change = ~F.col("from_crew").eqNullSafe(F.col("to_crew"))
        return outgoing_df.join(incoming_df, ["plant_id", "handed_over_at"]).filter(
            is_crew_change
        )


def with_workload(shifts_df: DataFrame) -> DataFrame:
    """Add the crew's ``rest_hours`` before each staffed shift and rolling ``week_hours`` at its end.

    Both use actual shift start and end times, so they reflect pattern and rota changes. The size of
    a crew's window partition is bounded by the calendar, regardless of the number of lines.
    """
    start_hour = hour_number("shift_start")
    end_hour = hour_number("shift_end")
    crew_window = Window.partitionBy("plant_id", "crew").orderBy(end_hour)
    week_window = crew_window.rangeBetween(1 - _HOURS_PER_WEEK, 0)
    hours_before_week = clip_at_zero(
        end_hour - _HOURS_PER_WEEK - F.min(start_hour).over(week_window)
    )
    workload_columns = {
        "rest_hours": start_hour - F.lag(end_hour).over(crew_window),
        "week_hours": F.sum(end_hour - start_hour).over(week_window)
        - hours_before_week,
    }
    return shifts_df.withColumns(
        {
            name: F.when(F.isnotnull("crew"), hours)
            for name, hours in workload_columns.items()
        }
    )


def _find_rota_errors(rota_df: DataFrame) -> DataFrame:
    """Return one row per invalid rota, with its ``plant_id`` and one error message in ``fault``."""
    has_required_fields = F.expr(
        "plant_id IS NOT NULL AND valid_from IS NOT NULL AND cycle_days > 0"
    )
    has_valid_slot = F.expr(
        "crew IS NULL OR cycle_day BETWEEN 1 AND cycle_days AND shift IS NOT NULL"
    )
    row_error = F.coalesce(
        F.when(
            ~has_required_fields.eqNullSafe(True),
            "a rota lacks its plant, date or length of cycle",
        ),
        F.when(
            ~has_valid_slot.eqNullSafe(True),
            "a crew's shift does not lie within the cycle",
        ),
    )
    slot_error = F.when(F.min("crew") < F.max("crew"), "two crews work the same shift")
    rota_error = F.when(
        F.min("cycle_days") < F.max("cycle_days"), "a cycle has two lengths"
    )
    return (
        rota_df.groupBy(*_SLOT_KEY, "cycle_days")
        .agg(F.coalesce(F.min(row_error), slot_error).alias("fault"))
        .groupBy(*_ROTA_KEY)
        .agg(F.coalesce(F.min("fault"), rota_error).alias("fault"))
        .filter(F.isnotnull("fault"))
    )
