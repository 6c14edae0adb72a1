"""Keep an outbox in sync with each plant's shift calendar.

The scheduler triggers at fixed times that may not match a plant's shift ends. A trigger therefore
does not identify one shift: it releases all of the plant's completed shifts. Each run diffs those
shifts against the stored ones and processes only the changes. This backfills missed triggers,
ignores duplicate ones, and picks up calendar corrections.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    timestamp_ntz_literal,
)
from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.operators.calendars import (
    LINE_SHIFT_KEY,
    PLANT_SHIFT_KEY,
    ShiftCalendar,
    build_calendar_cells,
    build_calendar_log,
)
from shiftledger.operators.messages import build_report_parts, build_report_rows
from shiftledger.operators.scope import filter_tables_for_lines
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.selection import Selection
from shiftledger.sources.stored_table import StoredTable, partition_dates
from shiftledger.sources.workspace import materialize_as_parquet


class CalendarOutbox:
    """Outbox of calendar shift reports, split into numbered, size-limited parts.

    The table is partitioned by date. Each part stores its report's ``edition``, a hash of the lines
    and breaks it was built for. A report is rebuilt only when that hash or its shift window
    changes, never because of late-arriving data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_bytes: int,
        event_url: str = EVENT_BASE_URL,
    ):
        partition_columns = {"shift_date": F.col("shift_date")}
        self.parts = StoredTable(spark, f"{folder}/calendar-parts", partition_columns)
        self._max_bytes = max_bytes
        self._event_url = event_url

    def catch_up(
        self,
        tables: PlantTables,
        as_of: datetime,
        first_date: date | None = None,
        wait_hours: int = 0,
    ) -> DataFrame:
        """Publish shifts that ended at least ``wait_hours`` before their plant's latest trigger.

        Reports for shifts no longer in the calendar are deleted in the same commit, so an
        interrupted run changes nothing. Triggers after ``as_of`` are ignored, and dates before
        ``first_date`` are neither read nor modified. Returns the stored parts from that date on.
        """
        calendar = ShiftCalendar.of(tables)
        watermarks = _compute_release_watermarks(tables, as_of, wait_hours)
        scope = _filter_released_shifts(
            calendar.due_shifts(as_of, first_date), watermarks
        )
        changes = materialize_as_parquet(
            self._changes(scope, watermarks, first_date), "changed-shifts"
        )
        partitions = self.parts.partitions_of(changes)
        if partitions or not self.parts.exists():
            lines = tables.plant_lines.join(changes, "plant_id", "left_semi")
            filtered_tables = _filter_tables_by_shift_dates(
                filter_tables_for_lines(tables, lines), partition_dates(partitions)
            )
            report_rows = build_report_rows(
                scope.join(changes, PLANT_SHIFT_KEY, "left_semi"),
                build_calendar_cells(filtered_tables, calendar, as_of),
                build_calendar_log(filtered_tables.time_log, calendar),
                self._event_url,
                LINE_SHIFT_KEY,
            )
            parts = build_report_parts(
                report_rows, tables.plants, self._max_bytes, PLANT_SHIFT_KEY
            )
            self.parts.upsert(
                parts.join(changes, PLANT_SHIFT_KEY),
                changes.drop("edition"),
                partitions,
            )
        return self._read(first_date).drop("edition")

    def _read(self, first_date: date | None) -> DataFrame:
        return self.parts.read(
            self.parts.partitions_from(first_date) if first_date else None
        )

    def _changes(
        self, scope: DataFrame, watermarks: DataFrame, first_date: date | None
    ) -> DataFrame:
        """Return new, changed and removed shifts with their target ``edition``, null if removed."""
        edition = F.bit_xor(F.xxhash64("line", "breaks")).alias("edition")
        expected_editions = scope.groupBy(*PLANT_SHIFT_KEY).agg(edition)
        if not self.parts.exists():
            return expected_editions
        first_parts = _filter_released_shifts(
            self._read(first_date).filter("part_no = 1"), watermarks
        )
        stored_editions = first_parts.select(
            *PLANT_SHIFT_KEY, F.col("edition").alias("stored")
        )
        joined_df = expected_editions.join(stored_editions, PLANT_SHIFT_KEY, "full")
        return joined_df.filter("edition IS DISTINCT FROM stored").drop("stored")


def _compute_release_watermarks(
    tables: PlantTables, as_of: datetime, wait_hours: int
) -> DataFrame:
    """Return ``until``, the latest reportable shift end, for each known plant with a trigger."""
    return (
        tables.report_runs.filter(F.col("run_time") <= timestamp_ntz_literal(as_of))
        .groupBy("plant_id")
        .agg(
            add_seconds(F.max("run_time"), -wait_hours * SECONDS_PER_HOUR).alias(
                "until"
            )
        )
        .join(tables.plants, "plant_id", "left_semi")
    )


def _filter_released_shifts(shifts: DataFrame, watermarks: DataFrame) -> DataFrame:
    return (
        shifts.join(watermarks, "plant_id").filter("shift_end <= until").drop("until")
    )


def _filter_tables_by_shift_dates(
    tables: PlantTables, shift_dates: Collection[date]
) -> PlantTables:
    """Filter tables to cover the shifts starting on ``shift_dates``, which may end the next day."""
    covered_dates = [
        day + timedelta(days=offset) for day in shift_dates for offset in (0, 1)
    ]
    return tables.narrowed(*Selection.covering_days(covered_dates))
