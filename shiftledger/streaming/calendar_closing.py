"""Finalize shifts using each plant's own calendar, which may be corrected retroactively.

The stream tracks only hourly state: whether each hour has a snapshot, its count, and whether it has
timed out. Its state and checkpoint are therefore independent of the calendar. For the days a batch
affects, shifts are recomputed from those hours and compared with their latest logged notice. Each
difference produces a new notice. This single rule closes a shift, revises it after a late snapshot,
withdraws it when it is removed from the calendar, and makes batch replays idempotent.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_clock_seconds,
    day_number,
    end_of_hour,
    timestamp_ntz_literal,
    seconds_between,
)
from shiftledger.functions.numeric import null_to_zero, total
from shiftledger.operators.calendars import WINDOW_COLUMNS, ShiftCalendar
from shiftledger.operators.snapshots import with_hour_end
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.stored_table import Partition, StoredTable, partition_dates
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.closing import CLOSING_TIMEOUT
from shiftledger.streaming.live_table import LiveTable
from shiftledger.streaming.timers import LineTimers

_NOTICE_VALUE_COLUMNS = ("status", "hours", "filled")


class CalendarClosing(LiveTable):
    """Maintain per-line ``hours`` and an append-only log of shift ``notices``.

    Notices are numbered per line and shift window. A notice's status is ``complete``, ``timed_out``
    or ``withdrawn``; withdrawn notices have null metrics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: PlantTables,
        until: datetime,
        timeout_seconds: int = CLOSING_TIMEOUT,
    ):
        """Track the configured lines' shifts that end at or before ``until``."""
        super().__init__(spark, folder)
        self.hours = self._table(
            "hours", day=F.to_date(add_seconds("hour_end", -SECONDS_PER_HOUR))
        )
        self.notices = self._table("notices", shift_date=F.col("shift_date"))
        self._followed = self._table("patterns")
        self._timers = LineTimers(
            spark, f"{folder}/watch", SECONDS_PER_HOUR, timeout_seconds
        )
        self._calendar = ShiftCalendar.of(tables)
        self._plant_lines = tables.plant_lines
        self._until = until

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Reconcile the notice log with the current calendar, then start the query."""
        self._follow_calendar()
        self._timers.watch(self._plant_lines, self._until)
        return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        snapshots_df = with_hour_end(stream_df).select(
            *HOUR_KEY,
            "cnt",
            F.lit(True).alias("present"),
            F.lit(False).alias("timed_out"),
        )
        timer_events_df = self._timers.ticks(stream_df).withColumns(
            {"hour_end": end_of_hour("period_no"), "present": F.lit(False)}
        )
        return snapshots_df.unionByName(
            timer_events_df.drop("period_no"), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint_dataframe(_aggregate_by_hour(batch_df))
        partitions = self.hours.partitions_of(updates_df)
        if partitions or not self.notices.exists():
            self.hours.merge(updates_df, _aggregate_by_hour, partitions, batch_id)
            self._announce(partitions)

    def read(self) -> DataFrame:
        """Return each tracked shift with its current hours and bottles and last logged status."""
        status = F.nullif(F.col("told.status"), F.lit("withdrawn"))
        return (
            self._calendar.due_shifts(self._until)
            .join(self._shifts(self.hours.read()), WINDOW_COLUMNS, "left")
            .join(_get_latest_notices(self.notices.read()), WINDOW_COLUMNS, "left")
            .select(
                *WINDOW_COLUMNS,
                null_to_zero("hours").alias("hours"),
                null_to_zero("filled").alias("filled"),
                F.coalesce(status, F.lit("open")).alias("status"),
            )
        )

    def _follow_calendar(self) -> None:
        """Recompute notices from the earliest date whose shift patterns changed since the last run.

        A change to the ``until`` cutoff also counts. The changed rows are persisted first with a
        null ``edition``, so they are detected again if this run is interrupted, even if the
        calendar is reverted before the next run.
        """
        until = timestamp_ntz_literal(self._until)
        cutoff_df = self._spark.range(1).select(
            F.lit(None), F.to_date(until), to_clock_seconds(until)
        )
        patterns_df = self._calendar.line_patterns().union(cutoff_df)
        if self.hours.exists():
            previous_df = self._followed.read()
            changed_df = patterns_df.subtract(previous_df).union(
                previous_df.subtract(patterns_df)
            )
            (first_changed_date,) = changed_df.agg(F.min("first_date")).first()
            if first_changed_date is None:
                return
            self._followed.append(
                changed_df.withColumn("edition", F.lit(None).cast("long"))
            )
            self._announce(self.hours.partitions_from(first_changed_date))
        self._followed.overwrite(patterns_df)

    def _announce(self, partitions: Collection[Partition]) -> None:
        """Append notices for changed shifts that overlap the given date partitions.

        Such a shift may start on the previous day or end on the next. Notices for shifts ending
        after ``until``, issued by a run with a later cutoff, are left unchanged.
        """
        ordinals = {
            day.toordinal() - offset
            for day in partition_dates(partitions)
            for offset in (0, 1)
        }
        hours_df = _read_date_partitions(
            self.hours, ordinals | {day + 1 for day in ordinals}
        )
        is_affected = (day_number("shift_start") + 1).isin(sorted(ordinals))
        closed_df = (
            self._shifts(hours_df)
            .join(self._plant_lines.select("line", "report_from"), "line")
            .filter(
                is_affected & F.expr("status IS NOT NULL AND shift_date >= report_from")
            )
            .select(*WINDOW_COLUMNS, *_NOTICE_VALUE_COLUMNS)
        )
        empty_df = closed_df.limit(0).withColumn("notice_no", F.lit(0).cast("long"))
        logged_df = (
            _read_date_partitions(self.notices, ordinals)
            if self.notices.exists()
            else empty_df
        )
        new_notices_df = _build_change_notices(
            closed_df, _get_latest_notices(logged_df)
        )
        self.notices.append(
            new_notices_df.filter(
                F.col("shift_end") <= timestamp_ntz_literal(self._until)
            )
        )

    def _shifts(self, hours_df: DataFrame) -> DataFrame:
        """Aggregate hourly rows into calendar shifts. ``status`` is null for open shifts."""
        hours_present = F.count_if("present")
        is_complete = hours_present * SECONDS_PER_HOUR == seconds_between(
            "shift_start", "shift_end"
        )
        is_timed_out = F.bool_or(F.expr("timed_out AND hour_end = shift_end"))
        return (
            self._calendar.place_hours(hours_df)
            .groupBy(*WINDOW_COLUMNS)
            .agg(
                F.when(is_complete, "complete")
                .when(is_timed_out, "timed_out")
                .alias("status"),
                hours_present.alias("hours"),
                total("cnt").alias("filled"),
            )
        )


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per line and hour, keeping the minimum count. Idempotent."""
    return rows.groupBy(*HOUR_KEY).agg(
        F.min("cnt").alias("cnt"),
        F.bool_or("present").alias("present"),
        F.bool_or("timed_out").alias("timed_out"),
    )


def _read_date_partitions(table: StoredTable, ordinals: Collection[int]) -> DataFrame:
    return table.read(
        {
            (day,)
            for (day,) in table.partitions()
            if date.fromisoformat(day).toordinal() in ordinals
        }
    )


def _get_latest_notices(notices_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct("notice_no", *_NOTICE_VALUE_COLUMNS))
    return notices_df.groupBy(*WINDOW_COLUMNS).agg(latest.alias("told"))


def _build_change_notices(
    closed_df: DataFrame, latest_notices_df: DataFrame
) -> DataFrame:
    """Build a new notice for each shift whose values differ from its latest notice."""
    previous_values = F.struct(
        *(F.col("told")[name].alias(name) for name in _NOTICE_VALUE_COLUMNS)
    )
    return (
        closed_df.join(latest_notices_df, WINDOW_COLUMNS, "full")
        .fillna({"status": "withdrawn"})
        .filter(~F.struct(*_NOTICE_VALUE_COLUMNS).eqNullSafe(previous_values))
        .select(
            *WINDOW_COLUMNS,
            (null_to_zero("told.notice_no") + 1).alias("notice_no"),
            *_NOTICE_VALUE_COLUMNS,
        )
    )
