"""Finalize each line's shifts and revise them when late snapshots arrive.

A shift is final once all its hours are present, or once event time is more than a timeout past its
end. Event time is the maximum timestamp across all lines, so shifts on idle lines also close.

Timeouts come from per-line timers; see ``timers``. The sink merges snapshots and timeouts into the
stored shifts and logs the resulting notices.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    snapshot_hour_number,
)
from shiftledger.functions.numeric import null_to_zero, integer_divide
from shiftledger.functions.shifts import (
    SHIFT_HOURS,
    SHIFT_SECONDS,
    shift_columns_from_number,
    shift_end,
)
from shiftledger.operators.scope import due_shifts
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.live_table import LiveTable
from shiftledger.streaming.timers import LineTimers

CLOSING_TIMEOUT = 2 * SECONDS_PER_HOUR


class ShiftClosing(LiveTable):
    """Maintain the current state of ``shifts`` and an append-only log of ``notices``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plant_lines: DataFrame,
        until: datetime,
        timeout_seconds: int = CLOSING_TIMEOUT,
    ):
        """Track the shifts of ``plant_lines`` that end at or before ``until``.

        The cutoff prevents a timestamp with a mistyped year from timing out future shifts. A later
        run can extend the cutoff and add more lines.
        """
        super().__init__(spark, folder)
        self.notices = self._table("notices", shift_date=F.col("shift_date"))
        self.shifts = self._table("shifts", shift_date=F.col("shift_date"))
        self._plant_lines = plant_lines
        self._until = until
        self._timers = LineTimers(
            spark, f"{folder}/watch", SHIFT_SECONDS, timeout_seconds
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Register the tracked shifts with the timers, then start the query."""
        self._timers.watch(self._plant_lines, self._until)
        return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timeouts_df = self._timers.ticks(stream_df).withColumnRenamed(
            "period_no", "shift_no"
        )
        hour_no = snapshot_hour_number("t_stamp")
        snapshots_df = stream_df.select(
            "line",
            integer_divide(hour_no, SHIFT_HOURS).alias("shift_no"),
            (hour_no % SHIFT_HOURS).cast("int").alias("slot"),
            "cnt",
            F.lit(False).alias("timed_out"),
        )
        return snapshots_df.unionByName(timeouts_df, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even on replay, because evaluating it commits the timer state.
        updates_df = checkpoint_dataframe(_aggregate_by_shift(batch_df))
        if self.shifts.has_batch(batch_id):
            return
        partitions = self.shifts.partitions_of(updates_df)
        empty_df = updates_df.limit(0).withColumn("notices", F.lit(0).cast("long"))
        stored_df = self.shifts.read(partitions) if self.shifts.exists() else empty_df
        shifts_df = checkpoint_dataframe(
            _merge_shift_updates(stored_df, updates_df, self._plant_lines, self._until)
        )

        # Commit the shifts last so that a replay reads the same state as the first attempt.
        if not self.notices.has_batch(batch_id):
            notices_df = shifts_df.select("plant_id", *SHIFT_KEY, F.inline("issued"))
            self.notices.replace(
                (), notices_df.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
        self.shifts.replace(partitions, shifts_df.drop("plant_id", "issued"), batch_id)

    def read(self) -> DataFrame:
        """Return each tracked shift with its hours, filled bottles, status and notice count."""
        hours, filled = _shift_totals(F.col("present"), F.col("counts"))
        tracked_df = due_shifts(self._plant_lines, self._until)
        return tracked_df.join(self.shifts.read(), SHIFT_KEY, "left").select(
            "plant_id",
            *SHIFT_KEY,
            hours.alias("hours"),
            filled.alias("filled"),
            _shift_status(hours, F.col("timed_out")).alias("status"),
            null_to_zero("notices").alias("notices"),
        )


def _aggregate_by_shift(batch_df: DataFrame) -> DataFrame:
    """Aggregate per line and shift: hour bitmask, minimum count per hour and timeout flag."""
    slot = F.col("slot")
    min_counts = (F.min(F.when(slot == i, F.col("cnt"))) for i in range(SHIFT_HOURS))
    return (
        batch_df.groupBy("line", "shift_no")
        .agg(
            null_to_zero(F.bit_or(F.expr("shiftleft(1, slot)"))).alias("present"),
            F.array(*min_counts).alias("counts"),
            F.bool_or("timed_out").alias("timed_out"),
        )
        .withColumns(shift_columns_from_number("shift_no"))
        .drop("shift_no")
    )


def _shift_totals(hour_mask: Column, counts: Column) -> tuple[Column, Column]:
    """Return a shift's hour count and filled bottles, both 0 if the shift has no data."""
    filled = sum(null_to_zero(F.get(counts, i)) for i in range(SHIFT_HOURS))
    return F.bit_count(null_to_zero(hour_mask)).cast("long"), filled


def _shift_status(hours: Column, timed_out: Column) -> Column:
    return (
        F.when(hours == SHIFT_HOURS, "complete")
        .when(timed_out, "timed_out")
        .otherwise("open")
    )


def _merge_shift_updates(
    stored_df: DataFrame, updates_df: DataFrame, plant_lines: DataFrame, until: datetime
) -> DataFrame:
    """Merge a batch into the stored shifts, with each shift's new notices in ``issued``.

    A timer fires one batch after the batch that advanced event time. A timeout notice therefore
    uses the pre-batch totals, and snapshots in the same batch can immediately revise it.
    """
    previous_df = stored_df.select(
        *SHIFT_KEY, F.struct("present", "counts", "timed_out").alias("old"), "notices"
    )
    merged_df = previous_df.join(updates_df, SHIFT_KEY, "full").withColumns(
        {
            "present": null_to_zero("old.present").bitwiseOR(null_to_zero("present")),
            "counts": F.coalesce(
                F.zip_with("old.counts", "counts", _least), "old.counts", "counts"
            ),
            "timed_out": F.greatest("old.timed_out", "timed_out"),
        }
    )

    def build_notice(notice_no: Column, hours: Column, filled: Column) -> Column:
        status = _shift_status(hours, F.lit(True))
        fields = {
            "notice_no": notice_no,
            "status": status,
            "hours": hours,
            "filled": filled,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    old_totals = _shift_totals(F.col("old.present"), F.col("old.counts"))
    hours, filled = new_totals = _shift_totals(F.col("present"), F.col("counts"))
    is_reportable = (F.col("shift_date") >= F.col("report_from")).eqNullSafe(True)
    is_tracked = is_reportable & (
        shift_end("shift_date", "shift") <= timestamp_ntz_literal(until)
    )
    emit_timeout = is_tracked & F.col("timed_out") & (null_to_zero("notices") == 0)
    notice_count = null_to_zero("notices") + emit_timeout.cast("long")
    has_changed = (hours != old_totals[0]) | (filled != old_totals[1])
    emit_update = is_tracked & F.when(notice_count > 0, has_changed).otherwise(
        hours == SHIFT_HOURS
    )
    new_notices = F.array(
        F.when(emit_timeout, build_notice(notice_count, *old_totals)),
        F.when(emit_update, build_notice(notice_count + 1, *new_totals)),
    )
    return merged_df.join(plant_lines, "line", "left").select(
        "plant_id",
        *updates_df.columns,
        (notice_count + emit_update.cast("long")).alias("notices"),
        F.array_compact(new_notices).alias("issued"),
    )


def _least(left: Column, right: Column) -> Column:
    return F.least(left, right)
