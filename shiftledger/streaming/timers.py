"""Event-time timers that detect a line's overdue periods, even if the line sends no data.

The watermark is the latest timestamp from any line. Each watched line has a timer in Spark's state
store, set for its oldest period that has not timed out. The state is three integers per line.
Snapshots advance the watermark but bypass the stateful operator, so none is dropped as late data,
and a hot line that sends a third of them is never shuffled into a single task.

Serializing a key's state to Python costs far more than advancing a timer, and all lines' timers
fire at the same times. Lines are therefore hashed into groups, with one state key per group.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftledger.functions.clock import (
    to_clock_seconds,
    from_clock_seconds,
    start_of_day,
    timestamp_ntz_literal,
)
from shiftledger.functions.numeric import integer_divide
from shiftledger.operators.intervals import explode_range
from shiftledger.sources.files import Folder
from shiftledger.streaming.feeds import is_from_future
from shiftledger.streaming.live_table import to_event_time

_PERIOD_RANGE_SCHEMA = "line string, first_period long, last_period long"
_TIMER_STATE_SCHEMA = "first_period long, next_period long, last_period long"
_MILLIS_PER_SECOND = 1000

# Enough groups to distribute them evenly across the state store partitions.
_GROUPS_PER_PARTITION = 16
_GROUPS_FILE = "_groups"


class LineTimers:
    """Timers for fixed-length periods, such as hours or standard shifts, numbered from 0."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_seconds: int,
        timeout_seconds: int,
    ):
        """A period times out once the watermark is more than ``timeout_seconds`` past its end."""
        if timeout_seconds < 0:
            raise ValueError("a shift cannot time out before it is over")
        self._spark = spark
        self._folder = folder
        self._files = Folder(spark, folder)
        self._period = period_seconds
        self._timeout = timeout_seconds

    def watch(self, plant_lines: DataFrame, until: datetime) -> None:
        """Register timers for each line's periods from its ``report_from`` that end by ``until``.

        Registrations reach the timers through a separate file stream. The ``until`` bound prevents
        a timestamp with a mistyped year from timing out future periods. A later call can extend
        the bound and add lines.
        """
        self._choose_groups()
        first_period, end_period = (
            integer_divide(to_clock_seconds(bound), self._period)
            for bound in (start_of_day("report_from"), timestamp_ntz_literal(until))
        )
        registrations = plant_lines.select(
            "line",
            first_period.alias("first_period"),
            (end_period - 1).alias("last_period"),
        )
        registrations.write.parquet(self._folder, mode="append")

    def ticks(self, snapshots: DataFrame) -> DataFrame:
        """Return a stream of timer events with columns ``line``, ``period_no`` and ``timed_out``.

        A timed-out period is emitted in the micro-batch after the one that advanced the watermark.
        A period that has already started is also emitted on registration, since it may be complete.
        """
        # Round up so that strict comparisons with whole seconds give the same result.
        seconds = to_clock_seconds("t_stamp")
        rounded_up = seconds + (F.col("t_stamp") > from_clock_seconds(seconds)).cast(
            "int"
        )
        valid_snapshots = snapshots.where(~is_from_future(snapshots))
        event_times = valid_snapshots.select(to_event_time(rounded_up).alias("now"))
        registrations = self._spark.readStream.schema(_PERIOD_RANGE_SCHEMA).parquet(
            self._folder
        )
        num_groups = self._groups()
        return (
            event_times.withWatermark("now", "0 seconds")
            .where(F.isnull("now"))
            .unionByName(registrations, allowMissingColumns=True)
            .withColumns(
                {"group": F.pmod(F.xxhash64("line"), num_groups)} if num_groups else {}
            )
            .groupBy("group" if num_groups else "line")
            .applyInPandasWithState(
                _make_line_timer(
                    self._period, self._timeout, is_grouped=bool(num_groups)
                ),
                f"{_PERIOD_RANGE_SCHEMA}, timed_out boolean",
                (
                    f"timers array<struct<line string, {_TIMER_STATE_SCHEMA}>>"
                    if num_groups
                    else _TIMER_STATE_SCHEMA
                ),
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn(
                "period_no", explode_range(F.col("first_period"), F.col("last_period"))
            )
            .select("line", "period_no", "timed_out")
        )

    def _choose_groups(self) -> None:
        """Persist the group count. Like the state partition count, it is fixed on first start."""
        has_registrations = any(
            name.endswith(".parquet") for name in self._files.names(".")
        )
        if not has_registrations and not self._groups():
            num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            self._files.create_text(
                _GROUPS_FILE, str(num_partitions * _GROUPS_PER_PARTITION)
            )

    def _groups(self) -> int | None:
        """Return the group count, or None if the stream started ungrouped and is keyed by line."""
        if not self._files.exists(_GROUPS_FILE):
            return None
        return int(self._files.read_text(_GROUPS_FILE))


def _make_line_timer(
    period_seconds: int, timeout_seconds: int, is_grouped: bool
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state update function as a closure, so executors do not need this package."""

    def iter_period_ranges(
        registrations: Iterable[pd.DataFrame],
    ) -> Iterator[tuple[str | None, int, int]]:
        for pdf in registrations:
            by_line = pdf.groupby("line", dropna=False)
            first_periods = by_line["first_period"].min()
            last_periods = by_line["last_period"].max()
            for line, first, last in zip(
                first_periods.index, first_periods, last_periods
            ):
                yield None if pd.isna(line) else line, int(first), int(last)

    def update_timers(
        key: tuple, registrations: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timers, newly_registered = {}, set()
        if state.exists:
            saved_timers = state.get[0] if is_grouped else [(*key, *state.get)]
            timers = {line: periods for line, *periods in saved_timers}
        for line, earliest, latest in (
            () if state.hasTimedOut else iter_period_ranges(registrations)
        ):
            first, next_period, last = timers.get(line, (None, None, -1))
            if first is None or earliest < first:
                first = next_period = earliest
            timers[line] = first, next_period, max(last, latest)
            newly_registered.add(line)

        watermark_seconds = state.getCurrentWatermarkMs() // _MILLIS_PER_SECOND
        ranges, updated_timers = [], []
        for line, (first, next_period, last) in timers.items():
            last_overdue = min(
                last, (watermark_seconds - timeout_seconds - 1) // period_seconds - 1
            )
            ranges.append((line, next_period, last_overdue, True))
            next_period = max(next_period, last_overdue + 1)
            if line in newly_registered:
                ranges.append(
                    (
                        line,
                        next_period,
                        min(last, watermark_seconds // period_seconds),
                        False,
                    )
                )
            updated_timers.append((line, first, next_period, last))

        state.update((updated_timers,) if is_grouped else updated_timers[0][1:])
        if pending := [
            next_period
            for *_, next_period, last in updated_timers
            if next_period <= last
        ]:
            state.setTimeoutTimestamp(
                ((min(pending) + 1) * period_seconds + timeout_seconds)
                * _MILLIS_PER_SECOND
            )
        yield pd.DataFrame(
            ranges, columns=["line", "first_period", "last_period", "timed_out"]
        )

    return update_timers
