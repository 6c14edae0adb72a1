"""Line and time range filters that are pushed down to the plant table scans."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from heapq import nlargest
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.clock import date_literal, timestamp_ntz_literal
from shiftledger.functions.shifts import SHIFT_HOURS, SHIFTS
from shiftledger.sources.run_index import SPAN_DAYS, partition_may_overlap
from shiftledger.sources.schemas import (
    DATA_DATE,
    DATE_SOURCE_COLUMNS,
    LOG_LINE_PREFIX,
    MAX_OPEN_RUN_HOURS,
    SCHEMAS,
)

_DAY = timedelta(days=1)
_SHIFT = timedelta(hours=SHIFT_HOURS)

# Additional ranges in one filter would cost more to plan and evaluate than they save.
_MAX_RANGES = 16

# Maximum offset, in either direction, between a snapshot's timestamp and the end of its hour.
_TIMESTAMP_TOLERANCE = timedelta(minutes=30)


@dataclass(frozen=True)
class Selection:
    """The lines and hours to report on. All fields are optional.

    An hour is selected if it ends in the interval ``(start, end]``. ``line_pattern`` is a SQL LIKE
    pattern: ``%`` matches any sequence of characters and ``_`` matches one.
    """

    start: datetime | None = None
    end: datetime | None = None
    lines: Sequence[str] | None = None
    line_pattern: str | None = None

    @classmethod
    def of_dates(
        cls,
        start_date: date | None,
        end_date: date | None,
        lines: Sequence[str] | None = None,
    ) -> "Selection":
        """Select all shifts from ``start_date`` through ``end_date``, inclusive."""
        return cls(
            start=start_date and datetime.combine(start_date, time()),
            end=end_date and datetime.combine(end_date + _DAY, time()),
            lines=lines,
        )

    @classmethod
    def covering_days(cls, days: Iterable[date]) -> list["Selection"]:
        """Return at most ``_MAX_RANGES`` ranges covering all shifts on the given days."""
        return cls.covering_shifts((day, shift) for day in days for shift in SHIFTS)

    @classmethod
    def covering_shifts(cls, shifts: Iterable[tuple[date, int]]) -> list["Selection"]:
        """Return at most ``_MAX_RANGES`` ranges covering the shifts, split at the largest gaps."""
        starts = sorted(
            {
                datetime.combine(day, time()) + (shift - 1) * _SHIFT
                for day, shift in shifts
            }
        )
        ends = [start + _SHIFT for start in starts]
        gaps = [
            (end, next_start)
            for end, next_start in zip(ends, starts[1:])
            if end < next_start
        ]
        largest_gaps = sorted(
            nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        range_starts = starts[:1] + [next_start for _, next_start in largest_gaps]
        range_ends = [end for end, _ in largest_gaps] + ends[-1:]
        return list(map(cls, range_starts, range_ends))

    @classmethod
    def around(
        cls, min_timestamp: datetime | None, max_timestamp: datetime | None
    ) -> "Selection":
        """Select the hours described by snapshots in the given inclusive timestamp range."""
        return cls(
            start=min_timestamp and min_timestamp - _TIMESTAMP_TOLERANCE,
            end=max_timestamp and max_timestamp + _TIMESTAMP_TOLERANCE,
        )

    def needs(self, table: str, columns: Collection[str] = ()) -> Column:
        """Build a predicate matching the rows of an input table that this selection requires.

        Each condition compares a stored column with a literal, so it can be pushed down to the scan
        or database. Partition filters are added for any partition columns in ``columns``.
        """
        conditions = [
            *self._line_conditions(table),
            *self._time_conditions(table, columns),
        ]
        return reduce(and_, conditions, F.lit(True))

    def _line_conditions(self, table: str) -> Iterator[Column]:
        column, prefix = (
            ("lineid", LOG_LINE_PREFIX) if table == "time_log" else ("line", "")
        )
        if column not in SCHEMAS[table]:
            return
        if self.lines is not None:
            yield F.col(column).isin([prefix + line for line in self.lines])
        if self.line_pattern is not None:
            yield F.col(column).like(prefix + self.line_pattern.replace("\\", "\\\\"))

    def _time_conditions(
        self, table: str, columns: Collection[str]
    ) -> Iterator[Column]:
        if table not in DATE_SOURCE_COLUMNS:
            return
        offset = _TIMESTAMP_TOLERANCE if table == "line_hours" else timedelta()
        start, end = (
            bound and _truncate_to_hour(bound) + offset
            for bound in (self.start, self.end)
        )

        time_col = F.col(DATE_SOURCE_COLUMNS[table])
        is_partitioned = DATA_DATE in columns
        if table == "job_runs" and start:
            # Include a run regardless of how early it started, unless it ended before the range.
            is_recent = time_col >= timestamp_ntz_literal(
                start - timedelta(hours=MAX_OPEN_RUN_HOURS)
            )
            yield (F.col("finish_time") >= timestamp_ntz_literal(start)) | (
                F.isnull("finish_time") & is_recent
            )
            if is_partitioned and SPAN_DAYS in columns:
                yield partition_may_overlap(date_literal(start.date()))
            start = None

        if start:
            yield time_col >= (
                start.date() if table == "time_log" else timestamp_ntz_literal(start)
            )
            if is_partitioned:
                yield F.col(DATA_DATE) >= start.date()
        if end:
            inclusive_end = end - timedelta.resolution
            yield time_col <= (
                inclusive_end.date()
                if table == "time_log"
                else timestamp_ntz_literal(inclusive_end)
            )
            if is_partitioned:
                yield F.col(DATA_DATE) <= inclusive_end.date()


def _truncate_to_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)
