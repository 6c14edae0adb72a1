"""The shift calendar and the setup delays caused by its breaks."""

from collections.abc import Iterable, Sequence
from datetime import time
from functools import reduce
from itertools import accumulate, zip_longest
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    from_day_number,
    hour_number,
    start_of_day,
    minute_boundaries_between,
)
from shiftledger.functions.numeric import as_column, clip_at_zero, integer_divide

SHIFTS = (1, 2, 3)
SHIFT_HOURS = 8
SHIFT_SECONDS = SHIFT_HOURS * SECONDS_PER_HOUR


class Break(NamedTuple):
    """A daily recurring break and the shift whose report accounts for it."""

    shift: int
    at: time
    minutes: int

    @classmethod
    def parse(cls, text: str) -> "Break":
        """Parse a break from its start time and duration in minutes, such as ``03:30+20``.

        The shift defaults to the one the break starts in. A prefix overrides it: ``2@00:00+0``.
        """
        shift, _, timing = text.rpartition("@")
        start, minutes = timing.split("+")
        start_time = time.fromisoformat(start)
        return cls(
            int(shift or start_time.hour // SHIFT_HOURS + 1), start_time, int(minutes)
        )

    @property
    def start(self) -> int:
        """Seconds from midnight to the start of the break."""
        return self.at.hour * SECONDS_PER_HOUR + self.at.minute * SECONDS_PER_MINUTE

    @property
    def seconds(self) -> int:
        """Duration of the break in seconds."""
        return self.minutes * SECONDS_PER_MINUTE

    @property
    def end(self) -> int:
        """Seconds from midnight to the end of the break."""
        return self.start + self.seconds


# The plants' break calendar in chronological order, with two breaks per shift.
DEFAULT_BREAKS = (
    Break(1, time(3, 30), 20),
    Break(1, time(6, 0), 10),
    Break(2, time(10, 0), 10),
    Break(2, time(12, 30), 20),
    Break(3, time(19, 30), 20),
    Break(3, time(22, 0), 10),
)


def build_break_calendar(breaks: Iterable[Break]) -> tuple[Break, ...]:
    """Validate breaks and return them in the given order.

    Breaks may have zero length, overlap, fall outside their shift or cross midnight. Order
    matters: if a setup overlaps several breaks, the report counts the first one listed.
    """
    calendar = tuple(breaks)
    for brk in calendar:
        if brk.shift not in SHIFTS or brk.minutes < 0:
            raise ValueError(
                f"{brk} needs a shift from {SHIFTS} and a length of 0 or more"
            )
    return calendar


def merge_daily_breaks(breaks: Sequence[Break]) -> list[range]:
    """Merge breaks into sorted, disjoint ranges of seconds since midnight."""
    intervals = [(brk.start, min(brk.end, SECONDS_PER_DAY)) for brk in breaks]
    intervals += [
        (0, min(brk.end - SECONDS_PER_DAY, SECONDS_PER_DAY)) for brk in breaks
    ]
    merged: list[range] = []
    for start, end in sorted(
        interval for interval in intervals if interval[0] < interval[1]
    ):
        if merged and start <= merged[-1].stop:
            previous = merged.pop()
            start = previous.start
            end = max(end, previous.stop)
        merged.append(range(start, end))
    return merged


def shift_columns_from_number(shift_no: Column | str) -> dict[str, Column]:
    """Return ``shift_date`` and ``shift`` for a sequential shift number, for ``withColumns``."""
    return {
        "shift_date": from_day_number(integer_divide(shift_no, len(SHIFTS))),
        "shift": (as_column(shift_no) % len(SHIFTS) + 1).cast("int"),
    }


def shift_columns_from_timestamp(timestamp: Column | str) -> dict[str, Column]:
    """Return ``shift_date`` and ``shift`` for a timestamp."""
    return shift_columns_from_number(
        integer_divide(hour_number(timestamp), SHIFT_HOURS)
    )


def shift_columns_from_hour_end(hour_end: Column | str) -> dict[str, Column]:
    """Return ``shift_date`` and ``shift`` for an hour, which belongs to the shift it starts in."""
    return shift_columns_from_number(
        integer_divide(hour_number(hour_end) - 1, SHIFT_HOURS)
    )


def shift_start(shift_date: Column | str, shift: Column | str) -> Column:
    """Return the inclusive start timestamp of a shift."""
    return add_seconds(start_of_day(shift_date), (as_column(shift) - 1) * SHIFT_SECONDS)


def shift_end(shift_date: Column | str, shift: Column | str) -> Column:
    """Return the exclusive end timestamp of a shift; the next midnight for the day's last shift."""
    return add_seconds(start_of_day(shift_date), as_column(shift) * SHIFT_SECONDS)


def shift_breaks(shift: Column, breaks: Sequence[Break]) -> list[tuple[Column, Column]]:
    """Return a shift's breaks in listed order, as (start in seconds since midnight, minutes).

    Shifts with fewer breaks than others are padded with null pairs.
    """
    by_shift = [[brk for brk in breaks if brk.shift == number] for number in SHIFTS]
    return [
        (
            F.element_at(F.lit([brk and brk.start for brk in nth_breaks]), shift),
            F.element_at(F.lit([brk and brk.minutes for brk in nth_breaks]), shift),
        )
        for nth_breaks in zip_longest(*by_shift)
    ]


def break_allowance_seconds(hour_of_day: Column, breaks: Sequence[Break]) -> Column:
    """Return the scheduled break seconds in the hour starting at ``hour_of_day``."""
    intervals = merge_daily_breaks(breaks)
    by_hour = [
        sum(
            max(
                min(interval.stop, start + SECONDS_PER_HOUR)
                - max(interval.start, start),
                0,
            )
            for interval in intervals
        )
        for start in range(0, SECONDS_PER_DAY, SECONDS_PER_HOUR)
    ]
    return F.lit(by_hour)[hour_of_day]


def first_break_delay(
    start: Column,
    has_fraction: Column,
    setup_seconds: Column,
    shift_no: Column,
    breaks: Sequence[Break],
) -> Column:
    """Return the minutes by which the report delays the end of a setup for a break.

    At most one break counts, and it must belong to shift ``shift_no``. A break that starts during
    the setup adds its duration; otherwise, one that ends during the setup adds the time until it
    ends. ``start`` is in clock seconds; ``has_fraction`` indicates that the actual start has
    fractional seconds, and so falls after any break boundary in that same second.
    """
    lower_bound = start + has_fraction.cast("int")
    upper_bound = start + setup_seconds
    day_start = integer_divide(shift_no, len(SHIFTS)) * SECONDS_PER_DAY
    shift = shift_columns_from_number(shift_no)["shift"]

    start_delays, end_delays = [], []
    for offset, minutes in shift_breaks(shift, breaks):
        break_start = day_start + offset
        break_end = break_start + minutes * SECONDS_PER_MINUTE
        start_delays.append(
            F.when(break_start.between(lower_bound, upper_bound), minutes)
        )
        end_delays.append(
            F.when(
                break_end.between(lower_bound, upper_bound),
                minute_boundaries_between(start, break_end),
            )
        )
    return F.coalesce(*start_delays, *end_delays, F.lit(0))


def first_break_delay_from_array(
    start: Column, has_fraction: Column, setup_seconds: Column, breaks: Column
) -> Column:
    """Compute :func:`first_break_delay` for an array of ``begins, ends`` clock-second structs."""
    lower_bound = start + has_fraction.cast("int")
    upper_bound = start + setup_seconds

    def find_first_break(boundary: str) -> Column:
        return F.get(
            F.filter(
                breaks, lambda brk: brk[boundary].between(lower_bound, upper_bound)
            ),
            0,
        )

    starting_break = find_first_break("begins")
    ending_break = find_first_break("ends")
    return F.coalesce(
        minute_boundaries_between(starting_break["begins"], starting_break["ends"]),
        minute_boundaries_between(start, ending_break["ends"]),
        F.lit(0),
    )


def count_completed_breaks(clock_seconds: Column, breaks: Sequence[Break]) -> Column:
    """Return the cumulative count of nonzero-length breaks that have ended by ``clock_seconds``."""
    end_offsets = [brk.end % SECONDS_PER_DAY for brk in breaks if brk.minutes]
    completed_today = sum(
        (clock_seconds % SECONDS_PER_DAY >= end).cast("int") for end in end_offsets
    )
    return (
        integer_divide(clock_seconds, SECONDS_PER_DAY) * len(end_offsets)
        + completed_today
    )


def is_in_break(clock_seconds: Column, breaks: Sequence[Break]) -> Column:
    """Return whether ``clock_seconds`` falls within a break."""
    conditions = (
        (clock_seconds % SECONDS_PER_DAY).between(interval[0], interval[-1])
        for interval in merge_daily_breaks(breaks)
    )
    return reduce(or_, conditions, F.lit(False))


def to_work_clock(clock_seconds: Column, breaks: Sequence[Break]) -> Column:
    """Convert clock seconds to the work clock: cumulative seconds excluding breaks.

    On the work clock, adding a duration that spans any number of breaks or days is plain addition.
    """
    intervals = merge_daily_breaks(breaks)
    second_of_day = clock_seconds % SECONDS_PER_DAY
    break_seconds = sum(
        F.least(clip_at_zero(second_of_day - interval.start), F.lit(len(interval)))
        for interval in intervals
    )
    return (
        integer_divide(clock_seconds, SECONDS_PER_DAY)
        * _work_seconds_per_day(intervals)
        + second_of_day
        - break_seconds
    )


def from_work_clock(work_seconds: Column, breaks: Sequence[Break]) -> Column:
    """Convert work-clock seconds back to clock seconds."""
    intervals = merge_daily_breaks(breaks)
    work_offset = work_seconds % _work_seconds_per_day(intervals)
    break_seconds = sum(
        F.when(
            work_offset >= interval.start - prior_break_seconds, len(interval)
        ).otherwise(0)
        for interval, prior_break_seconds in zip(
            intervals, accumulate(map(len, intervals), initial=0)
        )
    )
    return (
        integer_divide(work_seconds, _work_seconds_per_day(intervals)) * SECONDS_PER_DAY
        + work_offset
        + break_seconds
    )


def _work_seconds_per_day(break_intervals: Sequence[range]) -> int:
    if (seconds := SECONDS_PER_DAY - sum(map(len, break_intervals))) == 0:
        raise ValueError("the breaks leave no time to work")
    return seconds
