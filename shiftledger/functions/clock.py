"""Date and time arithmetic in the plant's wall-clock time.

Plant timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``date_format`` would
convert them through the session time zone and shift any that fall in a daylight-saving gap, so this
module uses *clock seconds*: whole seconds since 0001-01-01 00:00. These are never negative, so
integer division is floor division, and subtracting two gives the second boundaries crossed.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.numeric import as_column, integer_divide

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_CLOCK_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone to the value."""
    if value.tzinfo is not None:
        raise ValueError(f"expected plant wall-clock time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def date_literal(value: date) -> Column:
    """Build a date literal. ``lit`` would reject years before 1000."""
    return F.expr(f"DATE '{value.isoformat()}'")


def to_clock_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to clock seconds, truncating fractional seconds."""
    return (as_column(timestamp) - F.expr(_CLOCK_EPOCH_SQL)).cast("long")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert clock seconds to a timestamp."""
    return add_seconds(F.expr(_CLOCK_EPOCH_SQL), seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds, which may be negative, to a timestamp."""
    return as_column(timestamp) + F.expr("INTERVAL '1' SECOND") * seconds


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return as_column(day).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries between two timestamps; negative if ``end`` is earlier."""
    return to_clock_seconds(end) - to_clock_seconds(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def minute_boundaries_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries between two clock seconds: 08:00:59 to 08:01:00 gives 1."""
    return integer_divide(end, SECONDS_PER_MINUTE) - integer_divide(
        start, SECONDS_PER_MINUTE
    )


def hour_number(timestamp: Column | str) -> Column:
    """Return a timestamp's hour number: whole hours since the clock epoch."""
    return integer_divide(to_clock_seconds(timestamp), SECONDS_PER_HOUR)


def end_of_hour(hour_no: Column | str) -> Column:
    """Return the end timestamp for an hour number."""
    return from_clock_seconds((as_column(hour_no) + 1) * SECONDS_PER_HOUR)


def start_hour_of_day(hour_end: Column | str) -> Column:
    """Return the starting hour of day (0 to 23) for the hour that ends at ``hour_end``."""
    return ((hour_number(hour_end) - 1) % (SECONDS_PER_DAY // SECONDS_PER_HOUR)).cast(
        "int"
    )


def snapshot_hour_number(timestamp: Column | str) -> Column:
    """Return the number of the hour whose end is nearest to a snapshot's time, rounding half up."""
    return integer_divide(
        to_clock_seconds(timestamp) - SECONDS_PER_HOUR // 2, SECONDS_PER_HOUR
    )


def round_to_hour(timestamp: Column | str) -> Column:
    """Round a timestamp to the nearest hour, half up."""
    return end_of_hour(snapshot_hour_number(timestamp))


def day_number(timestamp: Column | str) -> Column:
    """Return a timestamp's day number: whole days since the clock epoch."""
    return integer_divide(to_clock_seconds(timestamp), SECONDS_PER_DAY)


def from_day_number(day_no: Column | str) -> Column:
    """Convert a day number to a date."""
    return F.date_add(
        F.to_date(F.expr(_CLOCK_EPOCH_SQL)), as_column(day_no).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
