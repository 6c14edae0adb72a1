"""Parse and format the crews' time log of activities and issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import add_seconds, start_of_day
from shiftledger.functions.shifts import SHIFTS
from shiftledger.functions.text import (
    extract_event_ids,
    linkify_events,
    format_log_time,
)
from shiftledger.operators.ordered import with_row_numbers
from shiftledger.sources.schemas import COMMENT_FIELDS, LOG_LINE_PREFIX, SHIFT_KEY

# Entries are sorted by start time; the other columns break ties so the order is deterministic.
LOG_ORDER = [
    "starttime",
    "endtime",
    "prodid",
    "description",
    "hours",
    "combined_comments",
]

DISPLAY_COLUMNS = [
    "prodid",
    "description",
    "duration",
    "start_time",
    "end_time",
    "combined_comments",
]

_SHIFT_IDS = [f"SHIFT-{number}" for number in SHIFTS]


def has_valid_line() -> Column:
    """Return whether a raw log row has a line ID in the log's format, such as ``L8``."""
    return F.col("lineid").startswith(LOG_LINE_PREFIX)


def has_valid_shift() -> Column:
    """Return whether a raw log row has a shift ID in the log's format, such as ``SHIFT-2``."""
    return F.col("shiftid").isin(_SHIFT_IDS)


def parse_shift_number() -> Column:
    """Parse the shift number from a raw log row's ``shiftid``."""
    return F.array_position(F.lit(_SHIFT_IDS), F.col("shiftid")).cast("int")


def logged_minutes() -> Column:
    """Return a raw log row's duration in whole minutes, rounding half away from zero."""
    return F.round(F.col("hours") * 60).try_cast("long")


def logged_timestamp(seconds_column: str) -> Column:
    """Convert ``starttime`` or ``endtime``, in seconds from the raw row's date, to a timestamp."""
    return add_seconds(start_of_day("transdate"), F.col(seconds_column))


def combine_comments() -> Column:
    """Concatenate a raw log row's comment fields into a non-null string."""
    return F.concat_ws("", *COMMENT_FIELDS)


def filter_dated_line_rows(time_log: DataFrame) -> DataFrame:
    """Keep raw rows with a valid line and date, and add ``line`` normalized to match other tables."""
    valid_df = time_log.filter(has_valid_line() & F.isnotnull("transdate"))
    return valid_df.withColumn(
        "line", F.substr("lineid", F.lit(len(LOG_LINE_PREFIX) + 1))
    )


def log_entries(time_log: DataFrame) -> DataFrame:
    """Parse the rows with a valid line, date and shift, adding their duration in whole ``minutes``.

    Row numbers are not assigned here, so aggregations over the log avoid a sort.
    """
    return (
        filter_dated_line_rows(time_log)
        .filter(has_valid_shift())
        .withColumns(
            {
                "shift_date": F.col("transdate"),
                "shift": parse_shift_number(),
                "combined_comments": combine_comments(),
                "minutes": logged_minutes(),
            }
        )
        .select(*SHIFT_KEY, *LOG_ORDER, "minutes")
    )


def with_entry_row_numbers(entries_df: DataFrame) -> DataFrame:
    """Add ``row_no``, each entry's row number within its line and shift."""
    return with_row_numbers(entries_df, SHIFT_KEY, LOG_ORDER, "row_no")


def with_display_columns(
    entries_df: DataFrame, date_column: str = "shift_date"
) -> DataFrame:
    """Add the formatted duration, and the formatted start and end relative to ``date_column``."""
    return entries_df.withColumns(
        {
            "duration": F.col("minutes").cast("string"),
            "start_time": format_log_time(date_column, F.col("starttime")),
            "end_time": format_log_time(date_column, F.col("endtime")),
        }
    )


def shift_time_log(time_log: DataFrame) -> DataFrame:
    """Build the formatted, numbered log for every line and shift."""
    numbered_df = with_entry_row_numbers(log_entries(time_log))
    return with_display_columns(numbered_df).select(
        *SHIFT_KEY, "row_no", *DISPLAY_COLUMNS
    )


def render_event_links(log_df: DataFrame, base_url: str) -> DataFrame:
    """Return the formatted log entries that reference breakdown events, with comments as HTML."""
    event_ids = extract_event_ids("combined_comments", base_url)
    return log_df.filter(F.size(event_ids) > 0).select(
        *SHIFT_KEY,
        "row_no",
        event_ids.alias("event_ids"),
        linkify_events("combined_comments", base_url).alias("comments_html"),
    )
