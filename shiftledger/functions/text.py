"""Text helpers for the crew log: normalization, time formatting, event links and HTML."""

import html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.clock import add_seconds, start_of_day

# Crews reference a breakdown event with this URL followed by the event ID.
EVENT_BASE_URL = "https://example.invalid/event/"

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase free text, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def normalize_comment(text: Column | str) -> Column:
    """Lowercase a comment and replace each URL with a period."""
    return F.regexp_replace(F.lower(text), r"https?://\S+", ".")


def words(text: Column | str) -> Column:
    """Tokenize text into distinct words, defined as sequences of Unicode letters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))


def extract_bigrams(text: Column | str) -> Column:
    """Extract the distinct pairs of words separated by one space, in order of appearance."""
    bigram_pattern = r"(?<!\p{L})(?=(\p{L}++ \p{L}++))\p{L}++"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(bigram_pattern), 1))


def format_log_time(day: Column | str, seconds: Column) -> Column:
    """A log time such as ``Monday Jan  8 2024  8:05AM``; null if ``seconds`` is.

    The weekday names the shift's day, so it does not advance for an entry that ends past midnight.
    """
    timestamp = add_seconds(start_of_day(day), seconds)
    date = F.to_date(timestamp)
    hour = F.hour(timestamp)
    return F.concat(
        F.date_format(day, "EEEE "),
        F.monthname(date),
        F.lpad(F.dayofmonth(date), 3, " "),
        F.lpad(F.year(date), 5, " "),
        F.lpad((hour + 11) % 12 + 1, 3, " "),
        F.lit(":"),
        F.lpad(F.minute(timestamp), 2, "0"),
        F.when(hour < 12, "AM").otherwise("PM"),
    )


def _event_url_pattern(base_url: str) -> str:
    """Build a regex for the base URL followed by a complete numeric ID that fits in 64 bits."""
    return re.escape(base_url) + "([0-9]{1,18})(?![0-9])"


def extract_event_ids(text: Column | str, base_url: str) -> Column:
    """Extract the IDs of linked breakdown events, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(_event_url_pattern(base_url)), 1).cast(
        "array<bigint>"
    )


def strip_event_links(text: Column | str, base_url: str) -> Column:
    """Replace each breakdown-event URL with a space."""
    return F.regexp_replace(text, _event_url_pattern(base_url), " ")


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def linkify_events(text: Column | str, base_url: str) -> Column:
    """HTML-escape text and convert each breakdown-event URL to a link that shows the event ID."""
    escaped_url = html.escape(base_url, quote=False).replace('"', _HTML_ENTITIES['"'])
    anchor = '<a href="$0" target="_blank">Event = $1</a>'
    return F.regexp_replace(escape_html(text), _event_url_pattern(escaped_url), anchor)


def render_html_row(cells: Column, start_tag: Column | str = "<tr>") -> Column:
    """Render an HTML table row from an array of already escaped cells; nulls become empty cells."""
    joined_cells = F.array_join(cells, "</td><td>", "")
    return F.concat(
        F.lit(start_tag), F.lit("<td>"), joined_cells, F.lit("</td></tr>\n")
    )
