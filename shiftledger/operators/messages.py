"""Render the report as rows of text cells, HTML messages or size-limited message parts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import as_column, null_to_zero
from shiftledger.functions.shifts import shift_start
from shiftledger.functions.text import escape_html, render_html_row, linkify_events
from shiftledger.operators.packing import pack_texts
from shiftledger.operators.report import (
    GRID_METRICS,
    get_grid_total,
    collect_grid_columns,
)
from shiftledger.operators.timelog import DISPLAY_COLUMNS
from shiftledger.sources.schemas import MESSAGE_KEY, SHIFT_KEY

GRID_SECTION, LOG_SECTION = 1, 2

# Position of the blank grid row that separates the schedule from the recorded minutes below it.
_SPACER_ROW_INDEX = 5

_HEADLINE_CELLS = ("scheduled_bottles", "warehouse_bottles")
_SUBJECT_PREFIX = "Report for Shift: "
_TABLE_START = (
    '<table border="1" style="border-collapse:collapse;white-space:pre-wrap">\n'
)
_TABLE_END = "</table>\n"
_BOLD_ROW_START = '<tr style="font-weight:bold">'


def _as_text(value: Column | str) -> Column:
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def _format_grid_rows() -> Column:
    """Format the nullable :func:`collect_grid_columns` output as one string array per grid row."""
    hours = F.coalesce("hours", F.array())
    totals = F.coalesce("totals", F.array_repeat(F.lit(0), len(GRID_METRICS) - 1))

    def build_row(
        label_cell: Column, hourly_cells: Column, total_cell: Column
    ) -> Column:
        return F.concat(F.array(label_cell), hourly_cells, F.array(total_cell))

    def build_metric_row(name: Column, index: Column) -> Column:
        hourly_cells = F.transform(hours, lambda hour: _as_text(hour["figures"][index]))
        return build_row(name, hourly_cells, _as_text(F.get(totals, index)))

    header = build_row(F.lit("Hours"), hours["label"], F.lit("Sum"))
    metric_rows = F.transform(F.lit(list(GRID_METRICS)), build_metric_row)
    spacer = F.array_repeat(F.lit(""), F.size(hours) + 2)
    return F.array_insert(
        F.array_prepend(metric_rows, header), _SPACER_ROW_INDEX, spacer
    )


def build_report_sections(
    scope: DataFrame,
    cells: DataFrame,
    log: DataFrame,
    key_cols: Sequence[str] = SHIFT_KEY,
) -> DataFrame:
    """Build numbered text rows for each line and shift in ``scope``: the grid, then the log.

    A shift with no reported hours still gets a grid, containing only labels and totals.
    ``key_cols`` is the join key that identifies a line and shift in all three DataFrames.
    """
    grids, logs = _build_grid_and_log_sections(
        scope.select(*key_cols), cells, log, key_cols
    )
    grid_rows = grids.select("*", F.posexplode("grid").alias("index", "cells"))
    return grid_rows.selectExpr(
        *key_cols, "section_no", "index + 1 AS row_no", "cells"
    ).unionByName(logs)


def _build_grid_and_log_sections(
    scope: DataFrame, cells: DataFrame, log: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the full ``grid`` per line and shift, and the ``cells`` per log entry."""
    scope_cols = scope.columns
    grids = scope.join(
        collect_grid_columns(cells, key_cols), list(key_cols), "left"
    ).select(
        *scope_cols,
        F.lit(GRID_SECTION).alias("section_no"),
        _format_grid_rows().alias("grid"),
    )

    # Force a sort-merge join. Spark estimates the size of the scope from the short list of lines
    # it was expanded from, and would otherwise broadcast it.
    logs = log.join(scope.hint("merge"), list(key_cols)).select(
        *scope_cols,
        F.lit(LOG_SECTION).alias("section_no"),
        "row_no",
        F.array(*map(_as_text, DISPLAY_COLUMNS)).alias("cells"),
    )
    return grids, logs


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any part is null."""
    return F.concat(*(F.lit(part) for part in parts))


def _concat_or_empty(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning an empty string if any part is null."""
    return F.coalesce(_concat_text(*parts), F.lit(""))


def _concat_html_in_order(order_col: str) -> Column:
    """Aggregate a group's ``html`` into one string, sorted by a column unique within the group."""
    fragments = F.sort_array(F.collect_list(F.struct(order_col, "html")))
    return F.array_join(fragments["html"], "")


def _render_log_tables(log: DataFrame, event_url: str) -> DataFrame:
    """Return the HTML ``log_table`` and ``log_entries`` count per line and shift with entries."""
    cells = [
        (
            linkify_events(name, event_url)
            if name == "combined_comments"
            else escape_html(name)
        )
        for name in DISPLAY_COLUMNS
    ]
    rows_html = _concat_html_in_order("row_no")
    return (
        log.withColumn("html", render_html_row(F.array(*cells)))
        .groupBy(*SHIFT_KEY)
        .agg(
            F.count("*").alias("log_entries"),
            _concat_text("<br>\n", _TABLE_START, rows_html, _TABLE_END).alias(
                "log_table"
            ),
        )
    )


def line_pages(
    scope: DataFrame, cells: DataFrame, log: DataFrame, event_url: str
) -> DataFrame:
    """Render the ``html`` for each line and shift in ``scope``: heading, grid and any log table."""
    grid_rows = F.transform(
        _format_grid_rows(),
        lambda row, i: render_html_row(
            row, F.when(i == 0, _BOLD_ROW_START).otherwise("<tr>")
        ),
    )
    html = _concat_text(
        "<h3>Line ",
        escape_html("line"),
        ":</h3>\n" + _TABLE_START,
        F.array_join(grid_rows, ""),
        _TABLE_END,
        _concat_or_empty(F.col("log_table")),
    )
    return (
        scope.select("plant_id", *SHIFT_KEY)
        .join(collect_grid_columns(cells), SHIFT_KEY, "left")
        .join(_render_log_tables(log, event_url), SHIFT_KEY, "left")
        .select(
            "plant_id",
            *SHIFT_KEY,
            *(
                null_to_zero(get_grid_total(cell)).alias(cell)
                for cell in _HEADLINE_CELLS
            ),
            null_to_zero("log_entries").alias("log_entries"),
            html.alias("html"),
        )
    )


def build_report_messages(
    pages: DataFrame, scope: DataFrame, plants: DataFrame
) -> DataFrame:
    """Build one message per plant and shift in ``scope`` from the :func:`line_pages` output.

    Only rendered HTML is collected, so a group is never larger than the resulting message. Plant
    settings are joined to the message keys first, to avoid another shuffle of the message bodies.
    """
    plant_settings = scope.select(*MESSAGE_KEY).distinct().join(plants, "plant_id")
    metric_cols = [*_HEADLINE_CELLS, "log_entries"]
    per_plant = pages.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("lines_reported"),
        *(F.sum(name).alias(name) for name in metric_cols),
        _concat_html_in_order("line").alias("pages"),
    )

    start = shift_start("shift_date", "shift").cast("string")
    body = _concat_text(
        "<html><body>\n<p>Production summary for the shift that began ",
        start,
        ".",
        _concat_or_empty(
            ' <a href="', escape_html("page_url"), '">Open the interactive report</a>'
        ),
        "</p>\n",
        F.col("pages"),
        "<p>Please report any figure that looks wrong",
        _concat_or_empty(" to ", escape_html("contact")),
        "</p>\n</body></html>",
    )
    return per_plant.join(plant_settings.hint("shuffle_hash"), MESSAGE_KEY).select(
        *MESSAGE_KEY,
        "recipients",
        _concat_text(_SUBJECT_PREFIX, start).alias("subject"),
        "lines_reported",
        *metric_cols,
        body.alias("body"),
    )


def build_report_rows(
    scope: DataFrame,
    cells: DataFrame,
    log: DataFrame,
    event_url: str,
    key_cols: Sequence[str] = SHIFT_KEY,
) -> DataFrame:
    """Like :func:`build_report_sections`, with ``plant_id`` and a ``text`` array of HTML rows.

    A log entry has one HTML row. A grid has a fixed number, kept in one record with ``row_no`` 1.
    Every HTML row includes its line name, so it is readable in whichever message part it ends up.
    """

    def render_row(escaped_cells: Column) -> Column:
        return _concat_text(
            "<tr><td>",
            F.concat_ws("</td><td>", "line_cell", escaped_cells),
            "</td></tr>",
        )

    labeled_scope = scope.select(
        "plant_id", *key_cols, linkify_events("line", event_url).alias("line_cell")
    )
    grids, logs = _build_grid_and_log_sections(labeled_scope, cells, log, key_cols)
    # Only text entered by crews needs escaping. The grid contains numbers and fixed labels.
    escaped_log_cells = F.transform(
        "cells", lambda cell: linkify_events(cell, event_url)
    )
    grids = grids.withColumns(
        {"row_no": F.lit(1), "text": F.transform("grid", render_row)}
    )
    logs = logs.withColumn("text", F.array(render_row(escaped_log_cells)))
    return grids.drop("grid").unionByName(logs.drop("cells")).drop("line_cell")


def build_report_parts(
    report_rows: DataFrame,
    plants: DataFrame,
    max_bytes: int,
    key_cols: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Pack the :func:`build_report_rows` output into message parts of at most ``max_bytes``.

    Concatenating the bodies in ``part_no`` order gives the full report, so no task has to hold it
    all in memory. ``key_cols`` identifies a plant and shift; a standard shift is assumed unless it
    includes ``shift_start``.
    """
    packed = pack_texts(
        report_rows, key_cols, ["line", "section_no", "row_no"], max_bytes
    )
    start = (
        F.col("shift_start")
        if "shift_start" in key_cols
        else shift_start("shift_date", "shift")
    )
    subject = F.format_string(
        f"{_SUBJECT_PREFIX}%s (%d/%d)", start.cast("string"), "part_no", "parts"
    )
    return (
        packed.dropna(subset=list(key_cols))
        .join(plants, "plant_id")
        .select(
            *key_cols,
            "part_no",
            "parts",
            "recipients",
            subject.alias("subject"),
            F.col("first.line").alias("first_line"),
            F.col("last.line").alias("last_line"),
            F.octet_length("text").cast("long").alias("bytes"),
            F.col("text").alias("body"),
        )
    )
