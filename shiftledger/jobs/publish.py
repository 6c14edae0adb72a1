"""Publish messages for completed shifts to an outbox table. A separate mailer sends them."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import timestamp_ntz_literal
from shiftledger.functions.shifts import shift_end
from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.operators.messages import (
    line_pages,
    build_report_messages,
    build_report_parts,
    build_report_rows,
)
from shiftledger.operators.report import build_report_cells
from shiftledger.operators.scope import (
    LOOKBACK_HOURS,
    count_requests,
    due_shifts,
    filter_tables_for_lines,
    build_shift_requests,
)
from shiftledger.operators.timelog import shift_time_log
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import MESSAGE_KEY
from shiftledger.sources.selection import Selection
from shiftledger.sources.stored_table import Partition, StoredTable, partition_dates


class Outbox:
    """Outbox with one message per plant and shift, partitioned by shift date and shift."""

    def __init__(
        self, spark: SparkSession, folder: str, event_url: str = EVENT_BASE_URL
    ):
        date_partitioning = {"shift_date": F.col("shift_date")}
        self.messages = StoredTable(
            spark, f"{folder}/outbox", date_partitioning | {"shift": F.col("shift")}
        )
        self._answered = StoredTable(spark, f"{folder}/firings", date_partitioning)
        self._pending = StoredTable(spark, f"{folder}/pending")
        self._event_url = event_url

    def publish(
        self,
        tables: PlantTables,
        as_of: datetime,
        first_date: date | None = None,
        last_date: date | None = None,
        shift: int | None = None,
    ) -> DataFrame:
        """Publish the selected shifts (all by default), overwriting their existing messages.

        Returns the messages for those shifts, read back from the outbox.
        """
        scope = due_shifts(tables.plant_lines, as_of, first_date, last_date)
        if shift is not None:
            scope = scope.filter(F.col("shift") == shift)
        partitions = self.messages.partitions_of(scope)
        self.messages.replace(
            partitions, self._render(tables, scope, partitions, as_of)
        )
        return self.messages.read(partitions)

    def answer_firings(
        self, tables: PlantTables, as_of: datetime, lookback_hours: int = LOOKBACK_HOURS
    ) -> DataFrame:
        """Publish messages for scheduler triggers that have not been processed yet.

        Returns every message requested so far, with its trigger count and latest trigger time.
        New triggers are recorded as pending and marked as processed only after their messages are
        stored, so the next run resumes any work left by an interrupted one.
        """
        self._pending.overwrite(self._unanswered(tables, as_of, lookback_hours))
        pending = self._pending.read()
        partitions = self.messages.partitions_of(pending)
        if partitions or not self._answered.exists():
            first_date, last_date = (
                agg_func(partition_dates(partitions), default=None)
                for agg_func in (min, max)
            )
            due_shifts_df = due_shifts(tables.plant_lines, as_of, first_date, last_date)
            scope = due_shifts_df.join(pending, MESSAGE_KEY, "left_semi")
            lines = tables.plant_lines.join(pending, "plant_id", "left_semi")
            messages = self._render(
                filter_tables_for_lines(tables, lines), scope, partitions, as_of
            )
            self.messages.upsert(messages, pending.select(*MESSAGE_KEY), partitions)
            self._answered.merge(
                pending, DataFrame.distinct, {partition[:1] for partition in partitions}
            )

        request_counts = count_requests(self._answered.read()).drop("first_run_time")
        return request_counts.join(self.messages.read(), MESSAGE_KEY)

    def _unanswered(
        self, tables: PlantTables, as_of: datetime, lookback_hours: int
    ) -> DataFrame:
        """Return the triggers to process now, reading processed ones only for matching dates."""
        requests = build_shift_requests(tables.report_runs, lookback_hours)
        if self._pending.exists():
            requests = requests.unionByName(self._pending.read()).distinct()
        if self._answered.exists():
            processed_requests = self._answered.read(
                self._answered.partitions_of(requests)
            )
            requests = requests.join(processed_requests, requests.columns, "left_anti")
        return _filter_reportable_requests(requests, tables, as_of)

    def _render(
        self,
        tables: PlantTables,
        scope: DataFrame,
        partitions: set[Partition],
        as_of: datetime,
    ) -> DataFrame:
        """Render the messages for ``scope``, reading source data only for its shifts."""
        pages = line_pages(
            scope, *_build_report_inputs(tables, partitions, as_of), self._event_url
        )
        return build_report_messages(pages, scope, tables.plants)


class MultipartOutbox:
    """Outbox of plant reports in numbered, size-limited parts, partitioned by date and shift."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_bytes: int,
        event_url: str = EVENT_BASE_URL,
    ):
        partition_columns = {"shift_date": F.col("shift_date"), "shift": F.col("shift")}
        self.parts = StoredTable(spark, f"{folder}/parts", partition_columns)
        self._max_bytes = max_bytes
        self._event_url = event_url

    def publish(
        self,
        tables: PlantTables,
        as_of: datetime,
        first_date: date | None = None,
        last_date: date | None = None,
        shift: int | None = None,
        plant_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Publish the selected plants' shifts (all by default) and return their stored parts.

        All existing parts of those reports are deleted in the same commit, even if a report now has
        fewer parts. Parts for other plants and shifts are unchanged.
        """
        plant_filter = (
            F.lit(True)
            if plant_ids is None
            else F.col("plant_id").isin(list(plant_ids))
        )
        lines = tables.plant_lines.filter(plant_filter).join(
            tables.plants, "plant_id", "left_semi"
        )
        scope = due_shifts(lines, as_of, first_date, last_date)
        if shift is not None:
            scope = scope.filter(F.col("shift") == shift)
        if plant_ids is not None:
            tables = filter_tables_for_lines(tables, lines)

        partitions = self.parts.partitions_of(scope)
        report_rows = build_report_rows(
            scope, *_build_report_inputs(tables, partitions, as_of), self._event_url
        )
        parts = build_report_parts(report_rows, tables.plants, self._max_bytes)
        self.parts.upsert(parts, scope.select(*MESSAGE_KEY).distinct(), partitions)
        return self.parts.read(partitions).filter(plant_filter)


def _build_report_inputs(
    tables: PlantTables, partitions: set[Partition], as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    shifts = [(date.fromisoformat(day), int(shift)) for day, shift in partitions]
    tables = tables.narrowed(*Selection.covering_shifts(shifts))
    return build_report_cells(tables, as_of), shift_time_log(tables.time_log)


def _filter_reportable_requests(
    requests: DataFrame, tables: PlantTables, as_of: datetime
) -> DataFrame:
    """Keep requests for completed shifts of known plants that had a reporting line by that date."""
    report_start_dates = (
        tables.plant_lines.groupBy("plant_id")
        .agg(F.min("report_from").alias("since"))
        .join(tables.plants, "plant_id", "left_semi")
    )
    has_ended = shift_end("shift_date", "shift") <= timestamp_ntz_literal(as_of)
    return (
        requests.filter(has_ended)
        .join(report_start_dates, "plant_id")
        .filter("shift_date >= since")
        .drop("since")
    )
