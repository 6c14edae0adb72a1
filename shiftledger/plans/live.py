"""Streaming queries. Each call processes data added since the last call with the same ``output``.

To run continuously, start the same pipeline classes with a trigger interval.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.clock import SECONDS_PER_MINUTE
from shiftledger.functions.shifts import DEFAULT_BREAKS, Break
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.workspace import new_work_path
from shiftledger.streaming.calendar_closing import CalendarClosing
from shiftledger.streaming.closing import CLOSING_TIMEOUT, ShiftClosing
from shiftledger.streaming.feeds import flag_future_timestamps, read_table_stream
from shiftledger.streaming.labels import PrintSessions, WarehouseHours
from shiftledger.streaming.line_status import LineStatus
from shiftledger.streaming.postings import POSTING_DELAY, WarehouseLedger
from shiftledger.streaming.reconciliation import (
    FillerWarehouseReconciliation,
    union_count_streams,
)
from shiftledger.streaming.reports import ShiftGrids
from shiftledger.streaming.snapshots import BestSnapshots, SnapshotGaps, StoppageAlerts


def stream_warehouse_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Incrementally update hourly warehouse totals per line from the label stream."""
    pipeline = WarehouseHours(spark, output or new_work_path(spark, "warehouse-hours"))
    stream_df = read_table_stream(
        spark, data_dir, "print_log", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_print_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Group each line's incoming labels into sessions of continuous output."""
    pipeline = PrintSessions(spark, output or new_work_path(spark, "print-sessions"))
    stream_df = read_table_stream(
        spark, data_dir, "print_log", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Upsert the best snapshot per line and hour; late real data replaces an all-zero row."""
    pipeline = BestSnapshots(spark, output or new_work_path(spark, "best-snapshots"))
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_snapshot_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Track gaps in each line's snapshot stream that late-arriving data has not filled."""
    pipeline = SnapshotGaps(spark, output or new_work_path(spark, "snapshot-gaps"))
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_stoppage_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Emit one alert whenever a line loses ten minutes or more to faults in consecutive hours."""
    pipeline = StoppageAlerts(spark, output or new_work_path(spark, "stoppage-alerts"))
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_refresh_shift_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    breaks: Sequence[Break] = DEFAULT_BREAKS,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Return the shift grids, refreshing only those affected by new or late-arriving snapshots."""

    def load_tables() -> PlantTables:
        return PlantTables.from_parquet(spark, data_dir).with_breaks(breaks)

    pipeline = ShiftGrids(
        spark, output or new_work_path(spark, "shift-grids"), load_tables, lambda: as_of
    )
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(stream_df)


def stream_filler_warehouse_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Reconcile filled and labelled bottles per line and shift, flagging gaps in either stream."""
    pipeline = FillerWarehouseReconciliation(
        spark, output or new_work_path(spark, "filler-warehouse-match")
    )
    snapshots_df, labels_df = (
        read_table_stream(
            spark, data_dir, table_name, pipeline.folder, files_per_batch, max_file_days
        )
        for table_name in ("line_hours", "print_log")
    )
    return pipeline.catch_up(union_count_streams(snapshots_df, labels_df))


def stream_line_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
) -> DataFrame:
    """Maintain each line's current status from the job run change feed."""
    load_tables = partial(PlantTables.from_parquet, spark, data_dir)
    pipeline = LineStatus(
        spark, output or new_work_path(spark, "line-status"), load_tables
    )
    return pipeline.catch_up(
        read_table_stream(
            spark,
            data_dir,
            "job_run_changes",
            pipeline.folder,
            files_per_batch,
            max_file_days,
        )
    )


def stream_warehouse_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay_minutes: int = POSTING_DELAY // SECONDS_PER_MINUTE,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
    max_lead_hours: int | None = None,
) -> DataFrame:
    """Post each hour's warehouse total once when it closes, and late labels as corrections."""
    pipeline = WarehouseLedger(
        spark,
        output or new_work_path(spark, "ledger"),
        delay_minutes * SECONDS_PER_MINUTE,
    )
    stream_df = read_table_stream(
        spark, data_dir, "print_log", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(
        flag_future_timestamps(stream_df, "man_t_stamp", max_lead_hours)
    )


def stream_shift_closing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    timeout_minutes: int = CLOSING_TIMEOUT // SECONDS_PER_MINUTE,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
    max_lead_hours: int | None = None,
) -> DataFrame:
    """Finalize each shift once it is complete or has timed out, and log every revision."""
    output_dir = output or new_work_path(spark, "shift-closing")
    timeout_seconds = timeout_minutes * SECONDS_PER_MINUTE
    plant_lines_df = PlantTables.from_parquet(spark, data_dir).plant_lines
    pipeline = ShiftClosing(spark, output_dir, plant_lines_df, as_of, timeout_seconds)
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(
        flag_future_timestamps(stream_df, "t_stamp", max_lead_hours)
    )


def plant_calendar_closing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    timeout_minutes: int = CLOSING_TIMEOUT // SECONDS_PER_MINUTE,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    max_file_days: int | None = None,
    max_lead_hours: int | None = None,
) -> DataFrame:
    """Finalize shifts using each plant's calendar, and apply any calendar corrections."""
    output_dir = output or new_work_path(spark, "calendar-closing")
    timeout_seconds = timeout_minutes * SECONDS_PER_MINUTE
    pipeline = CalendarClosing(
        spark,
        output_dir,
        PlantTables.from_parquet(spark, data_dir),
        as_of,
        timeout_seconds,
    )
    stream_df = read_table_stream(
        spark, data_dir, "line_hours", pipeline.folder, files_per_batch, max_file_days
    )
    return pipeline.catch_up(
        flag_future_timestamps(stream_df, "t_stamp", max_lead_hours)
    )
