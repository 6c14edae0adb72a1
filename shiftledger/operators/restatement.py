"""Recompute shift reports after source data is corrected or updated, and diff the results."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import total
from shiftledger.functions.shifts import (
    shift_end,
    shift_columns_from_timestamp,
    shift_start,
)
from shiftledger.operators import skew
from shiftledger.operators.changes import RUN_COLUMNS
from shiftledger.operators.gaps import find_absent_hours, build_zero_snapshots
from shiftledger.operators.hour_assignment import correct_snapshot_timestamps
from shiftledger.operators.hourly import build_reported_hours
from shiftledger.operators.report import (
    build_hourly_cells,
    build_report_cells,
    shift_totals,
    with_targets,
)
from shiftledger.operators.runs import clip_runs, explode_run_shifts
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.snapshots import (
    hourly_counters,
    assign_readings_to_shifts,
    snapshots_to_readings,
    with_hour_end,
)
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.run_index import effective_finish_time
from shiftledger.sources.schemas import RUN_KEY, SHIFT_KEY
from shiftledger.sources.workspace import checkpoint_dataframe


def build_shift_prefilter(
    shifts: DataFrame,
) -> Callable[[DataFrame, Column, Column], DataFrame]:
    """Return a coarse filter that keeps every row whose time interval may overlap ``shifts``.

    A broadcast semi-join drops rows for other lines, and rows outside a line's first to last shift,
    as they are read. If there are too many lines to broadcast, the filter is a no-op, because
    shuffling the raw rows would cost more than it saves.
    """
    line_bounds = build_lookup_table(
        shifts,
        ["line"],
        F.min(shift_start("shift_date", "shift")).alias("opens"),
        F.max(shift_end("shift_date", "shift")).alias("closes"),
    ).withColumnRenamed("line", "shift_line")
    can_broadcast = line_bounds.count() <= skew.BROADCAST_ROWS

    def prefilter(df: DataFrame, start: Column, end: Column) -> DataFrame:
        overlaps = (
            F.expr("line = shift_line")
            & (start < F.col("closes"))
            & (end >= F.col("opens"))
        )
        return (
            df.join(F.broadcast(line_bounds), overlaps, "left_semi")
            if can_broadcast
            else df
        )

    return prefilter


def filter_tables_for_shifts(tables: PlantTables, shifts: DataFrame) -> PlantTables:
    """Prune labels and runs, keeping all rows that ``shifts`` needs and possibly some others."""
    prefilter = build_shift_prefilter(shifts)
    label_timestamp = F.col("man_t_stamp")
    if shifts.count() <= skew.BROADCAST_ROWS:
        labels = tables.print_log.withColumns(
            shift_columns_from_timestamp("man_t_stamp")
        )
        labels = labels.join(F.broadcast(shifts), SHIFT_KEY, "left_semi")
    else:
        labels = prefilter(tables.print_log, label_timestamp, label_timestamp)
    runs = prefilter(tables.job_runs, F.col("start_time"), effective_finish_time())
    return tables.replaced(job_runs=runs, print_log=labels)


def build_cells_for_shifts(
    tables: PlantTables, counters: DataFrame, shifts: DataFrame, as_of: datetime
) -> DataFrame:
    """Build hourly cells from the hourly ``counters`` for the given lines and shifts only."""
    shift_counters = counters.join(shifts, SHIFT_KEY, "left_semi")
    return build_hourly_cells(
        build_reported_hours(tables, as_of, counters=shift_counters)
    )


def find_affected_shifts(tables: PlantTables, run_versions: DataFrame) -> DataFrame:
    """Return the lines and shifts that overlap the existing or any new version of a changed run."""
    old_runs = tables.job_runs.join(
        build_lookup_table(run_versions, RUN_KEY), RUN_KEY, "left_semi"
    )
    all_versions = checkpoint_dataframe(
        old_runs.select(*RUN_COLUMNS).unionByName(run_versions.select(*RUN_COLUMNS))
    )
    clipped_runs = clip_runs(all_versions, with_hour_end(tables.line_hours))
    return explode_run_shifts(clipped_runs).select(*SHIFT_KEY).distinct()


def diff_shift_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the shifts whose hours, target, scheduled setup or off time differ between inputs."""
    metric_cols = ["hours", "scheduled_bottles", "scheduled_setup", "off_time"]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    metric_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in metric_cols
        for side in ("old", "new")
    ]
    return (
        old_totals.select(*SHIFT_KEY, F.struct(*metric_cols).alias("old"))
        .join(
            new_totals.select(*SHIFT_KEY, F.struct(*metric_cols).alias("new")),
            SHIFT_KEY,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .withColumn("change", change_type)
        .selectExpr(*SHIFT_KEY, "change", *metric_exprs)
    )


def compute_backfill_impact(tables: PlantTables, as_of: datetime) -> DataFrame:
    """Return old and new totals for shifts that gain hours when missing snapshots are zero-filled.

    Each hour is computed independently, so a single pass over the union of actual and backfilled
    hours produces both sets of totals.
    """
    zero_snapshots = build_zero_snapshots(
        find_absent_hours(tables.plant_lines, tables.line_hours, as_of)
    )
    actual = hourly_counters(tables.line_hours).withColumn("is_real", F.lit(True))
    backfilled = assign_readings_to_shifts(
        snapshots_to_readings(zero_snapshots)
    ).withColumn("is_real", F.lit(False))

    metrics = {
        "hours": F.lit(1),
        "scheduled_bottles": F.col("scheduled_bottles"),
        "warehouse_bottles": F.col("warehouse"),
        "running_recorded": F.col("running_recorded"),
    }
    sums = [
        total(value).alias(f"{side}_{name}")
        for name, metric in metrics.items()
        for side, value in (("old", F.when(F.col("is_real"), metric)), ("new", metric))
    ]
    return (
        with_targets(
            build_reported_hours(tables, as_of, counters=actual.unionByName(backfilled))
        )
        .groupBy(*SHIFT_KEY)
        .agg(*sums)
        .filter("new_hours > old_hours")
    )


def compute_timestamp_correction_impact(
    tables: PlantTables, as_of: datetime
) -> DataFrame:
    """Return the shifts whose totals change when late snapshots are moved to the correct hour."""
    corrected_tables = tables.replaced(
        line_hours=correct_snapshot_timestamps(tables.line_hours)
    )
    old_totals, new_totals = (
        shift_totals(build_report_cells(t, as_of)) for t in (tables, corrected_tables)
    )
    return diff_shift_totals(old_totals, new_totals)
