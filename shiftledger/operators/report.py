"""Build the shift report: rounded hourly cells with bottle targets, shift totals and the grid."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.allocation import REPORT_RULE, AllocationRule
from shiftledger.functions.numeric import (
    clip_at_zero,
    null_to_zero,
    round_half_away_from_zero,
    total,
)
from shiftledger.functions.shifts import SHIFT_HOURS
from shiftledger.operators.hourly import build_reported_hours
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import SHIFT_KEY

# Maps each grid row label, in display order, to its hourly cell column.
GRID_METRICS = {
    "Scheduled Bottles": "scheduled_bottles",
    "Warehouse Bottles": "warehouse_bottles",
    "Scheduled Setup Time": "scheduled_setup",
    "Setup Recorded": "setup_recorded",
    "Break Recorded": "break_recorded",
    "Stopped Recorded": "stopped_recorded",
    "Running Recorded": "running_recorded",
    "Total Time": "total_time",
    "Runout": "runout",
    "Off Time": "off_time",
    "Avg Scheduled BPM": "scheduled_bpm",
}

# Maps each rounded cell column to its unrounded source column.
_ROUNDED_CELLS = {
    "scheduled_setup": "time_sch_setup",
    "setup_recorded": "time_setup",
    "break_recorded": "time_break",
    "stopped_recorded": "time_stp",
    "running_recorded": "running",
    "runout": "time_ro",
    "scheduled_bpm": "sch_bottles_per_minute",
}

_CELL_COLUMNS = [
    "scheduled_bottles",
    "warehouse_bottles",
    "filler_bottles",
    "scheduled_setup",
    "setup_recorded",
    "break_recorded",
    "stopped_recorded",
    "running_recorded",
    "total_time",
    "runout",
    "off_time",
    "off_net_of_break",
    "scheduled_bpm",
    "filler_bpm",
]
TOTALLED_CELLS = [
    name for name in _CELL_COLUMNS if name not in ("off_net_of_break", "scheduled_bpm")
]


def with_targets(hours: DataFrame) -> DataFrame:
    """Add the rounded minutes, rounded rate and ``scheduled_bottles`` target to each planned hour.

    The target is computed from the rounded values so that readers can verify it against the
    printed grid. If it is negative, break time is added back, since off time and scheduled setup
    may both have counted it already.
    """
    rounded_cols = {
        name: round_half_away_from_zero(source)
        for name, source in _ROUNDED_CELLS.items()
    }
    target_minutes = F.expr(
        "running_recorded + stopped_recorded + setup_recorded - scheduled_setup - off_time"
    )
    target = F.col("scheduled_bpm") * target_minutes
    target_with_break = F.col("scheduled_bpm") * (
        target_minutes + F.col("break_recorded")
    )
    return hours.withColumns(
        {**rounded_cols, "off_time": F.col("off_minutes")}
    ).withColumn(
        "scheduled_bottles",
        F.when(target >= 0, target).when(
            target_with_break.isNotNull(), clip_at_zero(target_with_break)
        ),
    )


def build_hourly_cells(hours: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the integer report metrics for each reported hour, plus any ``extra_cols``."""
    hour, off_time = F.col("hour"), F.col("off_time")
    row_number = F.row_number().over(Window.partitionBy(*SHIFT_KEY).orderBy("hour_end"))
    truncated_break = F.col("time_break").cast("long")
    cells = with_targets(hours).withColumns(
        {
            "hour_index": row_number - 1,
            "label": F.concat_ws("-", hour, hour + 1),
            "warehouse_bottles": F.col("warehouse"),
            "filler_bottles": F.col("cnt"),
            "total_time": F.lit(60).cast("long"),
            "off_net_of_break": F.when(off_time == 0, 0).otherwise(
                off_time - truncated_break
            ),
            "filler_bpm": null_to_zero(round_half_away_from_zero("actual_rate")),
        }
    )
    return cells.select(
        *SHIFT_KEY, "hour_end", "hour_index", "label", *_CELL_COLUMNS, *extra_cols
    )


def build_report_cells(
    tables: PlantTables, as_of: datetime, rule: AllocationRule = REPORT_RULE
) -> DataFrame:
    """Build the hourly cells for every line and shift from the plant tables."""
    return build_hourly_cells(build_reported_hours(tables, as_of, rule))


def shift_totals(cells: DataFrame) -> DataFrame:
    """Sum the already rounded hourly cells into one row per line and shift."""
    sums = [total(name).alias(name) for name in TOTALLED_CELLS]
    return cells.groupBy(*SHIFT_KEY).agg(F.count("*").alias("hours"), *sums)


def collect_grid_columns(
    cells: DataFrame, key_cols: Sequence[str] = SHIFT_KEY
) -> DataFrame:
    """Collect each line and shift's ``hours`` (at most one day's worth) and ``totals`` as arrays.

    Each hour has a ``label`` and a ``figures`` array. ``figures`` and ``totals`` follow the order
    of ``GRID_METRICS``; ``totals`` omits the last metric, the rate. The input is repartitioned
    first because a shift's hours are in different partitions, so map-side aggregation would only
    produce single-element lists.
    """
    metric_cols = GRID_METRICS.values()
    hour_struct = F.struct("hour_end", "label", F.array(*metric_cols).alias("figures"))
    totals = F.array(*(total(name) for name in metric_cols if name in TOTALLED_CELLS))
    return (
        cells.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(hour_struct)).alias("hours"),
            totals.alias("totals"),
        )
    )


def get_grid_total(metric_col: str) -> Column:
    """Return one metric's total from the output of :func:`collect_grid_columns`."""
    return F.get("totals", list(GRID_METRICS.values()).index(metric_col))


def build_shift_grid(cells: DataFrame) -> DataFrame:
    """Build one row per shift and metric, with reported hours in ``h0`` to ``h7`` and a total."""
    hour_exprs = [
        f"get(get(hours, {i}).figures, row) AS h{i}" for i in range(SHIFT_HOURS)
    ]
    return (
        collect_grid_columns(cells)
        .select("*", F.posexplode(F.lit(list(GRID_METRICS))).alias("row", "metric"))
        .selectExpr(
            *SHIFT_KEY,
            "row + 1 AS row_no",
            "metric",
            *hour_exprs,
            "get(totals, row) AS total",
        )
    )
