"""Find the runs that are still in progress at shift handover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import to_clock_seconds, minute_boundaries_between
from shiftledger.functions.shifts import shift_end
from shiftledger.operators.changes import filter_live_runs
from shiftledger.operators.intervals import join_points_to_spans
from shiftledger.sources.run_index import effective_finish_time, prune_runs_by_days
from shiftledger.sources.schemas import MESSAGE_KEY, RUN_KEY
from shiftledger.sources.stored_table import StoredTable


def get_handover_runs(
    runs: StoredTable, shifts: DataFrame, plant_lines: DataFrame
) -> DataFrame:
    """Return the runs in progress at the end of each of the given standard plant shifts."""
    shift_ends = shifts.select(*MESSAGE_KEY).distinct()
    shift_ends = shift_ends.withColumn(
        "handed_over_at", shift_end("shift_date", "shift")
    )
    return find_active_runs(runs, shift_ends, plant_lines).drop("handed_over_at")


def find_active_runs(
    runs: StoredTable, shift_ends: DataFrame, plant_lines: DataFrame
) -> DataFrame:
    """Join each shift end to its plant's runs that began before ``handed_over_at`` and continued.

    ``runs`` is partitioned by start day and duration class, and partitions that cannot overlap a
    shift end are pruned. Exact duplicates are dropped, and an open run is treated as lasting the
    maximum duration allowed for open runs.
    """
    run_intervals = (
        filter_live_runs(
            prune_runs_by_days(
                runs, shift_ends.select(F.to_date("handed_over_at").alias("day"))
            )
        )
        .select(*RUN_KEY, "finish_time", effective_finish_time().alias("until"))
        .distinct()
        .join(plant_lines, "line")
    )
    elapsed_minutes = minute_boundaries_between(
        to_clock_seconds("start_time"), to_clock_seconds("handed_over_at")
    )
    return (
        join_points_to_spans(
            run_intervals,
            shift_ends,
            ["plant_id"],
            "start_time",
            "until",
            "handed_over_at",
        )
        .filter("start_time < handed_over_at")
        .select(
            *shift_ends.columns,
            *RUN_KEY,
            "finish_time",
            elapsed_minutes.alias("minutes_so_far")
        )
    )
