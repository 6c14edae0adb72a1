"""Restate stored shift totals after runs are closed, corrected or deleted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators import restatement
from shiftledger.operators.changes import (
    upsert_versions,
    changes_to_versions,
    filter_live_runs,
    newest_versions,
)
from shiftledger.operators.report import build_report_cells, shift_totals
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.snapshots import hourly_counters
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import RUN_KEY
from shiftledger.sources.selection import Selection
from shiftledger.sources.stored_table import StoredTable, partition_dates
from shiftledger.sources.workspace import checkpoint_dataframe


def get_shift_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the shift totals table in an output folder."""
    return StoredTable(
        spark, f"{folder}/shift_totals", {"shift_date": F.col("shift_date")}
    )


def restate_changed_shifts(
    tables: PlantTables, folder: str, as_of: datetime
) -> DataFrame:
    """Update the stored totals for a batch of run changes and return the shifts that it changes.

    The result compares ``tables`` with and without the batch, so a rerun returns the same diff.
    The stored totals are initialized from ``tables`` if missing and reflect every batch so far. The
    latest version of each changed run is stored alongside them, so batches may arrive out of order.
    """
    spark = tables.job_runs.sparkSession
    totals_table = get_shift_totals_table(spark, folder)
    versions_table = StoredTable(
        spark, f"{folder}/run_versions", {"day": F.to_date("start_time")}
    )
    batch_versions = changes_to_versions(tables.job_run_changes)
    all_versions = (
        batch_versions.unionByName(versions_table.read().drop("day"))
        if versions_table.exists()
        else batch_versions
    )

    affected_versions = all_versions.join(
        build_lookup_table(batch_versions, RUN_KEY), RUN_KEY, "left_semi"
    )
    affected_shifts = checkpoint_dataframe(
        restatement.find_affected_shifts(tables, affected_versions)
    )
    partitions = totals_table.partitions_of(affected_shifts)

    def compute_totals(job_runs: DataFrame) -> DataFrame:
        day_tables = tables.replaced(job_runs=job_runs).narrowed(
            *Selection.covering_days(partition_dates(partitions))
        )
        shift_tables = restatement.filter_tables_for_shifts(day_tables, affected_shifts)
        counters = hourly_counters(day_tables.line_hours)
        return shift_totals(
            restatement.build_cells_for_shifts(
                shift_tables, counters, affected_shifts, as_of
            )
        )

    if not totals_table.exists():
        totals_table.overwrite(shift_totals(build_report_cells(tables, as_of)))
    batch_totals = latest_totals = checkpoint_dataframe(
        compute_totals(
            filter_live_runs(upsert_versions(tables.job_runs, batch_versions))
        )
    )
    if all_versions is not batch_versions:
        latest_totals = compute_totals(
            filter_live_runs(upsert_versions(tables.job_runs, all_versions))
        )

    # Write totals first: a retry needs the old versions to find the shifts their runs overlapped.
    totals_table.upsert(latest_totals, affected_shifts, partitions)
    versions_table.merge(batch_versions, newest_versions)
    return restatement.diff_shift_totals(compute_totals(tables.job_runs), batch_totals)
