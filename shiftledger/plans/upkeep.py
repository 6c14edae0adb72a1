"""Jobs that load, repair and update the stored tables, and the resulting restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.jobs import books, history, load, merge, repair, restate
from shiftledger.operators import restatement
from shiftledger.plans.defaults import AS_OF
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import Source, open_tables
from shiftledger.sources.workspace import new_work_path


def _open_store(spark: SparkSession, output: str | None) -> PlantStore:
    return PlantStore(spark, output or new_work_path(spark, "store"))


def load_plant_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the source tables by date, quarantine invalid rows, and return counts of both."""
    return load.load_tables(open_tables(spark, source), _open_store(spark, output))


def insert_requested_hours(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append an all-zero snapshot for each requested hour that has none."""
    tables = open_tables(spark, source)
    return repair.insert_requested_hours(tables, _open_store(spark, output))


def backfill_missing_hours(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fill gaps in the snapshot table with all-zero snapshots flagged as backfilled."""
    tables = open_tables(spark, source)
    return repair.backfill_missing_hours(tables, _open_store(spark, output), as_of)


def merge_job_run_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the change feed into the stored job runs."""
    return merge.merge_run_changes(
        open_tables(spark, source), _open_store(spark, output)
    )


def job_run_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Record the full version history of each run, including out-of-order changes."""
    output_path = output or new_work_path(spark, "history")
    return history.record_run_changes(open_tables(spark, source), output_path)


def restate_after_job_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update the stored shift totals after run changes and return the shifts that changed."""
    output_path = output or new_work_path(spark, "totals")
    return restate.restate_changed_shifts(
        open_tables(spark, source), output_path, as_of
    )


def restate_after_backfill(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the shifts whose totals change when missing hours are backfilled with zeros."""
    return restatement.compute_backfill_impact(open_tables(spark, source), as_of)


def restate_after_hour_assignment(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the shifts whose totals change when late snapshot timestamps are corrected."""
    return restatement.compute_timestamp_correction_impact(
        open_tables(spark, source), as_of
    )


def close_shift_books(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write cleaned tables and final shift totals that account for every labelled bottle."""
    output_path = output or new_work_path(spark, "books")
    return books.reconcile_shift_totals(open_tables(spark, source), output_path, as_of)
