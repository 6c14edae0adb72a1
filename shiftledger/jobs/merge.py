"""Merge the run change feed into the working copy of the runs table."""

from pyspark.sql import DataFrame

from shiftledger.operators.changes import (
    upsert_versions,
    changes_to_versions,
    filter_live_runs,
)
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import PlantTables


def merge_run_changes(source: PlantTables, store: PlantStore) -> DataFrame:
    """Apply a batch of changes and return the merged runs table.

    Only the start-date partitions of changed runs are rewritten, in a single commit. Batches can
    arrive out of order and be replayed safely. All duration classes of an affected day are
    rewritten, because a new finish time can move a run from one class to another.
    """
    incoming_versions = changes_to_versions(source.job_run_changes)
    runs = store.working_copy("job_runs", source)
    affected_days = {day for day, _ in runs.partitions_of(incoming_versions)}
    affected_partitions = {
        partition for partition in runs.partitions() if partition[0] in affected_days
    }
    runs.replace(
        affected_partitions,
        upsert_versions(runs.read(affected_partitions), incoming_versions),
    )
    return filter_live_runs(runs.read())
