"""Maintain the version history of all runs, so restated targets can be traced to corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators import history
from shiftledger.operators.changes import runs_to_versions
from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import DATA_DATE, RUN_KEY
from shiftledger.sources.stored_table import StoredTable


def record_run_changes(source: PlantTables, folder: str) -> DataFrame:
    """Merge a batch of changes into the history table in ``folder`` and return all versions.

    A run not yet in the history is seeded from its ``job_runs`` record, unless a merge has already
    modified that record. Only the start-date partitions of new or changed runs are rewritten, in a
    single commit, so batches can arrive out of order and be replayed safely.
    """
    runs = runs_to_versions(source.table("job_runs", ["last_change_id"]))
    partition_columns = {DATA_DATE: F.to_date("start_time")}
    history_table = StoredTable(
        runs.sparkSession, f"{folder}/run_history", partition_columns
    )

    initial_states = history.get_initial_states(runs.filter(F.isnull("last_change_id")))
    if history_table.exists():
        initial_states = initial_states.join(
            build_lookup_table(history_table.read(), RUN_KEY), RUN_KEY, "left_anti"
        )
    incoming_states = initial_states.unionByName(
        history.changes_to_states(source.job_run_changes)
    )
    history_table.merge(incoming_states, history.number_versions)
    return (
        history_table.read()
        .filter(F.isnotnull("version_no"))
        .select(history.HISTORY_COLUMNS)
    )
