"""Apply the change feed to the job runs table.

A *version* is a run's row with two extra columns: ``last_change_id`` (null for an original row) and
``is_deleted``. Deleted runs are kept as tombstones so that an older, late-arriving change cannot
restore them. Merging versions is order-independent and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.schemas import RUN_KEY, SCHEMAS

RUN_COLUMNS = list(SCHEMAS["job_runs"])
RUN_VALUE_COLUMNS = [name for name in RUN_COLUMNS if name not in RUN_KEY]
VERSION_COLUMNS = [*RUN_COLUMNS, "last_change_id", "is_deleted"]


def runs_to_versions(job_runs: DataFrame) -> DataFrame:
    """Convert runs to the version schema. Rows that are already versions are unchanged."""
    null_columns = {
        "last_change_id": F.lit(None).cast("long"),
        "is_deleted": F.lit(None).cast("boolean"),
    }
    missing_columns = {
        name: value
        for name, value in null_columns.items()
        if name not in job_runs.columns
    }
    return (
        job_runs.withColumns(missing_columns)
        .fillna({"is_deleted": False})
        .select(*VERSION_COLUMNS)
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change feed record to the version it produces."""
    return changes.selectExpr(
        *RUN_COLUMNS, "change_id AS last_change_id", "op = 'delete' AS is_deleted"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the highest change id for each run."""
    value_columns = [name for name in VERSION_COLUMNS if name not in RUN_KEY]
    latest_values = [
        F.max_by(name, "last_change_id").alias(name) for name in value_columns
    ]
    return versions.groupBy(*RUN_KEY).agg(*latest_values)


def upsert_versions(job_runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into runs or versions. Unchanged runs keep their duplicate rows."""
    versions = runs_to_versions(job_runs)
    updates = updates.select(*VERSION_COLUMNS)
    is_original = F.isnull("last_change_id")
    return (
        versions.filter(is_original)
        .join(build_lookup_table(updates, RUN_KEY), RUN_KEY, "left_anti")
        .unionByName(
            newest_versions(versions.filter(~is_original).unionByName(updates))
        )
    )


def filter_live_runs(versions: DataFrame) -> DataFrame:
    """Return the runs that are not deleted, each with its ``last_change_id``."""
    return runs_to_versions(versions).filter(~F.col("is_deleted")).drop("is_deleted")
