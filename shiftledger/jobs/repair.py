"""Fill gaps in the working copy of the snapshot table with all-zero snapshots.

Both jobs are idempotent: they check the stored table and insert only what is missing.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_HOUR, add_seconds
from shiftledger.operators import gaps
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import SCHEMAS

_SNAPSHOT_COLUMNS = list(SCHEMAS["line_hours"])


def insert_requested_hours(source: PlantTables, store: PlantStore) -> DataFrame:
    """Apply the manually entered repair requests and return the inserted snapshots.

    Requests without a valid hour are written to the store's quarantine table.
    """
    requests = source.repair_requests
    snapshots = store.working_copy("line_hours", source)

    quarantine = store.quarantine("repair_requests")
    invalid_df = gaps.filter_invalid_requests(requests)
    quarantine.append(
        invalid_df.exceptAll(quarantine.read()) if quarantine.exists() else invalid_df
    )

    # Read only the requested days. A midnight snapshot may be in the previous day's partition.
    candidate_times = F.explode(
        F.array("hour_end", add_seconds("hour_end", -SECONDS_PER_HOUR // 2))
    )
    partitions = snapshots.partitions_of(
        gaps.filter_valid_requests(requests).select(candidate_times.alias("t_stamp"))
    )
    inserted_df = snapshots.append(
        gaps.build_requested_snapshots(requests, snapshots.read(partitions))
    )
    return inserted_df.select(*_SNAPSHOT_COLUMNS)


def backfill_missing_hours(
    source: PlantTables, store: PlantStore, as_of: datetime
) -> DataFrame:
    """Insert a snapshot flagged as backfilled for each missing hour and return the full table."""
    snapshots = store.working_copy("line_hours", source)
    missing_hours = gaps.find_absent_hours(source.plant_lines, snapshots.read(), as_of)
    snapshots.append(
        gaps.build_zero_snapshots(missing_hours).withColumn(
            "is_backfilled", F.lit(True)
        )
    )
    return snapshots.read().selectExpr(
        *_SNAPSHOT_COLUMNS, "is_backfilled IS TRUE AS is_backfilled"
    )
