"""Working copies of the source tables, populated by load jobs and updated by repair jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.run_index import run_partition_columns
from shiftledger.sources.schemas import DATA_DATE, DATE_SOURCE_COLUMNS
from shiftledger.sources.stored_table import StoredTable

# Columns added by repair and merge jobs. They are preserved when that output is used as a source.
_METADATA_COLUMNS = ("is_backfilled", "last_change_id")


class PlantStore:
    """A directory of date-partitioned ``tables/<name>``, with rejects in ``quarantine/<name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def table(self, name: str) -> StoredTable:
        """Return the stored copy of a source table. Runs are also partitioned by span bucket."""
        by_date = (
            {DATA_DATE: F.to_date(DATE_SOURCE_COLUMNS[name])}
            if name in DATE_SOURCE_COLUMNS
            else None
        )
        partition_by = run_partition_columns() if name == "job_runs" else by_date
        return StoredTable(self.spark, f"{self._folder}/tables/{name}", partition_by)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table that holds a source table's rejected rows."""
        return StoredTable(self.spark, f"{self._folder}/quarantine/{name}")

    def working_copy(self, name: str, source: PlantTables) -> StoredTable:
        """Return the stored copy of a table, initializing it from ``source`` if it is missing."""
        stored_table = self.table(name)
        if not stored_table.exists():
            stored_table.overwrite(source.table(name, _METADATA_COLUMNS))
        return stored_table

    def over(self, source: PlantTables) -> PlantTables:
        """Return the stored tables without soft-deleted rows, falling back to ``source``."""

        def read_table(name: str) -> DataFrame:
            stored_table = self.table(name)
            if not stored_table.exists():
                return source.table(name, _METADATA_COLUMNS)
            df = stored_table.read()
            return (
                df.filter("is_deleted IS NOT TRUE")
                if "is_deleted" in df.columns
                else df
            )

        return PlantTables(read_table, source.own_breaks)
