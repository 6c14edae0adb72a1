"""Publish the source tables to the session catalog, bucketed for the hourly report.

Snapshots and labels make up nearly all of the data, and every report aggregates them by line and
hour. They are stored with a precomputed hour column and bucketed by line and hour, so the shuffle
happens only once, at write time. A task then reads one bucket of each table, aggregates both and
joins them without a shuffle. Including the hour in the bucket key prevents skew: buckets stay
balanced even when a single line has a third of all rows.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import end_of_hour, hour_number, round_to_hour
from shiftledger.jobs.load import SOURCE_TABLES
from shiftledger.jobs.parallel import run_in_parallel
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import FILED_HOUR, SCHEMAS, check_schema


def _hour_end_exprs_by_table() -> dict[str, Column]:
    return {
        "line_hours": round_to_hour("t_stamp"),
        "print_log": end_of_hour(hour_number("man_t_stamp")),
    }


class BucketedTables:
    """A catalog database of the five source tables, with data files stored under ``folder``."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is no plain name for a database")
        self._spark = spark
        self._database = database
        self._folder = folder

    def publish(self, source: PlantTables, num_buckets: int | None = None) -> None:
        """Create any missing tables. Calling this again resumes an interrupted publish.

        ``num_buckets`` defaults to the number of shuffle partitions. With fewer buckets, Spark
        reshuffles the hourly aggregates instead of joining at the lower parallelism.
        """
        num_buckets = num_buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION :folder",
            {"folder": self._folder},
        )

        def create_if_missing(name: str) -> None:
            if not self._spark.catalog.tableExists(self._qualified(name)):
                writer = self._writer(name, source.table(name), num_buckets)
                path = f"{self._folder}/{name}-{uuid.uuid4().hex}"
                writer.saveAsTable(self._qualified(name), path=path)

        run_in_parallel(
            self._spark, create_if_missing, [(name,) for name in SOURCE_TABLES]
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a published table, writing at most one new file per bucket."""
        table_metadata = self._spark.sql(f"DESCRIBE EXTENDED {self._qualified(name)}")
        num_buckets_row = table_metadata.filter(
            F.col("col_name") == "Num Buckets"
        ).first()
        validated_df = check_schema(df, name).select(*SCHEMAS[name])
        writer = self._writer(
            name, validated_df, num_buckets_row and int(num_buckets_row.data_type)
        )
        writer.saveAsTable(self._qualified(name), mode="append")

    def over(self, source: PlantTables) -> PlantTables:
        """Return ``source`` with its five source tables replaced by the published ones."""
        published = PlantTables.from_catalog(self._spark, self._database)
        return source.replaced(
            **{name: published.table(name, [FILED_HOUR]) for name in SOURCE_TABLES}
        )

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{name}"

    @staticmethod
    def _writer(name: str, df: DataFrame, num_buckets: int | None):
        """Build a table's writer. Buckets are sorted by time so range scans can skip row groups."""
        if (hour_end := _hour_end_exprs_by_table().get(name)) is None:
            return df.write.format("parquet")
        repartitioned_df = df.withColumn(FILED_HOUR, hour_end).repartition(
            num_buckets, "line", FILED_HOUR
        )
        writer = repartitioned_df.write.format("parquet").bucketBy(
            num_buckets, "line", FILED_HOUR
        )
        return writer.sortBy(FILED_HOUR, "line")
