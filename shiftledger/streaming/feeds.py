"""Read input tables as streaming sources."""

import math
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    timestamp_ntz_literal,
)
from shiftledger.sources.files import Folder
from shiftledger.sources.plant_tables import PlantTables, parquet_path
from shiftledger.sources.schemas import schema_ddl

# Target number of micro-batches for a backlog, and the file limit per batch, which takes priority.
_BATCHES, _BATCH_FILES = 3, 10_000

_MIN_ROWS_PER_FILE = 50_000

_UNLIMITED_FILE_AGE_DAYS = 36_500

FROM_FUTURE = "from_future"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    max_file_age_days: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    The source tracks files up to ``max_file_age_days`` older than the newest file and ignores older
    ones. Without this limit no file is skipped, but the set of tracked files grows unbounded.
    """
    return (
        spark.readStream.schema(schema_ddl(table_name))
        .option("maxFileAge", f"{max_file_age_days or _UNLIMITED_FILE_AGE_DAYS}d")
        .option("maxFilesPerTrigger", files_per_batch or _BATCH_FILES)
        .parquet(source_dir)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    files_per_batch: int | None = None,
    max_file_age_days: int | None = None,
) -> DataFrame:
    """Read an input table as a stream.

    A directory table is streamed in place, so files added later are picked up. A stream cannot
    split one file across batches, so the new rows of a single-file table are staged as smaller
    files in ``work_dir``. An error is raised if rows have been removed from such a table.

    By default each batch reads a third of the existing files, which suits backfills. Set
    ``files_per_batch`` for a long-running stream.
    """
    table_df = PlantTables.from_parquet(spark, data_dir).table(table_name)
    source_path = parquet_path(data_dir, table_name)
    data_folder = Folder(spark, data_dir)
    if data_folder.is_file(f"{table_name}.parquet"):
        staging_folder = Folder(spark, f"{work_dir}/feeds/{table_name}")
        source_path = _split_into_files(
            table_df, data_folder.version(f"{table_name}.parquet"), staging_folder
        )

    if files_per_batch is None:
        num_files = len(
            spark.read.schema(schema_ddl(table_name))
            .parquet(source_path)
            ._jdf.inputFiles()
        )
        batch_size = min(
            math.ceil(num_files / _BATCHES), (num_files - 1) // (_BATCHES - 1)
        )
        files_per_batch = min(max(batch_size, 1), _BATCH_FILES)
    return read_file_stream(
        spark, source_path, table_name, files_per_batch, max_file_age_days
    )


def flag_future_timestamps(
    stream_df: DataFrame, timestamp_col: str, max_lead_hours: int | None
) -> DataFrame:
    """Flag rows more than ``max_lead_hours`` ahead of their file's UTC modification time.

    A watermark never moves backwards, so one mistyped year would close all future windows. A valid
    row cannot be newer than its file, and the modification time is stable across batch replays.
    Allow for time zones east of UTC; 24 hours covers every plant. With no limit, no row is flagged.
    """
    if max_lead_hours is None:
        return stream_df
    file_mtime = F.unix_seconds("_metadata.file_modification_time")
    max_timestamp = add_seconds(
        timestamp_ntz_literal(datetime(1970, 1, 1)),
        file_mtime + max_lead_hours * SECONDS_PER_HOUR,
    )
    return stream_df.withColumn(
        FROM_FUTURE, (F.col(timestamp_col) > max_timestamp).eqNullSafe(True)
    )


def is_from_future(df: DataFrame) -> Column:
    """Return the flag set by :func:`flag_future_timestamps`, or false if the column is absent.

    Flagged rows must not advance event time.
    """
    return F.col(FROM_FUTURE) if FROM_FUTURE in df.columns else F.lit(False)


def _split_into_files(df: DataFrame, version: str, staging_folder: Folder) -> str:
    """Write rows not yet staged into enough files for several batches that each use all cores.

    The file source orders files by modification time, so those times are set to match row order.
    """
    spark = df.sparkSession
    staged_glob = f"{staging_folder.path}/pieces/*"
    success_marker = f"versions/{version}"
    if staging_folder.exists(success_marker):
        return staged_glob
    if staging_folder.names("pieces"):
        staged_df = spark.read.schema(df.schema).parquet(staged_glob)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows in {staging_folder.path} have left their table; stream it anew"
            )
        df = df.exceptAll(staged_df)

    rows_per_batch = df.count() / _BATCHES
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE + 1
    )
    writer = df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    )
    output_dir = f"pieces/{uuid.uuid4().hex}"
    writer.parquet(f"{staging_folder.path}/{output_dir}")
    part_files = sorted(
        name for name in staging_folder.names(output_dir) if name.startswith("part-")
    )
    staging_folder.date_in_order([f"{output_dir}/{name}" for name in part_files])
    staging_folder.create_text(success_marker, "")
    return staged_glob
