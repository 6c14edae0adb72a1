"""Base class and helpers for streaming tables: storage, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.files import Folder
from shiftledger.sources.stored_table import StoredTable


class LiveTable(ABC):
    """A materialized result that is updated incrementally from a stream.

    The checkpoint is stored in the same folder as the tables and must be kept with them: every
    commit records its batch ID, so a batch replayed after a restart is not applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._tables: list[StoredTable] = []

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the required rows and columns from the stream so that only those are read."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval like ``"5 minutes"``."""
        is_fresh_start = not Folder(self._spark, self.folder).exists("checkpoint")
        if is_fresh_start and any(table.has_batch(0) for table in self._tables):
            raise RuntimeError(
                f"{self.folder} holds results but has lost their stream's checkpoint"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _table(self, name: str, **partition_by: Column) -> StoredTable:
        self._tables.append(
            StoredTable(self._spark, f"{self.folder}/{name}", partition_by)
        )
        return self._tables[-1]


def to_event_time(seconds: Column) -> Column:
    """Convert clock seconds to the time-zone-aware timestamp that a watermark requires.

    The value is interpreted as Unix epoch seconds. This avoids time zone conversion and ensures
    that no timestamp, however old, falls behind the stream's initial watermark.
    """
    return F.timestamp_seconds(seconds)


def get_line_spans(
    df: DataFrame, start_col: Column | str, end_col: Column | str
) -> DataFrame:
    """Return each line's minimum start as ``span_start`` and maximum end as ``span_end``."""
    return build_lookup_table(
        df,
        ["line"],
        F.min(start_col).alias("span_start"),
        F.max(end_col).alias("span_end"),
    )


def read_overlapping_intervals(
    table: StoredTable, spans_df: DataFrame, start_col: Column, end_col: Column
) -> DataFrame | None:
    """Return stored intervals that overlap their line's span, or None if the table does not exist.

    Intervals are partitioned by end date, so earlier partitions are pruned.
    """
    if not table.exists():
        return None
    (min_date,) = spans_df.agg(F.to_date(F.min("span_start"))).first()
    stored_df = table.read(table.partitions_from(min_date)).drop("day")
    overlaps = (start_col <= F.col("span_end")) & (end_col >= F.col("span_start"))
    return stored_df.join(spans_df, "line").filter(overlaps).select(stored_df.columns)
