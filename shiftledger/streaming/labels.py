"""Streaming aggregations over warehouse labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_MINUTE, add_seconds
from shiftledger.functions.numeric import total
from shiftledger.operators.ordered import preceding_frame
from shiftledger.operators.warehouse import filter_valid_prints, warehouse_hourly
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.live_table import (
    LiveTable,
    get_line_spans,
    read_overlapping_intervals,
)


class WarehouseHours(LiveTable):
    """Maintain label and labelled bottle counts per line and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self._table("hours", day=F.to_date("hour_end"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_prints(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.merge(warehouse_hourly(batch_df), self._add_up, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.hours.read().drop("day")

    @staticmethod
    def _add_up(hours_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("prints", "warehouse")]
        return hours_df.groupBy(*HOUR_KEY).agg(*sum_exprs)


class PrintSessions(LiveTable):
    """Sessionize each line's labels, grouping those at most ``max_gap_seconds`` apart.

    Each batch is merged with the overlapping or adjacent stored sessions on the same lines, and
    only date partitions containing a changed session are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_seconds: int = 30 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, folder)
        self.sessions = self._table("sessions", day=F.to_date("last_print"))
        self._max_gap = max_gap_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_prints(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has_batch(batch_id):
            return
        # Labels in the same gap-length tumbling window always share a session. Pre-aggregating by
        # window bounds the number of rows per line and day, regardless of label volume.
        windowed_df = batch_df.groupBy(
            "line", F.window("man_t_stamp", f"{self._max_gap} seconds")
        ).agg(
            F.min("man_t_stamp").alias("first_print"),
            F.max("man_t_stamp").alias("last_print"),
            F.count("*").alias("prints"),
            total("erp_quantity").alias("bottles"),
        )
        windowed_df = checkpoint_dataframe(windowed_df.drop("window"))
        start = F.col("first_print")
        end = F.col("last_print")
        padded_bounds = add_seconds(start, -self._max_gap), add_seconds(
            end, self._max_gap
        )
        adjacent_df = read_overlapping_intervals(
            self.sessions, get_line_spans(windowed_df, *padded_bounds), start, end
        )
        intervals_df = (
            windowed_df if adjacent_df is None else windowed_df.unionByName(adjacent_df)
        )
        self.sessions.exchange(adjacent_df, self._join_spells(intervals_df), batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("day")

    def _join_spells(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each line's intervals that overlap or are within the maximum gap of each other."""
        line_window = Window.partitionBy("line").orderBy("first_print")
        session_expiry = add_seconds(
            F.max("last_print").over(preceding_frame(line_window)), self._max_gap
        )
        return (
            intervals_df.withColumn(
                "begins_anew", F.col("first_print") > session_expiry
            )
            .withColumn("session", F.count_if("begins_anew").over(line_window))
            .groupBy("line", "session")
            .agg(
                F.min("first_print").alias("first_print"),
                F.max("last_print").alias("last_print"),
                F.sum("prints").alias("prints"),
                F.sum("bottles").alias("bottles"),
            )
            .drop("session")
        )
