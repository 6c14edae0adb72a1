"""Incrementally refresh shift grids as snapshots arrive."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_HOUR, add_seconds
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.operators.report import build_shift_grid
from shiftledger.operators.restatement import (
    build_cells_for_shifts,
    build_shift_prefilter,
    filter_tables_for_shifts,
)
from shiftledger.operators.snapshots import (
    combine_readings,
    assign_readings_to_shifts,
    snapshots_to_readings,
)
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.selection import Selection
from shiftledger.sources.stored_table import partition_dates
from shiftledger.sources.workspace import materialize_as_parquet
from shiftledger.streaming.live_table import LiveTable


class ShiftGrids(LiveTable):
    """Maintain a grid per line and shift, upserting only the shifts affected by each batch.

    Runs are updated when they close, so they are not kept in streaming state. Instead,
    ``load_tables`` is called on each batch to get the current runs, plans and labels.
    ``get_plant_time`` is also called on each batch and returns the as-of time for open runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_tables: Callable[[], PlantTables],
        get_plant_time: Callable[[], datetime],
    ):
        super().__init__(spark, folder)
        self.readings = self._table(
            "readings", shift_date=shift_columns_from_hour_end("hour_end")["shift_date"]
        )
        self.grids = self._table("grids", shift_date=F.col("shift_date"))
        self._open_tables = load_tables
        self._plant_time = get_plant_time

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return snapshots_to_readings(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.grids.has_batch(batch_id):
            return
        self.readings.accumulate(batch_df, combine_readings, batch_id)

        affected_shifts_df = (
            batch_df.withColumns(shift_columns_from_hour_end("hour_end"))
            .select(*SHIFT_KEY)
            .distinct()
        )
        affected_shifts_df = materialize_as_parquet(
            affected_shifts_df, "touched-shifts"
        )
        partitions = self.grids.partitions_of(affected_shifts_df)
        tables = self._open_tables().narrowed(
            *Selection.covering_days(partition_dates(partitions))
        )
        tables = filter_tables_for_shifts(tables, affected_shifts_df)
        hour_start = add_seconds("hour_end", -SECONDS_PER_HOUR)
        readings_df = build_shift_prefilter(affected_shifts_df)(
            self.readings.read(partitions), hour_start, hour_start
        )
        counters_df = assign_readings_to_shifts(combine_readings(readings_df))
        cells_df = build_cells_for_shifts(
            tables, counters_df, affected_shifts_df, self._plant_time()
        )
        self.grids.upsert(
            build_shift_grid(cells_df), affected_shifts_df, partitions, batch_id
        )

    def read(self) -> DataFrame:
        return self.grids.read()
