"""Streaming reconciliation of filler counts against warehouse counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import end_of_hour, hour_number, snapshot_hour_number
from shiftledger.functions.numeric import null_to_zero, total
from shiftledger.functions.shifts import SHIFT_HOURS, shift_columns_from_hour_end
from shiftledger.operators.warehouse import filter_valid_prints
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.streaming.live_table import LiveTable

_HOUR_COUNT_COLUMNS = [f"cnt_{position}" for position in range(SHIFT_HOURS)]


def union_count_streams(snapshots_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Union the snapshot and label streams so that neither has to wait for the other."""
    filled_df = snapshots_df.select(
        "line", snapshot_hour_number("t_stamp").alias("hour_no"), "cnt"
    )
    labelled_df = filter_valid_prints(labels_df).select(
        "line",
        hour_number("man_t_stamp").alias("hour_no"),
        "erp_quantity",
        F.lit(1).alias("label"),
    )
    return filled_df.unionByName(labelled_df, allowMissingColumns=True)


class FillerWarehouseReconciliation(LiveTable):
    """Compare filled and labelled bottles per line and shift, from :func:`union_count_streams`.

    Each shift row stores its per-hour counts so that a rewritten snapshot can lower an hour's count.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_percent: int = 5):
        super().__init__(spark, folder)
        self.shifts = self._table("shifts", shift_date=F.col("shift_date"))
        self._tolerance_percent = tolerance_percent

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_index_expr = f"int(hour_no % {SHIFT_HOURS})"
        hour_count_exprs = [
            f"if({hour_index_expr} = {i}, cnt, NULL) AS {name}"
            for i, name in enumerate(_HOUR_COUNT_COLUMNS)
        ]
        hours_df = (
            batch_df.groupBy("line", "hour_no")
            .agg(
                F.bool_or(F.isnull("label")).alias("has_snapshot"),
                F.min("cnt").alias("cnt"),
                F.count("label").alias("prints"),
                F.sum("erp_quantity").alias("labelled"),
            )
            .withColumns(shift_columns_from_hour_end(end_of_hour("hour_no")))
            .selectExpr(
                *SHIFT_KEY,
                "prints",
                "labelled",
                f"shiftleft(int(has_snapshot), {hour_index_expr}) AS hour_mask",
                *hour_count_exprs,
            )
        )
        self.shifts.merge(hours_df, self._combine, batch_id=batch_id)

    def read(self) -> DataFrame:
        value_cols = ["hours", "prints", "filled", "labelled", "status"]
        return self.shifts.read().select(*SHIFT_KEY, *value_cols)

    def _combine(self, partial_aggs_df: DataFrame) -> DataFrame:
        filled = F.col("filled")
        is_within_tolerance = (
            F.abs(filled - F.col("labelled")) * 100
            <= F.abs(filled) * self._tolerance_percent
        )
        status = (
            F.when(F.col("hours") == 0, "no_snapshots")
            .when(is_within_tolerance, "agree")
            .when(F.col("prints") == 0, "no_prints")
            .otherwise("differ")
        )
        return (
            partial_aggs_df.groupBy(*SHIFT_KEY)
            .agg(
                F.sum("prints").alias("prints"),
                total("labelled").alias("labelled"),
                F.bit_or("hour_mask").alias("hour_mask"),
                *(F.min(name).alias(name) for name in _HOUR_COUNT_COLUMNS),
            )
            .withColumn("hours", F.bit_count("hour_mask").cast("long"))
            .withColumn(
                "filled", sum(null_to_zero(name) for name in _HOUR_COUNT_COLUMNS)
            )
            .withColumn("status", status)
        )
