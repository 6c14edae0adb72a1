"""An append-only warehouse ledger with immutable postings.

Event time is the maximum label timestamp seen so far and advances between batches. Once it is
``delay_seconds`` past the end of an hour, that hour closes and each line's total is posted. Labels
that arrive for a closed hour are stored as corrections.

Open hours are a watermarked window aggregation, so the state store holds one row per line and open
hour, however long the stream runs. Spark silently drops late rows from such an aggregation, so the
raw labels are also passed directly to the sink, where the late ones are identified.

A label flagged with a future timestamp neither advances event time nor creates state. It is
quarantined in the ``held`` table and counts as a correction if its hour ever closes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    to_clock_seconds,
    end_of_hour,
    from_clock_seconds,
    hour_number,
)
from shiftledger.functions.numeric import null_to_zero, total
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.warehouse import filter_valid_prints, warehouse_hourly
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.feeds import FROM_FUTURE, is_from_future
from shiftledger.streaming.live_table import LiveTable, to_event_time

POSTING_DELAY = 2 * SECONDS_PER_HOUR

_TOTAL_COLUMNS = ("prints", "warehouse")
_ALLOW_MULTIPLE_STATEFUL_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"


class WarehouseLedger(LiveTable):
    """Maintain append-only ``postings``, ``corrections`` and ``held`` rows, tagged by batch ID."""

    def __init__(
        self, spark: SparkSession, folder: str, delay_seconds: int = POSTING_DELAY
    ):
        """``delay_seconds`` may change between runs, but closed hours are never reopened."""
        if delay_seconds < 0:
            raise ValueError("an hour cannot close before it is over")
        if spark.conf.get(_ALLOW_MULTIPLE_STATEFUL_KEY).lower() != "true":
            raise RuntimeError(
                f"the ledger needs {_ALLOW_MULTIPLE_STATEFUL_KEY} at its default, true"
            )
        super().__init__(spark, folder)
        self.postings = self._table("postings", day=F.to_date("hour_end"))
        self.corrections = self._table("corrections", day=F.to_date("hour_end"))
        self.held = self._table("held", day=F.to_date("man_t_stamp"))
        self._clock = self._table("clock")
        self._delay = delay_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        prints_df = filter_valid_prints(stream_df)
        hourly_totals_df = (
            prints_df.filter(~is_from_future(prints_df))
            .withColumn("moment", to_event_time(to_clock_seconds("man_t_stamp")))
            .withWatermark("moment", f"{self._delay} seconds")
            .groupBy("line", F.window("moment", "1 hour"))
            .agg(F.count("*").alias("prints"), total("erp_quantity").alias("warehouse"))
            .withColumn("hour_end", from_clock_seconds(F.unix_seconds("window.end")))
            .drop("window")
        )
        raw_labels_df = prints_df.withColumn(
            "hour_end", end_of_hour(hour_number("man_t_stamp"))
        )
        return hourly_totals_df.unionByName(raw_labels_df, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self._closed_until()
        is_posting = F.isnull("man_t_stamp")
        is_quarantined = is_from_future(batch_df)
        row = F.col("row")
        is_retained = (
            is_posting | is_quarantined | (to_clock_seconds("hour_end") <= watermark)
        )

        # Evaluate the batch exactly once, even on replay, because that commits its state. All
        # on-time labels are aggregated into one row, used only for their maximum timestamp.
        aggregated_df = checkpoint_dataframe(
            batch_df.groupBy(
                F.when(is_retained, F.struct(*batch_df.columns)).alias("row")
            ).agg(
                F.count("*").alias("copies"),
                F.max(F.when(~is_quarantined, F.col("man_t_stamp"))).alias("latest"),
            )
        )
        late_df, quarantined_df = (
            aggregated_df.filter(row["man_t_stamp"].isNotNull())
            .select("row.*", explode_range(F.lit(1), F.col("copies")))
            .filter(predicate)
            .select(*HOUR_KEY, "man_t_stamp", "erp_quantity")
            for predicate in (~is_quarantined, is_quarantined)
        )
        hourly_totals_df = aggregated_df.filter(row["prints"].isNotNull()).select(
            "row.*"
        )
        new_watermark = F.greatest(
            watermark, to_clock_seconds(F.max("latest")) - self._delay
        )

        writes = [
            (self.corrections, late_df),
            (self.postings, _subtract_late_labels(hourly_totals_df, late_df)),
        ]
        if FROM_FUTURE in batch_df.columns:
            writes.append((self.held, quarantined_df))

        # Commit the watermark last so that a replay finds the same late rows as the first attempt.
        for table, df in writes:
            if not table.has_batch(batch_id):
                table.replace((), df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        if not self._clock.has_batch(batch_id):
            self._clock.replace(
                {()}, aggregated_df.agg(new_watermark.alias("closed_until")), batch_id
            )

    def read(self) -> DataFrame:
        """Return each closed hour with its posted totals, its corrections and their sum."""
        posted_df = self.postings.read().selectExpr(
            *HOUR_KEY, "prints AS posted_prints", "warehouse AS posted_bottles"
        )
        corrections_df = self.corrections.read()
        if self.held.exists():
            is_closed = to_clock_seconds("hour_end") <= self._closed_until()
            corrections_df = corrections_df.union(self.held.read().filter(is_closed))
        late_df = corrections_df.selectExpr(
            *HOUR_KEY, "1L AS late_prints", "erp_quantity AS late_bottles"
        )
        metric_cols = [*posted_df.columns[2:], *late_df.columns[2:]]
        return (
            posted_df.unionByName(late_df, allowMissingColumns=True)
            .groupBy(*HOUR_KEY)
            .agg(*(total(name).alias(name) for name in metric_cols))
            .selectExpr(
                *HOUR_KEY,
                "posted_prints + late_prints AS prints",
                "posted_bottles + late_bottles AS warehouse",
                *metric_cols,
            )
        )

    def _closed_until(self) -> Column:
        """Return the stored watermark in clock seconds, or null before the first label."""
        return F.lit(self._clock.read().first()[0] if self._clock.exists() else None)


def _subtract_late_labels(hourly_totals_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Return hourly totals as of the time each hour closed.

    Spark emits a window one batch after the watermark passes it and still includes that batch's
    labels in the total. Those labels are late, so they are subtracted.
    """
    late_totals_df = warehouse_hourly(late_df).toDF(
        *HOUR_KEY, *(f"late_{name}" for name in _TOTAL_COLUMNS)
    )
    on_time_totals = (
        (F.col(name) - null_to_zero(f"late_{name}")).alias(name)
        for name in _TOTAL_COLUMNS
    )
    return (
        hourly_totals_df.join(late_totals_df, HOUR_KEY, "left")
        .select(*HOUR_KEY, *on_time_totals)
        .filter("prints > 0")
    )
