"""Incrementally maintained tables over the stream of machine snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    end_of_hour,
    snapshot_hour_number,
)
from shiftledger.operators.ordered import aggregate_hour_streaks
from shiftledger.operators.snapshots import (
    CORE_COUNTERS,
    FAULTY_HOUR_SECONDS,
    is_placeholder,
    with_hour_end,
)
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.workspace import checkpoint_dataframe
from shiftledger.streaming.live_table import (
    LiveTable,
    get_line_spans,
    read_overlapping_intervals,
)


class BestSnapshots(LiveTable):
    """Deduplicate snapshots by line and hour, preferring non-placeholder rows, then the latest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.snapshots = self._table("snapshots", day=F.to_date("hour_end"))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_hour_end(feed).select(
            *HOUR_KEY,
            "t_stamp",
            *CORE_COUNTERS,
            is_placeholder().alias("is_placeholder"),
            F.lit(1).cast("long").alias("versions"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.snapshots.merge(batch, self._keep_best, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.snapshots.read().drop("day")

    @staticmethod
    def _keep_best(snapshots: DataFrame) -> DataFrame:
        priority = F.struct(
            ~F.col("is_placeholder"), "t_stamp", *CORE_COUNTERS, "is_placeholder"
        )
        return (
            snapshots.groupBy(*HOUR_KEY)
            .agg(F.max(priority).alias("best"), F.sum("versions").alias("versions"))
            .select("*", "best.*")
            .select(*snapshots.columns)
        )


class SnapshotGaps(LiveTable):
    """Track gaps in each line's snapshot feed. Late snapshots can shorten, split or close a gap.

    Only the gaps are stored, each bounded by the hour numbers present on either side. The unbounded
    gaps before a line's first and after its last snapshot are included, so an incoming hour either
    falls within a stored gap or is a duplicate.
    """

    _DAWN, _NEVER = -1, 2**31 - 1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        end_date = F.when(F.col("until") < self._NEVER, F.to_date(end_of_hour("until")))
        self.gaps = self._table("gaps", day=end_date.otherwise(date.max))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select("line", snapshot_hour_number("t_stamp").alias("hour_no"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.gaps.has_batch(batch_id):
            return
        hours = checkpoint_dataframe(batch.distinct())
        spans = get_line_spans(hours, end_of_hour("hour_no"), end_of_hour("hour_no"))
        affected_gaps = read_overlapping_intervals(
            self.gaps, spans, end_of_hour("since"), end_of_hour("until")
        )

        # Each hour is a candidate gap end. A line with no stored gap starts with one unbounded gap.
        new_lines = spans.select("line")
        bounds = hours.selectExpr(
            "line", "hour_no AS until", "CAST(NULL AS bigint) AS since"
        )
        if affected_gaps is not None:
            known_lines = self.gaps.read(self.gaps.partitions_from(date.max))
            new_lines = new_lines.join(known_lines, "line", "left_anti")
            bounds = bounds.unionByName(affected_gaps)
        unbounded_gaps = new_lines.select("line", F.lit(self._NEVER), F.lit(self._DAWN))
        self.gaps.exchange(
            affected_gaps, self._split(bounds.union(unbounded_gaps)), batch_id
        )

    def read(self) -> DataFrame:
        since, until = F.col("since"), F.col("until")
        return (
            self.gaps.read()
            .filter((since > self._DAWN) & (until < self._NEVER))
            .select(
                "line",
                end_of_hour(since + 1).alias("first_missing"),
                end_of_hour(until - 1).alias("last_missing"),
                (until - since - 1).alias("hours"),
            )
        )

    @staticmethod
    def _split(bounds: DataFrame) -> DataFrame:
        """Split the gaps at the new hours, which are the rows with a null ``since``."""
        latest_first = Window.partitionBy("line").orderBy(F.desc("until"))
        enclosing_since = F.last("since", ignorenulls=True).over(latest_first)
        return (
            bounds.groupBy("line", "until")
            .agg(F.max("since").alias("since"))
            .withColumn("enclosing", enclosing_since)
            .withColumn(
                "since", F.greatest("enclosing", F.lead("until").over(latest_first))
            )
            .filter("enclosing IS NOT NULL AND until - since > 1")
            .drop("enclosing")
        )


class StoppageAlerts(LiveTable):
    """Maintain one alert per streak of consecutive hours whose fault time meets the threshold.

    A late snapshot can extend, merge, split or retract alerts, so hourly fault times are stored
    too. Alerts that overlap or adjoin a batch's hours are recomputed for the lines in that batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fault_seconds: int = FAULTY_HOUR_SECONDS
    ):
        super().__init__(spark, folder)
        self.hours = self._table("hours", day=F.to_date("hour_end"))
        self.alerts = self._table("alerts", day=F.to_date("last_hour_end"))
        self._fault_seconds = fault_seconds

    def prepare(self, feed: DataFrame) -> DataFrame:
        return with_hour_end(feed).select(*HOUR_KEY, "time_fltstp").dropna()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.alerts.has_batch(batch_id):
            return
        batch_hours = checkpoint_dataframe(self._least_fault_time(batch))
        affected_partitions = self.hours.partitions_of(batch_hours)
        self.hours.merge(
            batch_hours, self._least_fault_time, affected_partitions, batch_id
        )

        spans = get_line_spans(
            batch_hours,
            add_seconds("hour_end", -SECONDS_PER_HOUR),
            add_seconds("hour_end", SECONDS_PER_HOUR),
        )
        first_hour = F.col("first_hour_end")
        last_hour = F.col("last_hour_end")
        affected_alerts = read_overlapping_intervals(
            self.alerts, spans, first_hour, last_hour
        )
        if affected_alerts is not None:
            spans = get_line_spans(
                spans.union(affected_alerts.select("line", first_hour, last_hour)),
                *spans.columns[1:],
            )
            spans = checkpoint_dataframe(spans)
        start_date, end_date = spans.selectExpr(
            "date(min(span_start))", "date(max(span_end))"
        ).first()
        partitions = {
            day
            for day in self.hours.partitions_from(start_date)
            if day[0] <= str(end_date)
        }
        hours = self.hours.read(partitions).join(spans, "line")
        alerts = self._alerts(hours.filter("hour_end BETWEEN span_start AND span_end"))
        self.alerts.exchange(affected_alerts, alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    @staticmethod
    def _least_fault_time(hours: DataFrame) -> DataFrame:
        return hours.groupBy(*HOUR_KEY).agg(F.min("time_fltstp").alias("time_fltstp"))

    def _alerts(self, hours: DataFrame) -> DataFrame:
        faulty_hours = hours.filter(F.col("time_fltstp") >= self._fault_seconds)
        return aggregate_hour_streaks(
            faulty_hours, ["line"], 2, F.sum("time_fltstp").alias("fault_seconds")
        )
