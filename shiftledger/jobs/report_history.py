"""Serve report requests in bulk from a stored history.

A request is a line and a time range. Requests stay in a DataFrame throughout and are matched to
their data with joins, so there is no limit on their number:

* The history is partitioned by day and line group. It is joined to the required partition keys, so
  dynamic partition pruning skips all other partitions.
* Runs are partitioned by start day and duration class, so each day needs only a short lookback.
* Within the scanned files, a semi-join keeps the required lines and days. When that key set is too
  large to broadcast, Spark applies a runtime Bloom filter to the scan.

Each required hour is computed once, regardless of how many requests overlap it.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.allocation import REPORT_RULE
from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_literal,
    from_day_number,
    hour_number,
)
from shiftledger.functions.numeric import clip_at_zero, total, integer_divide
from shiftledger.functions.shifts import DEFAULT_BREAKS, Break
from shiftledger.jobs.parallel import run_in_parallel
from shiftledger.operators.hourly import join_counters_with_schedule, aggregate_schedule
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.ordered import preceding_frame
from shiftledger.operators.report import build_hourly_cells
from shiftledger.operators.runs import is_off, run_hours, clip_runs_to_days, with_plan
from shiftledger.operators.snapshots import hourly_counters
from shiftledger.operators.warehouse import with_warehouse
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.run_index import run_partition_columns, prune_runs_by_days
from shiftledger.sources.schemas import SCHEMAS
from shiftledger.sources.selection import Selection
from shiftledger.sources.stored_table import StoredTable, partition_dates
from shiftledger.sources.workspace import materialize_as_parquet

NUM_LINE_GROUPS = 2

_REQUEST_COLUMNS = list(SCHEMAS["report_requests"])
_SUM_COLUMNS = (
    "scheduled_bottles",
    "warehouse_bottles",
    "filler_bottles",
    "scheduled_setup",
    "off_time",
)


class ReportHistory:
    """Precomputed report facts that are independent of the current time and the break schedule.

    ``hours`` holds the counters and labelled bottles per line and hour, and ``runs`` holds each run
    with its plan. Choose ``line_groups`` so that one day of one group fills at least one file. The
    setting applies only to a new history; an existing one keeps its stored value.
    """

    def __init__(
        self, spark: SparkSession, folder: str, line_groups: int = NUM_LINE_GROUPS
    ):
        self._spark = spark
        existing_partitions = StoredTable(spark, f"{folder}/hours").partitions()
        self._groups = next(
            (int(num_groups) for _, num_groups, _ in existing_partitions), line_groups
        )
        group_partitioning = {
            "line_groups": F.lit(self._groups),
            "line_group": self._line_group(),
        }
        self.hours = StoredTable(
            spark, f"{folder}/hours", {"day": F.col("shift_date")} | group_partitioning
        )
        self.runs = StoredTable(
            spark, f"{folder}/runs", run_partition_columns() | group_partitioning
        )

    def exists(self) -> bool:
        """Return whether both history tables have been written."""
        return self.hours.exists() and self.runs.exists()

    def record(self, tables: PlantTables, since: date | None = None) -> None:
        """Write the full history, or incrementally refresh an existing one from ``since`` onward.

        Runs are always fully rewritten, since they are updated in place and are few compared with
        snapshots and labels.
        """
        since = since if self.exists() else None
        recent_tables = tables.narrowed(Selection.of_dates(since, None))
        hours = with_warehouse(
            hourly_counters(recent_tables.line_hours), recent_tables.print_log
        )
        writes = [
            (self.hours, self.hours.partitions_from(since or date.min), hours),
            (
                self.runs,
                self.runs.partitions(),
                with_plan(tables.job_runs, tables.job_plan),
            ),
        ]
        run_in_parallel(self._spark, StoredTable.replace, writes)

    def answer(
        self,
        requests: DataFrame,
        as_of: datetime,
        breaks: Sequence[Break] = DEFAULT_BREAKS,
    ) -> DataFrame:
        """Return totals and jobs for each distinct ``line``, ``range_start`` and ``range_end``.

        A request covers the hours whose end is in ``(range_start, range_end]``. Requests with no
        matching data, a reversed range or a null field get zero totals.
        """
        stored_days = partition_dates(self.hours.partitions())
        date_bounds = [
            date_literal(agg_func(stored_days, default=date.min))
            for agg_func in (min, max)
        ]
        distinct_requests = materialize_as_parquet(
            _add_day_range(requests.select(*_REQUEST_COLUMNS).distinct(), *date_bounds),
            "requests",
        )
        cells = self.cells(
            materialize_as_parquet(
                _explode_line_days(distinct_requests), "needed-days"
            ),
            *date_bounds,
            as_of,
            breaks,
        )

        first_day = F.col("first_day")
        last_day = F.col("last_day")
        request_days = distinct_requests.withColumn(
            "day",
            F.explode_outer(
                F.when(first_day <= last_day, F.sequence(first_day, last_day))
            ),
        )
        join_condition = (
            (F.col("line") == F.col("cell_line"))
            & (F.col("day") == F.col("shift_date"))
            & (F.col("hour_end") > F.col("range_start"))
            & (F.col("hour_end") <= F.col("range_end"))
        )
        jobs = F.array_sort(F.array_distinct(F.flatten(F.collect_set("jobs"))))
        expected_hours = clip_at_zero(
            hour_number("range_end") - hour_number("range_start")
        )
        return (
            request_days.join(
                cells.withColumnRenamed("line", "cell_line"), join_condition, "left"
            )
            .groupBy(*_REQUEST_COLUMNS)
            .agg(
                expected_hours.alias("expected_hours"),
                F.count("hour_end").alias("hours"),
                *(total(name).alias(name) for name in _SUM_COLUMNS),
                F.try_divide(
                    total("warehouse_bottles"), total("scheduled_bottles")
                ).alias("attainment"),
                jobs.alias("jobs"),
            )
        )

    def cells(
        self,
        line_days: DataFrame,
        min_date: Column,
        max_date: Column,
        as_of: datetime,
        breaks: Sequence[Break],
    ) -> DataFrame:
        """Return the hourly report cells, with their ``jobs``, for each given ``line`` and ``day``.

        Days before ``min_date`` or after ``max_date`` are skipped.
        """
        line_days = line_days.filter(F.col("day").between(min_date, max_date))
        partition_keys = line_days.select(
            "day", self._line_group().alias("line_group")
        ).distinct()
        hours = self.hours.read_matching(partition_keys).join(
            line_days, ["line", "day"], "left_semi"
        )
        runs = prune_runs_by_days(self.runs, partition_keys)

        run_hours_df = run_hours(
            clip_runs_to_days(runs, line_days, min_date, max_date),
            as_of,
            REPORT_RULE,
            breaks,
        )
        jobs = F.collect_set(F.when(F.col("planned") & ~is_off(), F.col("job"))).alias(
            "jobs"
        )
        return build_hourly_cells(
            join_counters_with_schedule(hours, aggregate_schedule(run_hours_df, jobs)),
            "jobs",
        )

    def _line_group(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self._groups)).cast("int")


def _add_day_range(
    requests: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Add the ``first_day`` and ``last_day`` of each request's hours, clipped to the given dates."""

    def hour_to_date(hour: Column) -> Column:
        return from_day_number(
            integer_divide(hour, SECONDS_PER_DAY // SECONDS_PER_HOUR)
        )

    first_hour = hour_number("range_start")
    last_hour = hour_number("range_end") - 1
    return requests.withColumns(
        {
            "first_day": F.when(
                first_hour <= last_hour, F.greatest(hour_to_date(first_hour), min_date)
            ),
            "last_day": F.least(hour_to_date(last_hour), max_date),
        }
    )


def _explode_line_days(requests: DataFrame) -> DataFrame:
    """Return each requested ``line`` and ``day`` once, trimming overlaps before exploding."""
    prev_max_day = F.max("last_day").over(
        preceding_frame(Window.partitionBy("line").orderBy("first_day"))
    )
    return (
        requests.filter("first_day <= last_day")
        .groupBy("line", "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("first_day", F.greatest("first_day", F.date_add(prev_max_day, 1)))
        .select(
            "line", explode_range(F.col("first_day"), F.col("last_day")).alias("day")
        )
    )
