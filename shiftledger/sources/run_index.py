"""An interval index over job runs, implemented with two partition columns.

A run that started on any earlier date might still be active, so partitioning by start date alone
would force a single-shift report to scan the full history. Runs are therefore also partitioned by
*span bucket*: an upper bound on the number of days a run extends past its start date. Within a
bucket, only that many days of lookback are needed. Nearly all runs, including open ones, fall into
the first bucket, so a report scans four days of those and looks further back only for the rare
long runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_HOUR, add_seconds
from shiftledger.sources.schemas import DATA_DATE, MAX_OPEN_RUN_HOURS
from shiftledger.sources.stored_table import StoredTable

SPAN_DAYS = "span_days"

# The last bucket covers the full date range, so a run with a mistyped year is never lost.
_SPAN_DAY_BUCKETS = (3, 24, 192, 1536, (date.max - date.min).days)


def effective_finish_time() -> Column:
    """Return a run's finish time, or its start plus ``MAX_OPEN_RUN_HOURS`` if it is still open."""
    return F.coalesce(
        "finish_time", add_seconds("start_time", MAX_OPEN_RUN_HOURS * SECONDS_PER_HOUR)
    )


def run_partition_columns() -> dict[str, Column]:
    """Return the partition columns for a stored runs table: start date and span bucket."""
    span_days = F.datediff(F.to_date(effective_finish_time()), F.to_date("start_time"))
    *bounds, max_span = _SPAN_DAY_BUCKETS
    span_bucket = F.coalesce(
        *(F.when(span_days <= span, span) for span in bounds), F.lit(max_span)
    )
    return {DATA_DATE: F.to_date("start_time"), SPAN_DAYS: span_bucket}


def partition_may_overlap(day: Column) -> Column:
    """Return a partition filter for runs that may extend into ``day``. It reads no data files."""
    return F.col(DATA_DATE) >= F.date_sub(day, F.col(SPAN_DAYS))


def prune_runs_by_days(runs_table: StoredTable, days_df: DataFrame) -> DataFrame:
    """Read only the run partitions that may overlap any ``day`` in ``days_df``.

    Any other columns of ``days_df`` are partition columns that must also match. Each partition is
    compared with the earliest requested day on or after its date, using a window whose size is
    bounded by the number of calendar days.
    """
    partitions_df = runs_table.partition_rows()
    key_columns = days_df.drop("day").columns
    requested_df = days_df.distinct().withColumn(
        SPAN_DAYS, F.explode(F.lit(list(_SPAN_DAY_BUCKETS)))
    )
    latest_first = Window.partitionBy(*key_columns, SPAN_DAYS).orderBy(
        F.coalesce("day", DATA_DATE).desc()
    )
    overlapping_df = (
        partitions_df.unionByName(requested_df, allowMissingColumns=True)
        .withColumn("day", F.min("day").over(latest_first))
        .filter(partition_may_overlap(F.col("day")))
    )
    return runs_table.read_matching(overlapping_df.select(partitions_df.columns))
