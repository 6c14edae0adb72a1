"""Clean runs, labels and snapshots for final reporting, accounting for every input row.

Each step splits its input into kept and dropped rows. Exact duplicates are counted before the
shuffle, so a row recorded millions of times does not cause task skew. The two outputs are written
by separate queries, so the data that determines the split is materialized first.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.changes import RUN_VALUE_COLUMNS
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.snapshots import is_placeholder, with_hour_end
from shiftledger.operators.warehouse import invalid_print_reason
from shiftledger.sources.schemas import HOUR_KEY, RUN_KEY
from shiftledger.sources.workspace import materialize_as_parquet

# A row's dropped duplicates are regenerated in blocks of this size to spread them across tasks.
_REPLICATION_BLOCK_SIZE = 10_000


class CleaningResult(NamedTuple):
    """The kept and dropped rows of a table. Dropped rows have an extra ``reason`` column."""

    kept: DataFrame
    dropped: DataFrame


def clean_runs(job_runs: DataFrame) -> CleaningResult:
    """Drop rows that finish before they start, then deduplicate to one row per run.

    The row with the greatest finish, then setup, then active time is kept. Nulls sort lowest, so a
    run's closed record takes precedence over its open one.
    """
    is_reversed = F.expr("(finish_time < start_time) IS TRUE")
    values = F.struct(*RUN_VALUE_COLUMNS)
    row_counts = _count_duplicates(job_runs)
    best_per_run = build_lookup_table(
        row_counts.filter(~is_reversed), RUN_KEY, F.max(values).alias("best")
    )
    is_superseded = values != F.col("best")
    reason = F.when(is_reversed, "finishes_before_start").when(
        is_superseded, "superseded"
    )
    flagged = (
        row_counts.join(best_per_run, RUN_KEY, "left")
        .withColumn("reason", reason)
        .drop("best")
    )
    return _deduplicate_and_split(
        materialize_as_parquet(flagged, "runs"), F.col("reason"), job_runs.columns
    )


def clean_prints(print_log: DataFrame) -> CleaningResult:
    """Drop labels with a missing line or timestamp, and remove exact duplicates."""
    return _deduplicate_and_split(
        _count_duplicates(print_log), invalid_print_reason(), print_log.columns
    )


def clean_snapshots(line_hours: DataFrame) -> CleaningResult:
    """Drop manually added all-zero placeholders for hours that also have a real snapshot."""
    real_snapshots = line_hours.filter(~is_placeholder())
    real_hours = build_lookup_table(with_hour_end(real_snapshots), HOUR_KEY)
    flagged = (
        with_hour_end(line_hours.filter(is_placeholder()))
        .join(
            real_hours.withColumn("reason", F.lit("needless_placeholder")),
            HOUR_KEY,
            "left",
        )
        .select(*line_hours.columns, "reason")
    )
    placeholders = materialize_as_parquet(flagged, "placeholders")
    return CleaningResult(
        kept=real_snapshots.union(
            placeholders.filter(F.isnull("reason")).drop("reason")
        ),
        dropped=placeholders.filter(F.isnotnull("reason")),
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        df.groupBy(df.columns).agg(F.count("*").alias("copies")), "copies"
    )


def _deduplicate_and_split(
    row_counts: DataFrame, reason: Column, columns: list[str]
) -> CleaningResult:
    """Drop every copy of rows with a non-null ``reason``, and deduplicate the rest."""
    block_start = F.col("first")
    num_copies = F.col("copies")
    first_dropped = F.when(reason.isNull(), 2).otherwise(1).cast("long")
    dropped = (
        row_counts.filter(first_dropped <= num_copies)
        .withColumn(
            "first",
            F.explode(
                F.sequence(first_dropped, num_copies, F.lit(_REPLICATION_BLOCK_SIZE))
            ),
        )
        .repartition(
            row_counts.sparkSession.sparkContext.defaultParallelism,
            *columns,
            block_start,
        )
        .withColumn(
            "copy",
            explode_range(
                block_start,
                F.least(num_copies, block_start + (_REPLICATION_BLOCK_SIZE - 1)),
            ),
        )
        .select(*columns, F.coalesce(reason, F.lit("repeated")).alias("reason"))
    )
    return CleaningResult(row_counts.filter(reason.isNull()).select(columns), dropped)
