"""Skew-resistant window operations for groups that may be too large for one task.

A window over ``partitionBy("line")`` sends a line's whole history through one task, and one line
can account for a third of a table. These operators therefore expect a ``block`` column that splits
a large group into ordered sub-partitions, usually clock hours. Rows are sorted only within their
block, and only one summary row per block is carried across blocks. A group with a null ``block``
is sorted as a whole and needs no summary. Operations that use the same blocks share one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftledger.functions.clock import hour_number
from shiftledger.functions.numeric import null_to_zero
from shiftledger.operators.skew import build_hot_key_condition, get_max_task_rows
from shiftledger.sources.workspace import checkpoint_dataframe


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_hour_blocks(df: DataFrame, timestamp_col: str, crowded: Column) -> DataFrame:
    """Add a ``block`` column that splits hot keys, flagged by ``crowded``, by clock hour."""
    return df.withColumn("block", F.when(crowded, hour_number(timestamp_col)))


def _aggregate_blocks(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        df.filter(F.isnotnull("block")).groupBy(*group_cols, "block").agg(*aggregates)
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Mapping[str, Column | str],
) -> DataFrame:
    """Add a running sum column for each entry in ``sums``, including the current row and ties."""
    keys = [*group_cols, "block"]

    prior_blocks = preceding_frame(Window.partitionBy(*group_cols).orderBy("block"))
    block_totals = _aggregate_blocks(
        df, group_cols, *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = block_totals.select(
        *keys, *(F.sum(name).over(prior_blocks).alias(f"_{name}") for name in sums)
    )

    row_window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        df.withColumns(
            {name: F.sum(value).over(row_window) for name, value in sums.items()}
        )
        .join(offsets, keys, "left")
        .withColumns(
            {name: null_to_zero(name) + null_to_zero(f"_{name}") for name in sums}
        )
        .drop(*(f"_{name}" for name in sums))
    )


def with_running_extremes(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    greatest_so_far: str,
    least_ahead: str,
) -> DataFrame:
    """Replace ``greatest_so_far`` with its running max and ``least_ahead`` with its later-row min.

    ``order_col`` must be unique within each group.
    """
    keys = [*group_cols, "block"]

    block_window = Window.partitionBy(*group_cols)
    extremes = F.max(greatest_so_far).alias("_greatest"), F.min(least_ahead).alias(
        "_least"
    )
    carryover = _aggregate_blocks(df, group_cols, *extremes).select(
        *keys,
        F.max("_greatest")
        .over(preceding_frame(block_window.orderBy("block")))
        .alias("_greatest"),
        F.min("_least")
        .over(preceding_frame(block_window.orderBy(F.desc("block"))))
        .alias("_least"),
    )

    row_window = Window.partitionBy(*keys)
    return (
        df.withColumn(
            greatest_so_far,
            F.max(greatest_so_far).over(
                cumulative_frame(row_window.orderBy(order_col))
            ),
        )
        .withColumn(
            least_ahead,
            F.min(least_ahead).over(
                preceding_frame(row_window.orderBy(F.desc(order_col)))
            ),
        )
        .join(carryover, keys, "left")
        .withColumn(greatest_so_far, F.greatest(greatest_so_far, "_greatest"))
        .withColumn(least_ahead, F.least(least_ahead, "_least"))
        .drop("_greatest", "_least")
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``previous`` column with ``value_col`` from the group's preceding row, like ``lag``.

    Values must be non-null, and rows that tie on ``order_cols`` must have the same value.
    """
    keys = [*group_cols, "block"]

    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    block_window = Window.partitionBy(*group_cols).orderBy("block")
    last_values = _aggregate_blocks(
        df, group_cols, F.max_by(value_col, sort_key).alias("_last")
    )
    carryover = last_values.select(
        *keys, F.lag("_last").over(block_window).alias("_carried")
    )

    return (
        df.withColumn(
            "previous",
            F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_cols)),
        )
        .join(carryover, keys, "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_carried")
    )


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    group_cols: Sequence[str],
    crowded: Column,
    tasks: int | None = None,
) -> DataFrame:
    """As-of join each event to its group's previous and next observation, with no time limit.

    Both sides need a timestamp column ``at``. Adds ``value_before`` from the latest observation at
    or before the event, ``value_after`` from the earliest one after it, and the hourly ``block``
    used. An observation's ``value`` must be non-null, and equal for equal timestamps in a group.
    ``tasks`` sets the number of partitions used to sort the blocks and does not affect the result.
    """
    combined = events.unionByName(
        observations.select(*group_cols, "at", "value"), allowMissingColumns=True
    )
    combined = with_hour_blocks(combined, "at", crowded)
    keys = [*group_cols, "block"]
    is_event = F.isnull("value")

    observed_at = F.when(~is_event, F.col("at"))
    block_window = Window.partitionBy(*group_cols).orderBy("block")
    boundary_values = [
        F.min_by("value", observed_at).alias("first"),
        F.max_by("value", observed_at).alias("last"),
    ]
    carryover = _aggregate_blocks(combined, group_cols, *boundary_values).select(
        *keys,
        F.expr("lag(last) IGNORE NULLS").over(block_window).alias("_before"),
        F.expr("lead(first) IGNORE NULLS").over(block_window).alias("_after"),
    )

    row_window = Window.partitionBy(*keys).orderBy("at", is_event)
    nearest_values = {
        "value_before": F.expr("lag(value) IGNORE NULLS").over(row_window),
        "value_after": F.expr("lead(value) IGNORE NULLS").over(row_window),
    }
    if tasks:
        combined = combined.repartition(tasks, *keys)
    return (
        combined.withColumns(nearest_values)
        .filter(is_event)
        .join(carryover, keys, "left")
        .select(
            *events.columns,
            "block",
            F.coalesce("value_before", "_before").alias("value_before"),
            F.coalesce("value_after", "_after").alias("value_after"),
        )
    )


def with_range_partitioned_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add row-by-row running sums for a sort order that has no natural blocks.

    Hot keys are range-partitioned and the partition IDs are used as blocks. This also spreads
    large sets of exact duplicates across partitions.
    """
    spark = df.sparkSession
    is_hot_key = build_hot_key_condition(df, F.xxhash64(*group_cols))
    group_window = cumulative_frame(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    regular_sums = df.filter(~is_hot_key).withColumns(
        {n: F.sum(v).over(group_window) for n, v in sums.items()}
    )
    hot_df = df.filter(is_hot_key)
    if hot_df.isEmpty():
        return regular_sums

    # The generated IDs and the sampled range bounds are nondeterministic, so checkpoint both.
    hot_df = checkpoint_dataframe(
        hot_df.withColumn("_id", F.monotonically_increasing_id())
    )
    num_partitions = max(
        hot_df.count() // get_max_task_rows(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    partitioned = hot_df.repartitionByRange(
        num_partitions, *group_cols, *order_cols, "_id"
    )
    partitioned = checkpoint_dataframe(
        partitioned.withColumn("block", F.spark_partition_id())
    )
    return regular_sums.union(
        with_running_sums(partitioned, group_cols, [*order_cols, "_id"], sums).select(
            regular_sums.columns
        )
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``."""
    numbered = with_range_partitioned_sums(
        df, group_cols, order_cols, {output_col: F.lit(1)}
    )
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))


def with_streaks(hours: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``streak`` ID shared by consecutive hours of a group (gaps and islands).

    Requires one row per group and ``hour_end``. That bounds the group size, so no blocks are used.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("hour_end")
    )
    return hours.withColumn("streak", hour_number("hour_end") - row_number)


def aggregate_hour_streaks(
    hours: DataFrame, group_cols: Sequence[str], min_hours: int, *aggregates: Column
) -> DataFrame:
    """Return the bounds, length and ``aggregates`` of each streak of at least ``min_hours``."""
    return (
        with_streaks(hours, group_cols)
        .groupBy(*group_cols, "streak")
        .agg(
            F.min("hour_end").alias("first_hour_end"),
            F.max("hour_end").alias("last_hour_end"),
            F.count("*").alias("hours"),
            *aggregates,
        )
        .filter(F.col("hours") >= min_hours)
        .drop("streak")
    )
