"""Utilities for detecting data skew and distributing hot keys across tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.numeric import as_column

TASK_ROWS_CONF = "spark.shiftledger.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

# Below this row count, splitting a key costs more than it saves, regardless of its share of rows.
_MIN_SKEW_ROWS = 2_000

# Maximum number of hot keys to collect to the driver.
_MAX_HOT_KEYS = 1_000

# Maximum row count for broadcasting a narrow table (roughly 20 MB).
BROADCAST_ROWS = 250_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def compute_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and keeps each task within the row limit.

    AQE sizes partitions by compressed bytes, so it would assign millions of narrow rows to one task.
    """
    return max(
        rows // get_max_task_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )


def find_largest_groups(
    rows: DataFrame, key: Column | str, count: int, size_threshold: int = 0
) -> tuple[int, list[tuple]]:
    """Return the total row count and the top ``count`` keys with their sizes, in a single pass.

    Null keys and keys with at most ``size_threshold`` rows only contribute to the total.
    """
    candidate_key = F.when(F.col("count") > size_threshold, F.col("key")).alias("key")
    group_sizes = (
        rows.groupBy(as_column(key).alias("key"))
        .count()
        .select(candidate_key, "count")
        .rollup("key")
        .agg(F.sum("count").alias("rows"), F.grouping("key").alias("is_total"))
        .filter("is_total = 1 OR key IS NOT NULL")
        .orderBy(F.desc("is_total"), F.desc("rows"), "key")
        .take(count + 1)
    )
    return group_sizes[0].rows if group_sizes else 0, [
        (row.key, row.rows) for row in group_sizes[1:]
    ]


class KeySkew(NamedTuple):
    """A table's hot key predicate (``crowded``), total row count and hot key row count."""

    crowded: Column
    rows: int
    crowded_rows: int


def measure_key_skew(rows: DataFrame, key: Column | str) -> KeySkew:
    """Count rows per key and build a predicate that matches the hot keys.

    A key is hot if it exceeds the per-task row limit or one core's share of the table. If there are
    too many hot keys to list, the predicate matches every key. If there are none, it is a literal
    false, so Catalyst prunes the hot key branch of the plan.
    """
    spark, key = rows.sparkSession, as_column(key)
    threshold = get_max_task_rows(spark)
    total_rows, largest_groups = find_largest_groups(
        rows, key, _MAX_HOT_KEYS + 1, min(threshold, _MIN_SKEW_ROWS)
    )
    threshold = min(threshold, total_rows / spark.sparkContext.defaultParallelism)

    hot_keys = [value for value, count in largest_groups if count > threshold]
    if not hot_keys or len(hot_keys) > _MAX_HOT_KEYS:
        return KeySkew(F.lit(bool(hot_keys)), total_rows, total_rows if hot_keys else 0)
    hot_row_count = sum(count for _, count in largest_groups if count > threshold)
    return KeySkew(key.isNotNull() & key.isin(hot_keys), total_rows, hot_row_count)


def build_hot_key_condition(rows: DataFrame, key: Column | str) -> Column:
    """Return only the hot key predicate from :func:`measure_key_skew`."""
    return measure_key_skew(rows, key).crowded


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small; larger tables use a shuffle join."""
    count = rows.count() if count is None else count
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before its rows are exploded."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def build_lookup_table(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per ``key``, for joining to a table that may be skewed on that key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. With a plain
    ``groupBy``, the join would reuse the aggregate's partitioning and prevent that optimization.
    Grouping by a struct of the key columns forces another shuffle of this small side.
    """
    key_struct = F.struct(*key).alias("_key")
    if not aggregates:
        return rows.select(key_struct).distinct().select("_key.*")
    aggregated_df = rows.groupBy(key_struct).agg(*aggregates)
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def block_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], block_rows: int
) -> DataFrame:
    """Perform a salted inner join on a many-to-many key.

    Such a join outputs far more rows than it reads, which AQE cannot anticipate. For each key, the
    ``left_df`` rows are hashed into blocks of about ``block_rows`` and the ``right_df`` rows are
    replicated to every block. The blocks are then distributed across all shuffle partitions.
    """
    block_counts_df = build_lookup_table(
        left_df, key, F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_block(df: DataFrame, block_id: Column) -> DataFrame:
        with_block_df = (
            df.join(block_counts_df, list(key))
            .withColumn("_block", block_id)
            .drop("_blocks")
        )
        return with_block_df.repartition(num_partitions, *key, "_block")

    salted_df = partition_by_block(
        left_df, F.pmod(F.xxhash64(*left_df.columns), "_blocks")
    )
    replicated_df = partition_by_block(
        right_df, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    return replicated_df.join(salted_df.hint("shuffle_hash"), [*key, "_block"]).drop(
        "_block"
    )
