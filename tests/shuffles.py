"""Helpers for reading shuffle metrics from an executed query plan."""

from pyspark.sql import DataFrame

from tests.scans import _walk_plan


def shuffle_partition_sizes(df: DataFrame) -> list[list[float]]:
    """Execute the query and estimate each shuffle's rows per partition from its byte sizes."""
    df.collect()
    shuffles = []
    for node in _walk_plan(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            row_count = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                [
                    row_count * size / max(sum(partition_bytes), 1)
                    for size in partition_bytes
                ]
            )
    return shuffles
