"""Helpers for reading file scan metrics from an executed query plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _walk_plan(plan) -> Iterator:
    yield plan
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def count_scanned_partitions(df: DataFrame, table: str) -> set[int]:
    """Execute the query and return the distinct partition counts read by scans of a stored table."""
    df.collect()
    return {
        node.metrics().apply("numPartitions").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.getClass().getSimpleName() == "FileSourceScanExec"
        and f"/{table}/write=" in node.relation().location().rootPaths().toString()
    }
