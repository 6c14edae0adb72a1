"""Connected components for graphs that may contain very long paths."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.sources.workspace import checkpoint_dataframe

# The number of edges that one task holds in memory.
MAX_PARTITION_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, piece_edges: int = MAX_PARTITION_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component`` id, one of its member nodes.

    Uses iterative graph contraction. Each iteration splits the edges into partitions of bounded
    size and contracts each partition's local components into single nodes. Nodes that appear in
    several partitions produce the edges of the next, strictly smaller graph. Edges are
    range-partitioned by id, so a path of nearby ids collapses at once. Roots are chosen by hash, so
    any other path loses a fixed fraction of its nodes per iteration, whereas label propagation
    would advance by only one edge.
    """
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    labels_by_iteration: list[DataFrame] = []
    remaining_edges = checkpoint_dataframe(edges.select("a", "b").distinct())
    edge_count = remaining_edges.count()
    while edge_count:
        num_partitions = max(
            math.ceil(edge_count / piece_edges),
            1 if labels_by_iteration else min_partitions,
        )
        roots = checkpoint_dataframe(
            _roots_within_pieces(
                remaining_edges, num_partitions, seed=len(labels_by_iteration)
            )
        )
        labels = roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        labels_by_iteration.append(labels)
        if num_partitions == 1:
            break
        cross_partition_edges = roots.join(labels, "node").filter(
            F.col("root") != F.col("component")
        )
        remaining_edges = checkpoint_dataframe(
            cross_partition_edges.selectExpr("component AS a", "root AS b").distinct()
        )
        edge_count = remaining_edges.count()

    if not labels_by_iteration:
        return remaining_edges.selectExpr("a AS node", "b AS component")
    final_labels = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        component_mapping = checkpoint_dataframe(
            final_labels.toDF("component", "merged_into")
        )
        final_labels = labels.join(component_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return final_labels


def _roots_within_pieces(edges: DataFrame, pieces: int, seed: int) -> DataFrame:
    """Find the lowest-``priority`` ``root`` reachable from each ``node`` within each partition."""

    # Nested so that it is pickled by value: executors do not need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, a_priority, b_priority = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        priorities, first_indices, endpoint_indices = np.unique(
            np.concatenate([a_priority, b_priority]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([a, b])[first_indices]
        left, right = np.split(endpoint_indices, 2)

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            endpoint_roots = root[left], root[right]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priorities[root]}
        )

    # For a fixed seed this hash is one-to-one on 64-bit ids, so a priority also identifies its node.
    priority_columns = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("a", "b")
    ]
    partitioned = (
        edges.repartitionByRange(pieces, "a", "b") if pieces > 1 else edges.coalesce(1)
    )
    return partitioned.select("a", "b", *priority_columns).mapInArrow(
        find_roots, "node bigint, root bigint, priority bigint"
    )
