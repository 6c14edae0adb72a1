"""Tests for connected components, using edge partitions small enough to force multiple passes."""

import random
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest

from shiftledger.operators import components
from tests.compare import sorted_records


def long_chain(dice):
    return list(pairwise(dice.sample(range(10**18), 3000)))


def star_and_scatter(dice):
    star_edges = [(999_999, leaf) for leaf in range(1000)]
    return star_edges + [
        (dice.randrange(900, 4000), dice.randrange(900, 4000)) for _ in range(1500)
    ]


def reference_components(edges):
    group_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((group_by_node[a], group_by_node[b]), key=len)
        larger |= smaller
        group_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(group)
        for group in {id(group): group for group in group_by_node.values()}.values()
    }


@pytest.mark.parametrize("make_edges", [long_chain, star_and_scatter])
def test_components_match_reference_within_bounded_passes(
    spark, monkeypatch, make_edges
):
    edges = make_edges(random.Random(5))
    pass_spy = Mock(wraps=components._roots_within_pieces)
    monkeypatch.setattr(components, "_roots_within_pieces", pass_spy)

    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    nodes_by_component = {}
    for node, component in sorted_records(
        components.connected_components(edges_df, piece_edges=200)
    ):
        nodes_by_component.setdefault(component, set()).add(node)

    assert {
        frozenset(group) for group in nodes_by_component.values()
    } == reference_components(edges)
    assert all(component in group for component, group in nodes_by_component.items())
    assert 1 < pass_spy.call_count <= 12
