import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.prefix_trie import MAX_TURNS_PER_ROW, build_prefix_trie
from shiftledger.operators.skew import TASK_ROWS_CONF
from tests.llm.corpus import row_multiset
from tests.llm.dialogue import (
    make_conversations,
    group_sorted_turns,
    edge_case_turns,
    sha256,
    expected_trie_nodes,
)


def branching_rows(rng):
    """Generate turn rows for synthetic conversations that branch off prefixes of earlier ones."""
    conversations = [[("user", "aé")] * 70]
    for _ in range(150):
        parent = rng.choice(conversations)
        new_turns = [
            (rng.choice("ab"), rng.choice(["", "aé", "xyz"]))
            for _ in range(rng.choice([0, 1, 3, 9]))
        ]
        conversations.append(
            parent[: rng.choice([0, 1, 2, 4, 7, 8, 9, 32, 64, 99])] + new_turns
        )
    conv_ids = rng.sample(range(-200_000, 200_000, 1000), len(conversations))
    return [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for n, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    "row_turns, rows_per_task", [(MAX_TURNS_PER_ROW, 1_000_000), (8, 40)]
)
def test_nodes_match_brute_force_prefix_enumeration(
    spark, settings, row_turns, rows_per_task
):
    settings(
        {
            TASK_ROWS_CONF: str(rows_per_task),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    rng = random.Random(1)
    rows = branching_rows(rng) + edge_case_turns(rng)
    trie_df = build_prefix_trie(make_conversations(spark, rows), row_turns=row_turns)
    assert row_multiset(trie_df) == Counter(
        expected_trie_nodes(group_sorted_turns(rows))
    )


def test_supports_members_without_turns_and_custom_size(spark):
    turns_df = make_conversations(spark, [(2, 0, "user", "hi"), (10, 0, "user", "hi")])
    members_df = make_conversations(spark, [(1,), (2,), (1,), (None,)])
    assert row_multiset(build_prefix_trie(turns_df, members_df, size=F.lit(7))) == {
        (1, 0, None, 3, 1, 1, 7, sha256("1")): 1,
        (2, 1, 1, 2, 0, 1, 7, sha256("2,10")): 1,
    }
    assert row_multiset(build_prefix_trie(turns_df.limit(0), members_df)) == {
        (1, 0, None, 2, 0, 1, 0, sha256("1,2")): 1
    }


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(make_conversations(spark, [])).count() == 0
