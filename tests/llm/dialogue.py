"""Synthetic test conversations and reference implementations of the conversation operators."""

import hashlib
import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import random_text, table

Dialogues = dict[int | None, list[tuple[str, str]]]


def make_conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    turns = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns.selectExpr(
        "*", *(f"0 AS {name}" for name in ("depth", "place", "turns", "name", "high"))
    )


def edge_case_turns(rng: random.Random) -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicates, extreme IDs and a very long text."""
    return [
        (9001, 0, None, None),
        (9002, 0, "", ""),
        (9003, 5, "user", "last"),
        (9003, None, "assistant", "first"),
        (9004, 1, "user", "tied"),
        (9004, 1, "assistant", "tied"),
        (9004, 1, "assistant", "tied"),
        (9005, 0, "us", "era"),
        (9006, 0, "user", "a"),
        (None, 0, "user", "nobody's"),
        (-(2**63), 0, "tool 😀", "Ünï İ 漢字\u00a0\x00\r\n"),
        (2**63 - 1, 0, "assistant", random_text(rng, 60_000)),
    ]


def group_sorted_turns(rows: Iterable[tuple]) -> Dialogues:
    dialogues = defaultdict(list)
    for conv_id, turn, role, text in rows:
        dialogues[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in dialogues.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_trie_nodes(dialogues: Dialogues) -> list[tuple]:
    """Return the expected row for each trie node by listing the conversations with each prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(dialogues.keys() - {None}):
        for depth in range(len(dialogues[conv_id]) + 1):
            ids_by_prefix[tuple(dialogues[conv_id][:depth])].append(conv_id)

    children_by_prefix, nodes = defaultdict(list), []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        num_leaves = sum(child[5] for child in children) or 1
        saved_bytes = sum(child[6] for child in children)
        saved_bytes += (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        terminal_ids = ",".join(
            str(member) for member in conv_ids if len(dialogues[member]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                len(children),
                num_leaves,
                saved_bytes,
                sha256(terminal_ids),
            )
        )
        children_by_prefix[prefix[:-1]].append(nodes[-1])
    return nodes


def expected_chat_digests(dialogues: Dialogues) -> list[tuple]:
    """Return each conversation's turn count and digest, and its assistant text length and digest."""
    rows = []
    for conv_id, turns in dialogues.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        rows.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return rows
