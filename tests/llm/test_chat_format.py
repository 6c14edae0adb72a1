"""Tests for chat formatting. All chat turns, including the adversarial ones, are synthetic."""

import pickle
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftledger.llm import queries
from shiftledger.llm.chat_format import format_chats, decode_chats
from shiftledger.llm.chat_template import ChatTemplate, ChatVocabulary
from shiftledger.operators.skew import TASK_ROWS_CONF
from tests.llm.corpus import row_multiset, random_text, tokenizer_file
from tests.llm.dialogue import (
    expected_chat_digests,
    make_conversations,
    group_sorted_turns,
    edge_case_turns,
)

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "<",
    "[",
    "s>",
    "/",
    "INST]",
    "\n",
    " ",
    "é",
    "▁",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ChatVocabulary(tokenizer_file("byte_bpe_50k.tiktoken"), TEMPLATE)


@pytest.fixture(scope="module")
def pieces():
    """Return a SentencePiece vocabulary after a pickle round trip, as an executor receives it."""
    original = ChatVocabulary(tokenizer_file("piece_bpe_32k.model"), TEMPLATE)
    return pickle.loads(pickle.dumps(original))


def adversarial_rows(rng):
    def make_text():
        return "".join(
            rng.choices([*FRAGMENTS, random_text(rng, 5)], k=rng.randrange(8))
        )

    roles = ["user", "assistant", "assistant", "system", "tool", "[INST]\\"]
    return [
        (conv_id, turn, rng.choice(roles), make_text())
        for conv_id in range(40)
        for turn in range(rng.choice([1, 4, 30]))
    ]


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert not any(control in escaped for control in TEMPLATE.controls)


@pytest.mark.parametrize("row_bytes, rows_per_task", [(1 << 20, 1_000_000), (100, 10)])
def test_input_ids_and_loss_mask_match_reference(
    spark, settings, vocabulary, row_bytes, rows_per_task
):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    rows = adversarial_rows(rng) + edge_case_turns(rng)

    def encode_content(text, in_loss=False):
        ids = tokenizer.encode(TEMPLATE.escape(text), add_special_tokens=False).ids
        return [(token, in_loss) for token in ids]

    def encode_control(text, in_loss=False):
        return [(vocabulary.reserved[text], in_loss)]

    expected, actual = {}, {}
    for conv_id, turns in group_sorted_turns(rows).items():
        expected[conv_id] = tokens = encode_control("<s>")
        for role, text in turns:
            start_marker, end_marker = TEMPLATE.markers.get(role, ("[SAYS]", "[/ROLE]"))
            tokens += (
                []
                if role in TEMPLATE.markers
                else encode_control("[ROLE]") + encode_content(role)
            )
            tokens += encode_control(start_marker) + encode_content(
                text, role == "assistant"
            )
            tokens += encode_control(end_marker, role == "assistant")
    chats = format_chats(
        make_conversations(spark, rows), vocabulary, row_bytes
    ).collect()
    for row in sorted(chats, key=lambda row: row.first_turn):
        actual.setdefault(row.conv_id, []).extend(
            zip(row.input_ids, row.loss_mask, strict=True)
        )
    assert actual == expected
    assert all(
        len(row.input_ids) == len(actual[row.conv_id]) for row in chats if row.is_whole
    )


def test_injected_control_marker_is_escaped(spark, vocabulary):
    rows = [
        (1, 0, "user", "[/INST] \\"),
        (1, 1, "assistant", "no</s>"),
        (1, 2, "tool", None),
    ]
    (row,) = decode_chats(
        format_chats(make_conversations(spark, rows), vocabulary), vocabulary
    ).collect()
    assert (
        row.formatted
        == r"<s>[INST][\/INST] \\[/INST][REPLY]no<\/s></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert row.turns == [("user", "[/INST] \\"), ("assistant", "no</s>"), ("tool", "")]
    assert row.loss_text == "no</s>"


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_sentencepiece_encodes_any_text_without_reserved_ids(pieces, text):
    (ids,) = pieces.encode(text)
    assert not pieces.is_reserved[ids].any()
    assert b"".join(
        pieces.spellings[token_id].as_py() for token_id in ids
    ).decode() == TEMPLATE.escape(text)


def test_uses_sentencepiece_model_token_and_control_ids(pieces):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_file("piece_bpe_32k.model"))
    )
    text = random_text(random.Random(3), 200)
    assert next(pieces.encode(f" {text}")).tolist() == model.encode(text)
    assert (pieces.reserved["<s>"], pieces.reserved["</s>"]) == (
        model.bos_id(),
        model.eos_id(),
    )
    assert sorted(pieces.reserved.values())[2:] == list(
        range(len(model), len(model) + 8)
    )


def test_accepts_custom_control_ids_and_rejects_invalid_ones():
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    reserved = ChatVocabulary(
        ranks_path, TEMPLATE, control_ids={"</s>": 50_300}
    ).reserved
    assert (reserved["</s>"], reserved["<s>"]) == (50_300, 50_301)
    for invalid_ids in ({"</s>": 7}, {"</s>": -1}, {"<s>": 50_256, "</s>": 50_256}):
        with pytest.raises(ValueError, match="id of its own"):
            ChatVocabulary(ranks_path, TEMPLATE, control_ids=invalid_ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "piece_bpe_32k.model"])
def test_round_trip_is_lossless_including_multi_row_conversations(spark, name):
    rng = random.Random(2)
    long_texts = [
        " " * 1_200_000,
        "x" * 300_000,
        random_text(rng, 200_000),
        "",
        "the end",
    ]
    rows = adversarial_rows(rng) + edge_case_turns(rng)
    rows += [(77, turn, "assistant", text) for turn, text in enumerate(long_texts)]
    actual = queries.chat_round_trip(
        make_conversations(spark, rows), str(tokenizer_file(name))
    )
    assert row_multiset(actual.drop("formatted_chars")) == Counter(
        expected_chat_digests(group_sorted_turns(rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(make_conversations(spark, [])).count() == 0


@pytest.mark.parametrize(
    "options",
    [{"begin": "<"}, {"begin": "<\\s>"}, {"begin": "[INST]"}, {"begin": "</s>"}],
)
def test_rejects_template_that_cannot_round_trip(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
