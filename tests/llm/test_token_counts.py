import json
import pickle
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftledger.llm.pre_tokens import (
    UNUSUAL_CHARACTER_PATTERN,
    PreTokenSplitter,
    build_subword_tokenizer,
)
from shiftledger.llm.token_counts import count_tokens, load_tokenizer
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    tokenizer_file,
)

TEXT_FRAGMENTS = [
    *"It's|I'LL|'RE|1234|²½|e\u0301|\u0301|ΟΔΟΣ|İ|ß|漢字|😀|“so”|…|!!|a_b".split("|"),
    *[" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\0"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"],
]


@pytest.mark.parametrize(
    "name, frequent",
    [
        ("word_bpe_49k.json", 100),
        ("word_bpe_49k.json", 10**6),
        ("byte_bpe_50k.json", 0),
    ],
)
def test_counts_match_huggingface_tokenizers(spark, name, frequent):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices([*TEXT_FRAGMENTS, random_text(rng, 5)], k=20)))
        for n in range(300)
    ]
    rows += [*edge_case_rows(rng), (300, "ab" * 20_000)]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )
    assert (
        row_multiset(
            count_tokens(make_documents(spark, rows), tokenizer_file(name), frequent)
        )
        == expected
    )


@pytest.mark.parametrize("frequent", [20, 10**6])
def test_counts_match_sentencepiece(spark, frequent):
    rng = random.Random(2)
    path = tokenizer_file("piece_bpe_32k.model")
    fragments = [*TEXT_FRAGMENTS, "▁", " " * 19, "<s>", "<unk>"]
    rows = [
        (n, "".join(rng.choices([*fragments, random_text(rng, 5)], k=n % 20)))
        for n in range(600)
    ]
    rows += edge_case_rows(rng)
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    expected = Counter(
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    counts_df = count_tokens(make_documents(spark, rows), path, frequent)
    assert row_multiset(counts_df, "doc_id", "n_tokens") == expected


def test_fast_path_characters_match_reference_pre_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    config = json.loads(path.read_bytes())
    reference_tokenizer = Tokenizer.from_file(str(path))
    splitter = PreTokenSplitter(config)
    subword_pre_tokenizer = build_subword_tokenizer(config).pre_tokenizer
    fast_path_chars = [
        chr(n) for n in range(0x3000) if not UNUSUAL_CHARACTER_PATTERN.match(chr(n))
    ]
    for c in fast_path_chars:
        text = f"{c}a{c}{c}1{c}.{c} {c} {c}'{c}"
        expected = reference_tokenizer.pre_tokenizer.pre_tokenize_str(
            reference_tokenizer.normalizer.normalize_str(text)
        )
        pre_tokens = splitter.split(pa.array([text]))[0].to_pylist()
        actual = [
            subword_pre_tokenizer.pre_tokenize_str(piece)[0][0] for piece in pre_tokens
        ]
        assert sorted(actual) == sorted(piece for piece, _ in expected), repr(c)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows, name):
    counts_df = count_tokens(make_documents(spark, rows), tokenizer_file(name))
    assert counts_df.collect() == [(1, 0, 0)] * len(rows)


def test_rejects_tokenizer_without_pre_tokenizer():
    with pytest.raises(ValueError):
        PreTokenSplitter(
            {"added_tokens": [], "normalizer": None, "pre_tokenizer": None}
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_broadcast_model_can_be_unpickled_without_this_package(name):
    _, model, _ = load_tokenizer(tokenizer_file(name))
    assert b"shiftledger" not in pickle.dumps(model)
