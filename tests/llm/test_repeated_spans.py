import random
import string
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.prefix_free import PrefixFreeParser
from shiftledger.llm.repeated_spans import SHARD_CONTEXTS, remove_repeated_spans
from tests.llm.brute_force import without_repeats
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def repetitive_rows(length):
    rng = random.Random(length)
    source = random_text(rng, length)

    def sample_passage():
        start = rng.randrange(length)
        return source[
            start : start + rng.randint(length - length // 8, length + length // 4)
        ]

    def make_periodic_text():
        pattern = "".join(
            rng.choices("ab ", k=rng.choice([1, 2, 3, 7, length // 3, length // 2]))
        )
        return (pattern * 2 * length)[: rng.randint(length // 2, 2 * length)]

    text_factories = [
        sample_passage,
        make_periodic_text,
        lambda: random_text(rng, rng.randrange(length // 2)),
    ]
    texts = [
        "".join(rng.choice(text_factories)() for _ in range(rng.randint(1, 3)))
        for _ in range(120)
    ]
    original = random_text(rng, length)
    texts += [apply_random_edits(rng, original, 4) for _ in range(12)]
    for size in (length - 1, length, length + 1):
        repeated_span = "".join(rng.choices("cdefgh", k=size))
        texts += [
            f"<{repeated_span}>",
            f"({repeated_span})",
            repeated_span,
            "z" * size + str(size),
        ]
    text_to_split = "".join(rng.choices("ijklmn", k=length + 2))
    texts += [text_to_split, text_to_split[: length // 2], text_to_split[length // 2 :]]
    return [*enumerate(texts), *edge_case_rows(rng)]


@pytest.mark.parametrize(
    "length, shard_contexts", [(400, SHARD_CONTEXTS), (400, 3), (21, SHARD_CONTEXTS)]
)
def test_removed_spans_match_brute_force(spark, settings, length, shard_contexts):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rows = repetitive_rows(length)
    result_df = remove_repeated_spans(
        make_documents(spark, rows), length, shard_contexts
    )
    assert row_multiset(result_df) == Counter(without_repeats(rows, length))


@pytest.mark.parametrize("shard_contexts", [SHARD_CONTEXTS, 1])
def test_reports_shorter_repeats_from_the_same_suffix_order(spark, shard_contexts):
    rows = repetitive_rows(400) + repetitive_rows(250)[:150]
    result_df = remove_repeated_spans(
        make_documents(spark, rows), 400, shard_contexts, report_from=250
    )
    expected_400, expected_250 = (
        without_repeats(rows, length) for length in (400, 250)
    )
    assert row_multiset(result_df) == Counter(
        (*row_400, row_250[2]) for row_400, row_250 in zip(expected_400, expected_250)
    )


def test_handles_skewed_trigger_with_many_contexts(spark):
    rng = random.Random(1)
    boilerplate = "A short notice that every page carries."[:37]

    def random_padding():
        return "".join(rng.choices(string.ascii_letters, k=5))

    rows = [
        (n, random_padding() + boilerplate + random_padding()) for n in range(50_000)
    ]
    expected = Counter(without_repeats(rows, 40))
    assert 10_000 < sum(bool(row[2]) for row in expected) < 45_000
    assert (
        row_multiset(remove_repeated_spans(make_documents(spark, rows), 40)) == expected
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0
    assert row_multiset(remove_repeated_spans(make_documents(spark, [(1, None)]))) == {
        (1, 0, (), b""): 1
    }


def test_phrase_suffixes_are_prefix_free():
    parser = PrefixFreeParser(24)
    text = "".join(random.Random(1).choices("ab", k=20_000)).encode()
    trigger_positions, _ = parser.triggers(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    suffixes = sorted(
        {
            text[start : end + parser.window]
            for previous, end in zip(trigger_positions, trigger_positions[1:])
            for start in range(previous + 1, end + 1)
        }
    )
    assert not any(
        later.startswith(earlier) for earlier, later in zip(suffixes, suffixes[1:])
    )
