"""All names, addresses, numbers and keys in this file are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.label_model import estimate_reliabilities
from shiftledger.llm.pii import find_pii, fit_span_models, mask_pii
from shiftledger.llm.pii_labelers import build_name_detector
from tests.llm.brute_force import find_rule_based_pii_spans
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
)

MASKING_CASES = {
    "😀 é a.b@mail.example, 10.0.0.255 ü": "😀 é [EMAIL], [IP] ü",
    "pay 4111 1111 1111 1111 or +44 20 7946 0000": "pay [CARD] or [PHONE]",
    "1.2.3.4@host.example": "[EMAIL]",
    "write to kim [at] post [dot] org soon": "write to [EMAIL] soon",
    "please call (202) 555-0143 today": "please call [PHONE] today",
    "my SSN: 219-09-9999.": "my SSN: [NATIONAL_ID].",
    "IBAN DE89 3704 0044 0532 0130 00 it is": "IBAN [IBAN] it is",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[CREDENTIAL]"',
    "Dear Maria Schmidt, hello": "Dear [NAME], hello",
    "My name is Tobias Lindqvist.": "My name is [NAME].",
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef01234567 is in",
    "version 300.1.2.999 of New York Times",
    "order 1234567890123456 for The Company",
    "Dear Valued Customer, hello",
    "Kabo Lemi said 12 or 3.5",
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "x",
        "1",
        "25",
        "256",
        "007",
        "_",
    ]
    fragments += [
        "1.2.3.4",
        "4111111111111111",
        "378282246310005",
        "+1 (202) 555-0143",
        "\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(1500)
    ]
    rows += [
        (2000 + n, text) for n, text in enumerate([*MASKING_CASES, *NON_PII_TEXTS] * 20)
    ]
    rows += [
        (5000 + n, random_text(rng, 50).title()) for n in range(20)
    ] + edge_case_rows(rng)
    docs_df = make_documents(spark, rows)
    return rows, docs_df, fit_span_models(docs_df)


def test_rule_based_spans_match_reference_implementation(corpus):
    rows, docs_df, models = corpus
    pii_df = find_pii(docs_df, models)
    spans = Counter(
        (row.doc_id, tuple(tuple(span)[:3] for span in row.spans if span.certain))
        for row in pii_df.collect()
    )
    assert spans == Counter(
        (doc_id, find_rule_based_pii_spans(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(pii_df)


def test_masking_includes_predicted_spans_and_preserves_other_text(corpus):
    rows, docs_df, models = corpus
    masked_df = mask_pii(docs_df, models)
    assert masked_df.columns == docs_df.columns
    test_cases_df = masked_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 1999")
    expected = Counter(
        (doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows[1500:]
    )
    assert row_multiset(test_cases_df, "doc_id", "text") == expected


def test_handles_long_character_runs_and_many_spans(spark, corpus):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    texts += ["é a@b.c " * 20_000, "+1" + "-" * 100_000, "A" + "a" * 200_000 + " b"]
    pii_df = find_pii(make_documents(spark, enumerate(texts)), corpus[2])
    spans_by_doc = [row.spans for row in sorted(pii_df.collect())]
    assert [len(spans) for spans in spans_by_doc] == [0, 0, 0, 1, 20_000, 0, 0]
    assert spans_by_doc[4][-1].end == len(texts[4]) - 1


def test_detects_names_from_context_among_many_capitalised_words(spark):
    rng = random.Random(2)
    texts = [
        "Dear Yusuf Okafor, hello",
        "Regards,\nWanjiru Achterberg",
        "ask Prof. Ilse Varnhagen",
    ]
    docs_df = make_documents(
        spark, enumerate(texts + [random_text(rng, 100).title() for _ in range(200)])
    )
    spans_df = find_pii(docs_df).selectExpr("doc_id", "inline(spans)")
    assert set(row_multiset(spans_df, "doc_id", "start", "end")) == {
        (0, 5, 17),
        (1, 9, 27),
        (2, 10, 24),
    }


def test_supports_custom_gazetteers(spark):
    docs_df = make_documents(
        spark, [(1, "so Kabo Lemi said"), (2, "so Maria Schmidt said")] * 20
    )
    masked_df = mask_pii(
        docs_df, detectors={"name": build_name_detector(["Kabo"], ["Lemi"])}
    )
    assert set(row_multiset(masked_df, "text")) == {
        ("so [NAME] said",),
        ("so Maria Schmidt said",),
    }


def test_empty_input_returns_no_models_or_spans(spark):
    assert fit_span_models(make_documents(spark, [])) == {}
    assert find_pii(make_documents(spark, [])).count() == 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.3
    accuracy = np.array([0.95, 0.85, 0.7, 0.55])
    is_correct = rng.random((len(true_labels), 4)) < accuracy
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    _, vote_probabilities = estimate_reliabilities(
        vote_patterns, counts, np.full(len(counts), np.nan)
    )
    assert vote_probabilities[:, 1, 2] / 0.7 == pytest.approx(accuracy, abs=0.03)
    assert vote_probabilities[:, 0, 0] / 0.7 == pytest.approx(accuracy, abs=0.03)
