"""The insults in this file are nonsense words used as synthetic test data."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm.crf import fit_crf, forward_backward
from shiftledger.llm.toxic_tokens import tokenize
from shiftledger.llm.toxicity import (
    drop_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    apply_random_edits,
    make_labels,
    edge_case_rows,
    random_text,
)

INSULTS = ["grumpf", "Snargle", "vexwort", "pfuiwurst", "pfuiwanst", "pfuiwicht"]


def insert_insults(rng, text):
    words = text.split()
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(10, 200)) for _ in range(1200)]
    rows = [
        (n, text if n % 8 else insert_insults(rng, text))
        for n, text in enumerate(texts)
    ]
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    toxic_template = insert_insults(rng, random_text(rng, 200))
    rows += [
        (-8 * n, apply_random_edits(rng, toxic_template, 1)) for n in range(1, 600)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if n < 800] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    edge_cases = edge_case_rows(rng)
    docs_df = make_documents(spark, rows + edge_cases)
    return (
        docs_df,
        len(edge_cases),
        fit_toxicity_model(docs_df, make_labels(spark, labels)),
    )


def test_drops_unseen_toxic_documents_and_keeps_non_toxic(corpus):
    docs_df, edge_case_count, model = corpus
    filtered_df = drop_toxic_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    unseen_df = filtered_df.filter("doc_id BETWEEN 800 AND 1199")
    assert row_multiset(unseen_df, "doc_id") == {
        (n,): 1 for n in range(800, 1200) if n % 8
    }
    assert (
        filtered_df.filter(
            "doc_id IS NULL OR doc_id NOT BETWEEN -9000 AND 1199"
        ).count()
        == edge_case_count
    )


def test_span_offsets_cover_toxic_words(spark, corpus):
    text = "😀 ñu “GRUMPF snargle”, kabo pfuiwurst"
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), corpus[2]).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "GRUMPF snargle",
        "pfuiwurst",
    ]
    assert row.score > 0.9


def reference_toxicity_scores(model, text):
    tagger = model.tagger
    tokens = tokenize(pa.array([text or ""]))
    emissions = np.full(len(tokens.words), tagger.bias)
    for feature, values, weights in zip(
        tokens.features(), tagger.values, tagger.weights
    ):
        weight_by_value = dict(zip(values.to_pylist(), weights))
        emissions += [weight_by_value.get(value, 0.0) for value in feature.to_pylist()]
    unary_potentials = [
        np.array([1, math.exp(emissions[word])]) for word in tokens.word
    ]

    def pass_messages(potentials):
        message = np.ones(2)
        transition = np.array([[1, 1], [1, math.exp(tagger.coupling)]])
        for potential in potentials:
            yield message
            message = (message * potential) @ transition / (message @ potential)

    beliefs = map(
        math.prod,
        zip(
            pass_messages(unary_potentials),
            unary_potentials,
            [*pass_messages(unary_potentials[::-1])][::-1],
        ),
    )
    marginals = [inside / (outside + inside) for outside, inside in beliefs]
    spans = []
    for is_toxic, run in itertools.groupby(
        range(len(marginals)), lambda i: marginals[i] >= 0.5
    ):
        token_indices = list(run)
        spans += (
            [(tokens.start[token_indices[0]], tokens.end[token_indices[-1]])]
            if is_toxic
            else []
        )
    density = math.tanh(100 * sum(marginals) / max(len(marginals), 100))
    summary_features = [1, *sorted([*marginals, 0, 0], reverse=True)[:2], density]
    return 1 / (1 + math.exp(-model.summary_weights @ summary_features)), spans


def test_scores_and_spans_match_reference_implementation(corpus):
    docs_df, _, model = corpus
    subset_df = docs_df.filter("doc_id BETWEEN 1000 AND 9003")
    text_by_id = dict(subset_df.select("doc_id", "text").collect())
    for row in score_toxicity(subset_df, model).collect():
        score, spans = reference_toxicity_scores(model, text_by_id[row.doc_id])
        assert (row.score, row.spans) == (pytest.approx(score), spans)


@pytest.mark.parametrize(
    "known, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, is_toxic):
    docs_df = make_documents(spark, [(1, "a b"), (2, None), (3, "c")])
    model = fit_toxicity_model(docs_df, make_labels(spark, known))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([scores[0]] * 3) and (scores[0] >= 0.5) == is_toxic
    assert score_toxicity(make_documents(spark, []), model).count() == 0


def test_tokens_do_not_cross_document_boundaries():
    tokens = tokenize(pa.array(["Ab", "cd é", "", "—x"]))
    assert tokens.words.take(tokens.word).to_pylist() == ["ab", "cd", "é", "x"]
    assert list(zip(tokens.owner, tokens.start, tokens.end)) == [
        (0, 0, 2),
        (1, 0, 2),
        (1, 3, 4),
        (3, 1, 2),
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 6, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    has_transition = np.append(False, rng.random(length - 1) < 0.8)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pairwise_features = (
        tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_transition
    )
    weights = np.exp(tag_sequences @ emissions + 1.7 * pairwise_features.sum(axis=1))

    marginals = forward_backward(emissions, 1.7, has_transition)
    assert marginals.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.joined == pytest.approx(
        weights @ pairwise_features / weights.sum()
    )
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_learns_toxicity_that_depends_on_previous_word():
    words = np.random.default_rng(1).choice([0, 1, 2], 5000, p=[0.7, 0.1, 0.2])
    tags = (words == 1) | (words == 2) & (np.roll(words, 1) == 1)
    weights, bias, coupling = fit_crf(words[:, None], tags, np.arange(5000) > 0)
    test_words = np.array([0, 2, 0, 1, 2, 0])
    marginals = forward_backward(
        bias + weights[test_words], coupling, np.arange(6) > 0
    ).inside
    assert marginals[1] < 0.05 and marginals[3] > 0.95 and marginals[4] > 0.3
