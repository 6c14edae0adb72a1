import random

import numpy as np
import pytest

from shiftledger.llm.fitting import fit_isotonic_knots
from shiftledger.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    extract_document_features,
    score_quality,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    make_labels,
    edge_case_rows,
    random_text,
)


def corrupt_text(rng, text):
    """Apply a randomly chosen corruption to produce synthetic low-quality text."""
    words = text.split()
    return rng.choice(
        [text.upper(), " ".join(words[:3] * 20), "#$ ".join(words), "\n".join(words)]
    )


def test_classifies_unseen_documents_with_calibrated_scores(spark):
    rng = random.Random(1)
    is_good = [rng.random() < 0.7 for _ in range(3000)]
    texts = [random_text(rng, rng.randint(20, 200)) + "." for _ in is_good]
    rows = [
        (n, text if is_good[n] else corrupt_text(rng, text))
        for n, text in enumerate(texts)
    ]
    noisy_labels = [(n, int(is_good[n] != (rng.random() < 0.1))) for n in range(2000)]
    noisy_labels += [(None, 1), (5, None), noisy_labels[0], (10**9, 0)]
    edge_cases = edge_case_rows(rng)

    scored_rows = score_quality(
        make_documents(spark, rows + edge_cases), make_labels(spark, noisy_labels)
    ).collect()
    score_by_id = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_cases)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert score_by_id[9001] == score_by_id[9002]
    assert (
        np.mean([(score_by_id[n] >= 0.5) == is_good[n] for n in range(2000, 3000)])
        > 0.98
    )
    good_scores = [score_by_id[n] for n in range(2000, 3000) if is_good[n]]
    assert np.mean(good_scores) == pytest.approx(0.9, abs=0.03)


def test_scores_match_dense_ridge_with_leave_one_out_calibration(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(20, 80)) for _ in range(80)]
    texts = [
        corrupt_text(rng, text) if n % 3 == 0 else text for n, text in enumerate(texts)
    ]
    labels = np.array([(n % 3 > 0) != (rng.random() < 0.15) for n in range(80)], int)
    docs_df = make_documents(spark, enumerate(texts))
    model = fit_quality_model(
        extract_document_features(docs_df),
        make_labels(spark, enumerate(labels.tolist())),
        32,
    )
    features = model.features(
        np.array([compute_document_statistics(text.encode()) for text in texts])
    )

    def fit_ridge(train_rows):
        gram = features[train_rows].T @ features[train_rows] + 0.03 * np.eye(32)
        return np.linalg.solve(
            gram, features[train_rows].T @ (labels[train_rows] - labels.mean())
        )

    indices = np.arange(80)
    loo_predictions = np.array([features[i] @ fit_ridge(indices != i) for i in indices])
    bin_ids = np.unique_inverse(np.floor(loo_predictions * 500)).inverse_indices
    counts = np.bincount(bin_ids)
    calibration_curve = fit_isotonic_knots(
        *(np.bincount(bin_ids, x) / counts for x in (loo_predictions, labels)), counts
    )
    scores = [row.score for row in sorted(score_quality(docs_df, model).collect())]
    assert model.weights == pytest.approx(fit_ridge(indices))
    assert scores == pytest.approx(
        np.interp(features @ fit_ridge(indices), *calibration_curve)
    )


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = make_documents(spark, [(1, "a b"), (2, None), (3, "C D E")])
    assert row_multiset(score_quality(docs_df, make_labels(spark, known)), "score") == {
        (score,): 3
    }


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(make_documents(spark, []), make_labels(spark, [(1, 1)])).count()
        == 0
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scale = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(np.zeros(3), scale, 20_000, seed=1)(points)
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_violators_by_weight():
    knots, levels = fit_isotonic_knots(
        np.array([3.0, 0, 1, 2]), np.array([1.0, 0, 0.8, 0.4]), np.array([1.0, 1, 1, 3])
    )
    assert (list(knots), list(levels)) == ([0, 1.75, 3], pytest.approx([0, 0.5, 1]))
