import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm.lexical_search import MAX_TERMS_PER_BLOCK, Bm25, search
from shiftledger.llm.norm_buckets import TopK, Vectors
from tests.llm.brute_force import bm25_top_documents
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    table,
)


def make_items(spark, items):
    return table(spark, items, item_id=pa.string(), text=pa.string()).selectExpr(
        "*", "0 AS query"
    )


@pytest.mark.parametrize(
    "top, scoring, block_terms",
    [(50, (20, 50), MAX_TERMS_PER_BLOCK), (3, (0, 100), 150)],
)
def test_search_matches_brute_force_bm25(spark, top, scoring, block_terms):
    rng = random.Random(1)
    texts = [random_text(rng, rng.choice([1, 5, 40, 300])) for _ in range(300)]
    rows = [
        *enumerate(texts + texts[:40] + ["A-b_C9"] * 5),
        *edge_case_rows(rng),
        (None, "a b c9"),
    ]
    items = [(f"q{n}", random_text(rng, rng.randint(1, 30))) for n in range(25)]
    items += [
        ("q0", "more"),
        (None, "C9"),
        ("null", None),
        ("none", "unheard-of ?"),
        ("wide", "ÜnÏ İ 😀"),
    ]
    hits_df = search(
        make_documents(spark, rows),
        make_items(spark, items),
        top,
        Bm25(*scoring),
        block_terms,
    )
    assert row_multiset(hits_df) == Counter(
        bm25_top_documents(rows, items, top, *scoring)
    )


def test_two_level_sampled_thresholds_preserve_hits_and_ties(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.choice([2, 6, 20])) for _ in range(8000)] + [
        "often copied"
    ] * 4000
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "often copied"), (None, "unique"), (5, None)]
    items = [(f"q{n}", random_text(rng, rng.randint(1, 12))) for n in range(10)]
    items += [("tied", "copied"), ("rare", "unique")]
    hits_df = search(
        make_documents(spark, rows), make_items(spark, items), 2, Bm25(20, 50)
    )
    assert row_multiset(hits_df) == Counter(bm25_top_documents(rows, items, 2, 20, 50))


@pytest.mark.parametrize(
    "rows, items", [([], [("q", "a")]), ([(1, "a")], []), ([(1, "?")], [("q", "a")])]
)
def test_empty_or_unmatched_input_returns_no_hits(spark, rows, items):
    assert search(make_documents(spark, rows), make_items(spark, items)).count() == 0


def to_sparse_vectors(dense, first_id=0):
    row_indices, col_indices = np.nonzero(dense)
    row_offsets = np.searchsorted(row_indices, np.arange(len(dense) + 1))
    return Vectors(
        first_id + np.arange(len(dense)),
        row_offsets,
        col_indices,
        dense[row_indices, col_indices],
    )


def test_both_pruning_bounds_reduce_work_and_preserve_hits_and_ties():
    rng = np.random.default_rng(1)
    term_probabilities = 0.6 / np.arange(1, 61) ** 0.7
    vectors = (rng.random((30_000, 60)) < term_probabilities) * rng.choice(
        [1, 2, 9], (30_000, 1)
    )
    queries = (rng.random((20, 60)) < 0.2) * np.arange(1, 61)
    top_k = TopK(to_sparse_vectors(queries), 10)
    top_k.offer(to_sparse_vectors(vectors[15_000:], 15_000))
    top_k.offer(to_sparse_vectors(vectors[:15_000]))

    scores = queries @ vectors.T
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    _, hit_ids, hit_scores = top_k.results()
    assert hit_ids.tolist() == expected_ids.ravel().tolist()
    assert (
        hit_scores.tolist()
        == np.take_along_axis(scores, expected_ids, 1).ravel().tolist()
    )
    assert top_k.searched < scores.size * 0.6
    assert top_k.rescored < top_k.searched * 0.3


def test_initial_thresholds_reduce_task_output_and_rescoring():
    rng = np.random.default_rng(2)
    vectors = (rng.random((20_000, 60)) < 0.2) * rng.integers(1, 1000, (20_000, 60))
    queries = (rng.random((10, 60)) < 0.3) * np.arange(1, 61)
    scores = queries @ vectors.T
    thresholds = np.sort(scores[:, ::16])[:, -10]

    def run_tasks(min_scores):
        for start in range(0, len(vectors), 200):
            top_k = TopK(to_sparse_vectors(queries), 10, min_scores)
            top_k.offer(to_sparse_vectors(vectors[start : start + 200], start))
            yield top_k

    baseline = list(run_tasks(1))
    thresholded = list(run_tasks(thresholds))
    hits = {hit for top_k in thresholded for hit in zip(*top_k.results()[:2])}
    assert hits == set(zip(*np.nonzero(scores >= thresholds[:, None])))
    assert len(hits) < sum(len(top_k.results()[0]) for top_k in baseline) / 4
    assert (
        sum(top_k.rescored for top_k in thresholded)
        < sum(top_k.rescored for top_k in baseline) / 4
    )
