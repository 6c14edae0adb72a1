"""Check the built-in queries against brute-force reference implementations on sample data."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shiftledger.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import row_multiset, tokenizer_file


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def read_columns(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def test_personal_data(spark, folder):
    expected = Counter()
    for doc_id, text in read_columns(folder, "documents", "doc_id", "text"):
        spans = brute_force.find_rule_based_pii_spans(text)
        counts = (
            sum(span[2] == kind for span in spans)
            for kind in brute_force.REFERENCE_PII_RULES
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        expected[doc_id, *counts, sha256(serialized_spans)] += 1
    assert row_multiset(queries.personal_data(spark, folder).drop("spans")) == expected


def test_url_verdicts(spark, folder):
    verdicts_df = queries.url_verdicts(spark, folder)
    assert row_multiset(verdicts_df, "page_id") == Counter(
        read_columns(folder, "pages", "page_id")
    )
    assert row_multiset(verdicts_df, "verdict").keys() == {("allow",), ("block",)}


def test_near_duplicate_groups(spark, folder):
    rows = read_columns(folder, "documents", "doc_id", "text")
    shingle_sets, groups = brute_force.find_near_duplicate_groups(rows, 3, 85)
    component_ids = [brute_force.min_doc_id(rows, group) for group in groups]
    assert row_multiset(queries.near_duplicate_groups(spark, folder)) == Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def test_benchmark_overlap(spark, folder):
    items = read_columns(folder, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, text in read_columns(folder, "documents", "doc_id", "text"):
        word_count, hit_count, item_ids, is_contaminated = (
            brute_force.measure_contamination(text, items)
        )
        expected[
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids)),
            is_contaminated,
        ] += 1
    assert row_multiset(queries.benchmark_overlap(spark, folder)) == expected


def test_token_counts(spark, folder):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.TOKENIZER)))
    expected = Counter()
    for doc_id, text in read_columns(folder, "documents", "doc_id", "text"):
        token_count = len(reference_tokenizer.encode(text, add_special_tokens=False))
        expected[doc_id, len(text.encode()), token_count, token_count > 2048] += 1
    assert row_multiset(queries.token_counts(spark, folder)) == expected


def test_repeated_spans(spark, folder):
    rows = read_columns(folder, "documents", "doc_id", "text")
    expected_400, expected_250 = (
        brute_force.without_repeats(rows, length) for length in (400, 250)
    )
    assert row_multiset(queries.repeated_spans(spark, folder)) == Counter(
        (
            doc_id,
            size,
            size - len(deduped_400),
            len(spans),
            sha256(deduped_400),
            size - len(deduped_250),
        )
        for (doc_id, size, spans, deduped_400), (*_, deduped_250) in zip(
            expected_400, expected_250
        )
    )


def test_source_mix(spark, folder):
    sizes = Counter()
    for source, text in read_columns(folder, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    targets = dict(
        queries.source_mix(spark, folder).select("source", "target").collect()
    )
    assert targets == pytest.approx(brute_force.redistribute_targets(sizes))


def test_benchmark_search(spark, sample_dir):
    rows = read_columns(sample_dir, "documents", "doc_id", "text")
    items = read_columns(sample_dir, "benchmark", "item_id", "text")
    expected = brute_force.bm25_top_documents(
        rows, items, top=50, k1_tenths=20, b_percent=50
    )
    assert row_multiset(queries.benchmark_search(spark, sample_dir)) == Counter(
        expected
    )
