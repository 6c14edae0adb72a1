import os
import random
from collections import Counter

from pyspark.sql import functions as F

from shiftledger.llm.fingerprints import (
    BASES,
    MODULI,
    RollingHasher,
    longest_common_extensions,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import row_multiset, make_documents, edge_case_rows, random_text


def common_prefix(left, right):
    return len(os.path.commonprefix([left, right]))


def test_span_equality_and_common_extension_match_direct_comparison():
    rng, hasher = random.Random(1), RollingHasher()
    for _ in range(200):
        a, b = (
            "".join(rng.choices("\0😀", [5, 1], k=rng.randrange(60))) for _ in range(2)
        )
        hashed_a, hashed_b = hasher(a), hasher(b)
        for _ in range(20):
            i = rng.randint(0, len(a))
            j = rng.randint(0, len(b))
            length = rng.randrange(12)
            assert hashed_a.common_extension(i, hashed_b, j) == common_prefix(
                a[i:], b[j:]
            )
            assert hashed_a.spans_equal(i, hashed_b, j, length) == (
                common_prefix(a[i:], b[j:]) >= length
            )


def test_full_text_hash_matches_polynomial_hash():
    text = random_text(random.Random(2), 3000) + "\U0010ffff"
    expected_hashes = (
        sum((ord(c) + 1) * pow(base, i, modulus) for i, c in enumerate(text)) % modulus
        for base, modulus in zip(BASES, MODULI)
    )
    assert RollingHasher()(text).fingerprint().split(":")[1] == "".join(
        f"{n:08x}" for n in expected_hashes
    )


def test_similarity_approximates_common_prefix_ratio():
    hasher = RollingHasher()
    text = random_text(random.Random(3), 400)
    original = hasher(text).fingerprint()
    for prefix_length in (0, 1, 2, 7, 100, 777, len(text) - 1):
        truncated = hasher(text[:prefix_length] + "#").fingerprint()
        assert (
            0.8 * prefix_length
            <= fingerprint_similarity(original, truncated) * len(text)
            <= prefix_length + 1e-9
        )
        assert (
            fingerprint_similarity(truncated, original)
            == fingerprint_similarity(original, truncated)
            < 1
        )
    assert fingerprint_similarity(original, original) == 1
    assert fingerprint_similarity(original, hasher("").fingerprint()) == 0


def test_similarity_stays_high_after_single_insertion():
    hasher = RollingHasher()
    text = random_text(random.Random(5), 400)
    original = hasher(text).fingerprint()
    for offset in (0, 1, 50, len(text) // 2, len(text)):
        edited_text = text[:offset] + "# inserted 😀 #" + text[offset:]
        assert (
            0.8
            < fingerprint_similarity(original, hasher(edited_text).fingerprint())
            <= len(text) / len(edited_text)
        )
    assert (
        fingerprint_similarity(
            original, hasher(random_text(random.Random(6), 400)).fingerprint()
        )
        < 0.01
    )


def test_overlapping_prefix_and_suffix_are_counted_once():
    short, long = (RollingHasher()("a" * length).fingerprint() for length in (64, 100))
    assert fingerprint_similarity(short, long) == 0.64


def test_documents_are_fingerprinted_row_by_row(spark):
    rows = edge_case_rows(random.Random(4))
    hasher = RollingHasher()
    docs = make_documents(spark, rows).withColumn("start", F.substring("text", 1, 16))
    actual = fingerprint_documents(docs, against=["start"])
    assert row_multiset(
        actual, "doc_id", "n_chars", "fingerprint", "start.common_prefix"
    ) == Counter(
        (
            doc_id,
            len(text or ""),
            hasher(text or "").fingerprint(),
            min(len(text or ""), 16),
        )
        for doc_id, text in rows
    )
    assert fingerprint_documents(make_documents(spark, [])).count() == 0
    assert fingerprint_documents(docs).count() == len(rows)


def test_longest_common_extensions_as_column_expression(spark):
    offset_pairs = [(0, 2), (1, 1), (None, 0), (99, 0)]
    df = spark.createDataFrame(
        [
            ("banana", "urbane", offset_pairs),
            (None, "x", offset_pairs[:1]),
            ("x", "x", None),
        ],
        "a string, b string, places array<struct<start: int, other_start: int>>",
    )
    actual = df.select(
        longest_common_extensions(F.col("a"), F.col("b"), F.col("places"))
    )
    assert [row[0] for row in actual.collect()] == [[3, 0, 0, 0], [0], []]


def test_output_column_overrides_passthrough_column_with_same_name(spark):
    docs = make_documents(spark, [(1, "abc")]).withColumn("n_chars", F.lit(-1))
    actual = fingerprint_documents(docs, keep=["doc_id", "n_chars"])
    assert actual.columns == ["doc_id", "n_chars", "fingerprint"]
    assert actual.first().n_chars == 3
