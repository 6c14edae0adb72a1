import random
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest

from shiftledger.llm import near_duplicates
from shiftledger.llm.minhash import MinHashConfig
from shiftledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.brute_force import min_doc_id, find_near_duplicate_groups
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def numbered_words(word_ids):
    return " ".join(f"w{n}" for n in word_ids)


def test_groups_match_all_pairs_comparison_with_small_blocks(spark):
    rng = random.Random(1)
    clique_base, star_center, shared_prefix = (random_text(rng, 150) for _ in range(3))
    neighbour_base = apply_random_edits(rng, clique_base, 6)
    texts = [
        apply_random_edits(rng, text, 1)
        for text in (clique_base, neighbour_base)
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, star_center, 4) for _ in range(60)] + [
        star_center
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(8, 30))}" for _ in range(40)
    ]
    texts += [random_text(rng, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    # 17 of 20 shingles is exactly the Jaccard threshold; 16 of 19 is just below it.
    texts += [numbered_words(range(n)) for n in (22, 19)] + [
        numbered_words(range(50, n)) for n in (71, 68)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        "one two one two",
        "two one two one",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(rng), (None, star_center)]

    shingle_sets, groups = find_near_duplicate_groups(rows, 3, 85)
    expected = Counter(
        (
            doc_id,
            len(shingles),
            min_doc_id(rows, group),
            doc_id == min_doc_id(rows, group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )
    groups_df = group_near_duplicates(
        make_documents(spark, rows), MinHashConfig(3, 0.85), block=8
    )
    assert row_multiset(groups_df) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 200) for _ in range(10)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(originals), rng.randrange(8)))
        for n in range(60)
    ]
    rows += edge_case_rows(rng)
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)

    groups = {frozenset(group) for group in find_near_duplicate_groups(rows, 5, 80)[1]}
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (min_doc_id(rows, group),) for group in groups
    )


def test_long_pairs_below_threshold_are_verified_rarely_and_at_most_once(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = random_text(rng, 5000)
    texts = [apply_random_edits(rng, original, 110) for _ in range(200)]
    # Add three true near-duplicate pairs; the last has sketches of different widths.
    texts += [
        apply_random_edits(rng, texts[0], 100),
        apply_random_edits(rng, texts[1], 120),
    ]
    texts += [numbered_words(range(4000)), numbered_words(range(4400))]
    # Add short texts whose similarity is just below the threshold, too close for sketches to reject.
    texts += [
        numbered_words([*range(-102, 0), *range(9 * n, 9 * n + 9)]) for n in range(12)
    ]

    verify_spy = Mock(wraps=near_duplicates._confirmed)
    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    groups_df = group_near_duplicates(
        make_documents(spark, enumerate(texts)), MinHashConfig(3, 0.85), block=64
    )
    dropped = row_multiset(groups_df.filter("NOT kept"), "doc_id", "component_id")
    assert set(dropped) == {(200, 0), (201, 1), (203, 202)}
    pair_counts = sum(
        (row_multiset(call.args[0], "a", "b") for call in verify_spy.call_args_list),
        Counter(),
    )
    assert verify_spy.call_count > 1
    assert len(pair_counts) == pair_counts.total() < 100


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


def test_minhash_collision_rate_matches_jaccard_similarity():
    config, match_counts = MinHashConfig(1, 0.85), []
    for start in range(0, 200_000, 100):
        texts = pa.array([numbered_words(range(start, start + n)) for n in (100, 85)])
        left_signature, right_signature = config.signatures(config.shingle_sets(texts))
        match_counts.append((left_signature == right_signature).sum())
    mean = sum(match_counts) / len(match_counts)
    variance = sum((count - mean) ** 2 for count in match_counts) / len(match_counts)
    assert (mean, variance) == pytest.approx((96 * 0.85, 96 * 0.85 * 0.15), rel=0.1)
    assert min(match_counts) >= config.least_matches


def test_rejects_signature_too_short_for_recall_guarantee():
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0.5, coordinates=8)
