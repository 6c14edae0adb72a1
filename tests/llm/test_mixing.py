import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.mixing import mix_sources, plan_mix
from tests.llm.brute_force import redistribute_targets
from tests.llm.corpus import row_multiset, make_documents, edge_case_rows, random_text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["B"] * 2
        + ["a"] * 40
        + ["b"] * 200
        + ["é"] * 60
        + ["😀"] * 30
        + [""]
        + [None] * 20
    )
    rows = [
        (n, random_text(rng, rng.randint(1, 80)), rng.choice(sources))
        for n in range(3000)
    ]
    return (
        rows
        + [(*row, "b") for row in edge_case_rows(rng)]
        + [(7, "same row", "c")] * 9000
    )


def test_mix_meets_source_targets_and_is_deterministic(spark, rows):
    plan_df = plan_mix(make_documents(spark, rows), (5, 2, 1))
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = redistribute_targets(sizes)

    expected = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert row_multiset(plan_df, "doc_id", "size") == expected
    assert (
        0 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, source_rows in rows_by_source.items():
        full_epochs = int(targets[source] / sizes[source])
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in source_rows if row.size} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }
        target_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert target_error <= max(row.size for row in source_rows) / 2 + 1e-6

    docs_df = make_documents(spark, reversed(rows)).repartition(5)
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    expected_copies = Counter()
    for source_rows in rows_by_source.values():
        for row in source_rows:
            expected_copies[row.doc_id, row.source] += row.copies
    assert mixed_df.columns == docs_df.columns
    assert row_multiset(mixed_df, "doc_id", "source") == +expected_copies


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    docs_df = make_documents(
        spark, [(n, "one two", "a" if n < 8000 else "unlisted") for n in range(8100)]
    )
    plan_df = plan_mix(docs_df, {"a": 1}, share=0.4, priority=F.col("doc_id") % 2)
    sampling_rates = sorted(plan_df.groupBy("inclusion").agg(F.avg("copies")).collect())
    assert [probability for probability, _ in sampling_rates] == pytest.approx(
        [0, 0.2025, 0.6075]
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx(
        [0, 0.2025, 0.6075], abs=0.02
    )


def test_handles_empty_input_and_null_text(spark):
    assert plan_mix(make_documents(spark, []), (1,)).count() == 0
    plan_df = plan_mix(make_documents(spark, [(1, None, None)]), (1,))
    assert row_multiset(plan_df, "size", "source_size", "target", "taken") == {
        (0, 0, 0.0, 0): 1
    }


def test_sample_is_prefix_of_rows_sorted_by_rank(spark):
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, rng.choice([1, 20, 600])), rng.choice("aab"))
        for n in range(900)
    ]
    plan_rows = plan_mix(make_documents(spark, rows), {"a": 1, "b": 1.3}).collect()
    for source in "ab":
        ranked = sorted(
            (row for row in plan_rows if row.source == source), key=lambda row: row.rank
        )
        full_epochs, remaining_size = divmod(ranked[0].target, ranked[0].source_size)
        for row in ranked:
            assert row.copies == full_epochs + (row.size / 2 <= remaining_size)
            remaining_size -= row.size

    # Multiplying the rank by the inclusion odds recovers the odds of a uniform random draw.
    draws = sorted(
        1 - 1 / (1 + row.rank * row.inclusion / (1 - row.inclusion))
        for row in plan_rows
    )
    assert draws == pytest.approx([n / 900 for n in range(900)], abs=0.06)


def test_tied_rows_resolve_to_a_deterministic_representative(spark):
    for languages in ("xy", "yx"):
        tied_df = make_documents(spark, [(1, "a b", "s")]).selectExpr(
            "*", f"explode(split('{languages}', '')) AS lang"
        )
        assert row_multiset(mix_sources(tied_df, [1]), "lang") == {("x",): 2}
