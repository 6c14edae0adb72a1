import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnowed_positions,
)
from shiftledger.operators import skew
from tests.llm.brute_force import measure_contamination, split_words
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
    table,
)


def make_benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="module")
def case():
    rng = random.Random(1)
    items = [(n, " ".join(f"q{n}w{i}" for i in range(n))) for n in range(1, 13)]
    items += [(100 + n, random_text(rng, 40)) for n in range(4)]
    items += [
        (20, "echo " * 15),
        (21, None),
        (22, "?!"),
        (None, random_text(rng, 12)),
        (3, "other text"),
    ]
    items += [items[12], (23, items[12][1])]
    rows = edge_case_rows(rng)
    for doc_id in range(300):
        item_words = split_words(rng.choice(items)[1])
        start = rng.randrange(3)
        excerpt = rng.choice([" ", ", ", "\n_"]).join(
            item_words[start : start + rng.randint(8, 14)]
        )
        parts = [
            random_text(rng, rng.randrange(12)),
            excerpt.upper() if doc_id % 3 else excerpt,
        ]
        rows.append((doc_id, " ".join(rng.choices(parts, k=rng.randint(1, 4)))))
    return rows, items


@pytest.mark.parametrize("broadcast_rows, gram", [(skew.BROADCAST_ROWS, 4), (0, 2)])
def test_contamination_matches_brute_force(
    spark, case, monkeypatch, broadcast_rows, gram
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows, items = case
    actual = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), gram=gram
    )
    expected = Counter(
        (doc_id, *measure_contamination(text, items)) for doc_id, text in rows
    )
    assert (
        row_multiset(actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert 50 < sum(row[-1] for row in expected) < 250
    assert not uses_python_udf(actual)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, case):
    rows, items = case
    docs = make_documents(spark, rows)
    actual = drop_contaminated(docs, make_benchmark(spark, items))
    assert actual.columns == docs.columns
    clean_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if not measure_contamination(text, items)[-1]
    ]
    assert row_multiset(actual, "doc_id", "text") == Counter(clean_rows)


def test_winnowing_selects_few_ngrams_but_covers_every_window(spark):
    words_df = spark.range(1).select(
        F.split(F.lit(random_text(random.Random(2), 2000)), " ").alias("w")
    )
    (positions,) = words_df.select(
        winnowed_positions(F.col("w"), guarantee=10, gram=4)
    ).first()
    assert len(positions) < 2000 * 0.3
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 1997])) <= 7


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b")])
    assert row_multiset(find_contamination(docs, make_benchmark(spark, []))) == {
        (1, 2, 0, (), (), False): 1
    }
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
