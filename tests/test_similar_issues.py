"""Check that the similarity search over earlier log entries is exact, using synthetic comments."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shiftledger import PlantTables
from shiftledger.analytics import similar_issues
from shiftledger.plans import logbook, reports
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.shuffles import shuffle_partition_sizes
from tests.tables import MONDAY, make_log_entry, make_plant_lines


@pytest.mark.parametrize("matches, min_similarity", [(3, 0.5), (5, 0.3), (1, 1.0)])
def test_matches_equal_brute_force_jaccard_search(
    spark, make_tables, matches, min_similarity
):
    rng = random.Random(matches)

    def generate_comment() -> str:
        rare_tokens = [
            "".join(rng.choices("pqrstuvwxyz", k=9))
            for _ in range(rng.choice([0, 0, 1, 2]))
        ]
        return " ".join(rng.choices("aAbcdefgh", k=rng.randrange(7)) + rare_tokens)

    rows = [
        make_log_entry(
            lineid=rng.choice(["L1", "L10", "L2"]),
            transdate=MONDAY + timedelta(rng.randrange(3)),
            shiftid=f"SHIFT-{rng.randint(1, 3)}",
            problemdetails=generate_comment(),
        )
        for _ in range(400)
    ]
    data_dir = make_tables(
        time_log=rows + 4 * rows[:10], plant_lines=make_plant_lines("1", "10", "2")
    )
    log_rows = sorted_records(reports.shift_time_log(spark, data_dir))
    tokenized = [
        (row[:4], set(row[-1].lower().split()), row[-1]) for row in log_rows if row[-1]
    ]

    expected = []
    for key, tokens, _ in tokenized:
        candidates = [
            (*other_key, len(tokens & other_tokens) / len(tokens | other_tokens), text)
            for other_key, other_tokens, text in tokenized
            if other_key[1:3] < key[1:3]
        ]
        candidates.sort(key=lambda match: (match[4], match[1:3]), reverse=True)
        ranked = enumerate(candidates[:matches], 1)
        expected += [
            (1, *key, rank, *match)
            for rank, match in ranked
            if match[4] >= min_similarity
        ]
    assert (
        sorted_records(
            logbook.similar_past_issues(spark, data_dir, matches, min_similarity)
        )
        == expected
    )


def test_boilerplate_with_unique_serials_avoids_quadratic_self_join(spark, make_tables):
    """All 30,000 entries are similar to each other, so a naive join yields 450 million pairs."""
    tables = PlantTables.from_parquet(
        spark,
        make_tables(time_log=[make_log_entry()], plant_lines=make_plant_lines("8")),
    )
    serial = F.translate(F.col("n").cast("string"), "0123456789", "klmnopqrst")
    log_df = tables.time_log.selectExpr(
        "*", "explode(sequence(0, 29999)) AS n"
    ).withColumns(
        {
            "transdate": F.date_add("transdate", F.col("n") % 100),
            "problemdetails": F.concat(F.lit("jam at packer ref x"), serial),
        }
    )
    matches_df = logbook.similar_past_issues(spark, tables.replaced(time_log=log_df))
    grouped = matches_df.groupBy(
        F.datediff("shift_date", "match_shift_date"), "match_row_no", "similarity"
    )
    assert sorted_records(grouped.count()) == [
        (1, row_no, 4 / 6, 29_700) for row_no in (1, 2, 3)
    ]


def test_comment_is_not_shuffled_once_per_rare_token(spark, make_tables):
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices("abcdefgh", k=12)) for _ in range(40))
        for _ in range(100)
    ]
    rows = [
        make_log_entry(shiftid=f"SHIFT-{n}", problemdetails=text)
        for text in texts
        for n in (1, 2)
    ]
    matches_df = logbook.similar_past_issues(
        spark, make_tables(time_log=rows, plant_lines=make_plant_lines("8"))
    )
    assert max(map(sum, shuffle_partition_sizes(matches_df))) < 2 * len(rows)
    assert sorted_records(matches_df, "match_comments", "similarity") == [
        (text, 1) for text in sorted(texts)
    ]


def test_small_shard_and_posting_block_sizes_do_not_change_results(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similar_issues, "_WORDINGS_PER_SHELF", 100)
    monkeypatch.setattr(similar_issues, "_POSTINGS_PER_BLOCK", 20)
    matches_df = logbook.similar_past_issues(spark, sample_dir)
    assert_same_rows(matches_df, run_sql("similar_past_issues", sample_dir))
