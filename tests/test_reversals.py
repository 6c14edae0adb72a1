"""Check reversal matching against a reference that uses one LIFO stack per line and quantity."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from shiftledger.operators.skew import TASK_ROWS_CONF
from shiftledger.plans import quality
from tests.compare import sorted_records
from tests.shuffles import shuffle_partition_sizes
from tests.tables import MONDAY, at, make_label, read_rows


def match_reversals_with_stacks(print_log: list[dict]) -> list[tuple]:
    distinct_prints = {
        tuple(row.values()) for row in print_log if None not in row.values()
    }
    stacks, matches = defaultdict(list), []
    for line, timestamp, bottles in sorted(
        distinct_prints, key=lambda row: (row[1], -row[2])
    ):
        if bottles > 0:
            stacks[line, bottles].append(timestamp)
        elif bottles < 0 and stacks[line, -bottles]:
            label_at = stacks[line, -bottles].pop()
            label_shift, reversal_shift = (
                (ts.date(), ts.hour // 8 + 1) for ts in (label_at, timestamp)
            )
            matches.append(
                (
                    line,
                    timestamp,
                    bottles,
                    label_at,
                    *label_shift,
                    label_shift != reversal_shift,
                )
            )
        elif bottles < 0:
            matches.append((line, timestamp, bottles, None, None, None, None))
    return sorted(matches)


@pytest.mark.parametrize("rows_per_task", [1_000_000, 300])
@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_matches_equal_stack_reference_with_and_without_skew(
    spark, request, settings, folder, rows_per_task
):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    data_dir = request.getfixturevalue(folder)
    expected = match_reversals_with_stacks(read_rows(data_dir, "print_log"))
    assert any(row[-1] for row in expected)
    assert sorted_records(quality.label_reversal_matching(spark, data_dir)) == expected


def test_nested_reversals_transfer_bottles_between_shifts(ask):
    print_log = [
        make_label(at("06:00"), -900),
        make_label(at("07:00"), 900),
        make_label(at("15:00"), 900),
        make_label(at("15:00"), -900),
        make_label(at("01:00", 1), -900),
        make_label(at("02:00", 1), -900),
    ]
    matches = ask("label_reversal_matching", print_log=2 * print_log)
    assert [row[3] for row in matches] == [None, at("15:00"), at("07:00"), None]
    assert ask("reversal_shift_transfers", print_log=print_log) == [
        ("8", MONDAY, 1, 0, 900, -900),
        ("8", date(2024, 1, 9), 1, 900, 0, 900),
    ]


@pytest.fixture
def one_pile(make_tables, settings) -> str:
    """Write 40,000 same-quantity labels on one line (far over the task limit), then a reversal."""
    settings({TASK_ROWS_CONF: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    labels = [make_label(at("07:00") - timedelta(minutes=i), 12) for i in range(40_000)]
    return make_tables(print_log=[*labels, make_label(at("09:00"), -12)])


def test_matching_splits_skewed_line_across_tasks(spark, one_pile):
    matches_df = quality.label_reversal_matching(spark, one_pile)
    assert max(map(max, shuffle_partition_sizes(matches_df))) < 10_000
    assert sorted_records(matches_df, "label_at", "crosses_shift") == [
        (at("07:00"), True)
    ]


def test_transfers_split_skewed_line_across_tasks(spark, one_pile):
    transfers_df = quality.reversal_shift_transfers(spark, one_pile)
    assert max(map(max, shuffle_partition_sizes(transfers_df))) < 10_000
    assert sorted_records(transfers_df) == [
        ("8", MONDAY, 1, 0, 12, -12),
        ("8", MONDAY, 2, 12, 0, 12),
    ]


def test_partition_size_stays_bounded_with_few_shuffle_partitions(
    spark, one_pile, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    transfers_df = quality.reversal_shift_transfers(spark, one_pile)
    assert max(map(max, shuffle_partition_sizes(transfers_df))) < 10_000
    assert sorted_records(transfers_df) == [
        ("8", MONDAY, 1, 0, 12, -12),
        ("8", MONDAY, 2, 12, 0, 12),
    ]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 300])
def test_reversal_bursts_match_labels_from_many_hours_earlier(
    ask, settings, rows_per_task
):
    settings({TASK_ROWS_CONF: str(rows_per_task)})
    rng, print_log = random.Random(1), []
    for line in range(20):
        for period in range(12):
            reversal_rate = rng.choice([0, 0.1, 0.5, 1])
            for _ in range(rng.randrange(60)):
                timestamp = at("00:00") + timedelta(
                    hours=3 * period, minutes=5 * rng.randrange(36)
                )
                sign = -1 if rng.random() < reversal_rate else 1
                print_log.append(
                    make_label(timestamp, sign * rng.choice([6, 12]), line=str(line))
                )
    expected = match_reversals_with_stacks(print_log)
    assert {row[-1] for row in expected} == {True, False, None}
    assert ask("label_reversal_matching", print_log=print_log) == expected
