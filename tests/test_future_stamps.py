"""Tests that rows timestamped far ahead of their source file are kept but do not advance event time."""

from datetime import datetime
from functools import partial

import pytest

from shiftledger.plans import live
from shiftledger.sources.stored_table import StoredTable
from tests.compare import sorted_records
from tests.interrupt import stopped_before_commit
from tests.tables import at, make_label, make_plant_lines, snapshot

FUTURE_TIMESTAMP = datetime(9024, 1, 8)


def test_future_dated_labels_are_held_until_their_hour_closes(spark, site):
    run_postings_stream = partial(
        live.stream_warehouse_postings, files_per_batch=100, max_lead_hours=2
    )
    future_labels = [
        make_label(FUTURE_TIMESTAMP, 9),
        *2 * [make_label(at("10:30:01"), 7)],
    ]
    site.deliver(
        at("08:30"),
        print_log=[
            make_label(at("07:10"), 5),
            make_label(at("10:30"), 1),
            *future_labels,
        ],
    )
    with stopped_before_commit("clock", 1):
        site.catch_up(run_postings_stream)
    first_posting = ("8", at("08:00"), 1, 5, 1, 5, 0, 0)
    assert sorted_records(site.catch_up(run_postings_stream)) == [first_posting]

    ledger_df = site.catch_up(
        run_postings_stream,
        print_log=[make_label(at("10:50"), 2), make_label(at("13:00"), 4)],
    )
    assert sorted_records(ledger_df) == [
        first_posting,
        ("8", at("11:00"), 4, 17, 2, 3, 2, 14),
    ]
    held_df = StoredTable(spark, f"{site.output}/held").read()
    assert sorted_records(held_df, "erp_quantity") == [(7,), (7,), (9,)]
    assert (
        spark.read.format("statestore").load(f"{site.output}/checkpoint").count() == 1
    )


@pytest.mark.parametrize(
    "query", [live.stream_shift_closing, live.plant_calendar_closing]
)
def test_future_dated_snapshots_are_counted_without_triggering_timeouts(site, query):
    timestamps = at("10:01"), at("20:00"), FUTURE_TIMESTAMP
    site.deliver(
        at("10:05"),
        plant_lines=make_plant_lines("8"),
        line_hours=list(map(snapshot, timestamps)),
    )
    run_closing_stream = partial(
        query, files_per_batch=100, as_of=at("00:00", 1), max_lead_hours=2
    )
    assert sorted_records(
        site.catch_up(run_closing_stream), "shift", "hours", "status"
    ) == [
        (1, 0, "timed_out"),
        (2, 1, "open"),
        (3, 1, "open"),
    ]
