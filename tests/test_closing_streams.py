"""Tests for streams that close hours and shifts by event time without dropping late rows."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from shiftledger.plans import live
from shiftledger.sources.stored_table import StoredTable
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.tables import (
    MONDAY,
    at,
    hourly_snapshots,
    make_label,
    make_plant_lines,
    read_rows,
    snapshot,
)

post = partial(live.stream_warehouse_postings, files_per_batch=100)
close = partial(live.stream_shift_closing, files_per_batch=100, as_of=at("00:00", 1))


def read_stored_records(spark, output_dir, table: str, *columns: str) -> list[tuple]:
    return sorted_records(StoredTable(spark, f"{output_dir}/{table}").read(), *columns)


def count_state_rows(spark, output_dir) -> int:
    return spark.read.format("statestore").load(f"{output_dir}/checkpoint").count()


def test_postings_are_immutable_and_late_labels_become_corrections(spark, site):
    old_timestamp = datetime(1900, 1, 1)
    first_batch = [
        make_label(at("08:10"), 5),
        make_label(old_timestamp, 1),
        make_label(at("10:59:59.999"), 1, "9"),
    ]
    assert sorted_records(
        site.catch_up(post, print_log=first_batch), "posted_prints"
    ) == [(1,)]

    # Line 9's label advances event time enough to close the hour. Line 8's label in the same batch
    # is on time, but its labels in the next batch are late.
    site.deliver(
        print_log=[make_label(at("11:00"), 1, "9"), make_label(at("08:20"), None)]
    )
    with stopped_before_commit("clock", 3):
        site.catch_up(post)
    late_labels = [
        make_label(at("08:30"), 7),
        make_label(at("08:30"), 7),
        make_label(at("07:00"), -2),
    ]
    assert sorted_records(site.catch_up(post, print_log=late_labels))[1:] == [
        ("8", at("08:00"), 1, -2, 0, 0, 1, -2),
        ("8", at("09:00"), 4, 19, 2, 5, 2, 14),
    ]
    postings = read_stored_records(spark, site.output, "postings")
    assert [row[2:4] for row in postings] == [(1, 1), (2, 5)]

    site.catch_up(
        partial(post, delay_minutes=600), print_log=[make_label(at("08:40"), 3)]
    )
    assert read_stored_records(spark, site.output, "postings") == postings
    assert read_stored_records(spark, site.output, "corrections", "erp_quantity") == [
        (-2,),
        (3,),
        (7,),
        (7,),
    ]


@pytest.mark.parametrize(
    "folder, table", [("sample_dir", "postings"), ("messy_dir", "corrections")]
)
def test_ledger_reconciles_after_restart_and_state_holds_only_open_hours(
    spark, request, tmp_path, folder, table
):
    data_dir = request.getfixturevalue(folder)
    with stopped_before_commit(table, 2):
        live.stream_warehouse_postings(spark, data_dir, str(tmp_path))
    ledger_df = live.stream_warehouse_postings(spark, data_dir, str(tmp_path))
    closed_hours = run_sql("closed_warehouse_hours", data_dir)
    assert_same_rows(ledger_df.select(closed_hours.column_names), closed_hours)
    assert count_state_rows(spark, tmp_path) == len(
        run_sql("warehouse_hourly", data_dir)
    ) - len(closed_hours)

    posting_keys = read_stored_records(spark, tmp_path, "postings", "line", "hour_end")
    assert len(posting_keys) == len(set(posting_keys))
    max_event_time = datetime.min
    late_candidates = set()
    for line, timestamp, _ in map(dict.values, read_rows(data_dir, "print_log")):
        if line is not None and timestamp is not None:
            if max_event_time >= timestamp.replace(
                minute=0, second=0, microsecond=0
            ) + timedelta(hours=3):
                late_candidates.add((line, timestamp))
            max_event_time = max(max_event_time, timestamp)
    assert (
        set()
        < set(
            read_stored_records(spark, tmp_path, "corrections", "line", "man_t_stamp")
        )
        <= late_candidates
    )


def test_shifts_close_once_and_are_revised_by_late_snapshots(spark, site):
    def read_notices() -> list[tuple]:
        columns = "line", "shift", "notice_no", "status", "hours", "filled"
        return read_stored_records(spark, site.output, "notices", *columns)

    first_batch = [
        *hourly_snapshots(at("01:00"), 8, cnt=10),
        *hourly_snapshots(at("01:00"), 7, "9", cnt=1),
    ]
    first_batch.append(snapshot(at("10:00"), "unlisted"))
    shifts = site.catch_up(
        close, plant_lines=make_plant_lines("8", "9", "silent"), line_hours=first_batch
    )
    assert ("9", 1, 7, "open", 0) in sorted_records(
        shifts, "line", "shift", "filled", "status", "notices"
    )
    assert read_notices() == [("8", 1, 1, "complete", 8, 80)]

    # Event time passes the timeout, then the very next batch completes line 9 and duplicates an hour.
    with stopped_before_commit("shifts", 3):
        site.catch_up(close, line_hours=[snapshot(at("10:00:00.000001"), "unlisted")])
    site.catch_up(
        close,
        line_hours=[
            snapshot(at("08:00"), "9", cnt=None),
            snapshot(at("01:00"), cnt=99),
        ],
    )
    site.catch_up(close, line_hours=[snapshot(at("01:29"), cnt=4)])
    assert read_notices() == [
        ("8", 1, 1, "complete", 8, 80),
        ("8", 1, 2, "complete", 8, 74),
        ("9", 1, 1, "timed_out", 7, 7),
        ("9", 1, 2, "complete", 8, 7),
        ("silent", 1, 1, "timed_out", 0, 0),
    ]
    assert count_state_rows(spark, site.output) == 3


def test_mistyped_year_closes_shifts_only_up_to_as_of(spark, site):
    site.catch_up(
        close,
        plant_lines=make_plant_lines("8"),
        line_hours=[snapshot(datetime(9024, 1, 8))],
    )
    assert (
        read_stored_records(spark, site.output, "notices", "shift_date")
        == [(MONDAY,)] * 3
    )

    shifts = site.catch_up(
        partial(close, as_of=at("08:00", 1)), plant_lines=make_plant_lines("9")
    )
    assert sorted_records(shifts, "status", "notices") == [("timed_out", 1)] * 8
    assert (
        read_stored_records(spark, site.output, "notices", "shift_date")[6:]
        == [(date(2024, 1, 9),)] * 2
    )


def test_many_lines_time_out_with_bounded_state_keys(spark, site, settings):
    lines = make_plant_lines(*map(str, range(1000)))
    site.catch_up(close, plant_lines=lines, line_hours=[snapshot(at("11:00"))])
    state_key_count = count_state_rows(spark, site.output)
    assert state_key_count <= 128

    settings({"spark.sql.shuffle.partitions": "20"})
    shifts = site.catch_up(close, line_hours=[snapshot(at("19:00"))])
    assert count_state_rows(spark, site.output) == state_key_count
    assert sorted_records(shifts.groupBy("shift", "status", "notices").count()) == [
        (1, "timed_out", 1, 1000),
        (2, "timed_out", 1, 1000),
        (3, "open", 0, 1000),
    ]


@pytest.mark.parametrize("groups", [1, None])
def test_edge_case_lines_have_independent_timers_with_or_without_grouping(
    spark, site, monkeypatch, groups
):
    monkeypatch.setattr(
        "shiftledger.streaming.timers.LineTimers._groups", lambda timers: groups
    )
    future_lines = [
        {**row, "report_from": date(2024, 1, 9)} for row in make_plant_lines("later")
    ]
    site.deliver(plant_lines=make_plant_lines("8", "8", "", None) + future_lines)
    site.catch_up(
        partial(close, as_of=at("08:00", 1)), line_hours=[snapshot(at("11:00"), "9")]
    )
    timed_out_df = (
        StoredTable(spark, f"{site.output}/shifts").read().filter("timed_out")
    )
    assert set(sorted_records(timed_out_df, "line", "shift")) == {
        ("8", 1),
        ("", 1),
        (None, 1),
    }


def test_stream_resumes_from_checkpoint_with_per_line_state_keys(site, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            "shiftledger.streaming.timers.LineTimers._choose_groups",
            lambda timers: None,
        )
        site.catch_up(
            close, plant_lines=make_plant_lines("8"), line_hours=[snapshot(at("11:00"))]
        )
    shifts = site.catch_up(close, line_hours=[snapshot(at("19:00"))])
    assert sorted_records(shifts, "shift", "notices") == [(1, 1), (2, 1), (3, 0)]


@pytest.mark.parametrize(
    "folder, table", [("sample_dir", "shifts"), ("messy_dir", "notices")]
)
def test_notices_are_written_exactly_once_after_restart(
    spark, request, tmp_path, folder, table
):
    data_dir = request.getfixturevalue(folder)
    with stopped_before_commit(table, 2):
        live.stream_shift_closing(spark, data_dir, str(tmp_path))
    shifts = live.stream_shift_closing(spark, data_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        shifts.drop_columns("notices"), run_sql("shift_statuses", data_dir)
    )

    key_columns = ("line", "shift_date", "shift")
    metric_columns = ("status", "hours", "filled")
    notice_log = read_stored_records(
        spark, tmp_path, "notices", *key_columns, "notice_no", *metric_columns
    )
    latest = sorted_records(shifts, *key_columns, "notices", *metric_columns)
    assert [row[:4] for row in notice_log] == [
        (*row[:3], n + 1) for row in latest for n in range(row[3])
    ]
    assert {row for row in latest if row[4] != "open"} == set(latest) & set(notice_log)
