"""Test that streaming results are unaffected by arrival order, late data and restarts."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftledger import PlantTables
from shiftledger.operators.restatement import filter_tables_for_shifts
from shiftledger.operators.skew import BROADCAST_ROWS
from shiftledger.plans import live
from shiftledger.sources.stored_table import StoredTable
from shiftledger.streaming.feeds import read_file_stream
from shiftledger.streaming.labels import WarehouseHours
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.messy import generate_messy_rows
from tests.tables import (
    arrow_table,
    at,
    hourly_snapshots,
    make_label,
    plan,
    make_run,
    snapshot,
)

FEED_SORT_COLUMNS = {
    "line_hours": "t_stamp",
    "print_log": "man_t_stamp",
    "job_run_changes": "start_time",
}


@pytest.mark.parametrize(
    "name, streamed, result_table",
    [
        ("stream_warehouse_hourly", ["print_log"], "hours"),
        ("stream_print_sessions", ["print_log"], "sessions"),
        ("stream_snapshot_upsert", ["line_hours"], "snapshots"),
        ("stream_snapshot_gaps", ["line_hours"], "gaps"),
        ("stream_stoppage_alerts", ["line_hours"], "alerts"),
        ("stream_refresh_shift_reports", ["line_hours"], "grids"),
        ("stream_filler_warehouse_match", ["line_hours", "print_log"], "shifts"),
        ("stream_line_status", ["job_run_changes"], "board"),
    ],
)
def test_stream_matches_sql_after_late_data_and_restart(
    site, name, streamed, result_table
):
    query = getattr(live, name)
    rows = generate_messy_rows(seed=2)
    feeds = {
        table: sorted(
            rows.pop(table), key=lambda row: str(row[FEED_SORT_COLUMNS[table]])
        )
        for table in streamed
    }
    late_feeds = {table: feed[1::2] for table, feed in feeds.items()}

    on_time_df = site.catch_up(
        query, **rows, **{table: feed[::2] for table, feed in feeds.items()}
    )
    assert_same_rows(on_time_df, run_sql(name, site.input))

    commit_count = len(list(Path(site.output, result_table, "_commits").glob("*.json")))
    with stopped_before_commit(result_table, commit_count + 1):
        site.catch_up(
            query,
            **{table: feed[len(feed) // 2 :] for table, feed in late_feeds.items()},
        )
    final_df = site.catch_up(
        query, **{table: feed[: len(feed) // 2] for table, feed in late_feeds.items()}
    )
    assert_same_rows(final_df, run_sql(name, site.input))


def test_single_file_is_processed_exactly_once_across_micro_batches(
    spark, messy_dir, tmp_path
):
    with stopped_before_commit("hours", 2):
        live.stream_warehouse_hourly(spark, messy_dir, str(tmp_path))
    for _ in range(2):
        result_df = live.stream_warehouse_hourly(spark, messy_dir, str(tmp_path))
        assert_same_rows(result_df, run_sql("warehouse_hourly", messy_dir))
    assert len(list((tmp_path / "hours" / "_commits").glob("*.json"))) == 3


def test_resuming_without_checkpoint_raises(spark, site, tmp_path):
    site.catch_up(live.stream_warehouse_hourly, print_log=[make_label(at("08:10"), 5)])
    shutil.copytree(Path(site.output, "hours"), tmp_path / "restored" / "hours")
    with pytest.raises(RuntimeError, match="checkpoint"):
        live.stream_warehouse_hourly(spark, site.input, str(tmp_path / "restored"))


def test_running_stream_picks_up_new_files(spark, site):
    warehouse_hours = WarehouseHours(spark, site.output)
    site.deliver(print_log=[make_label(at("08:10"), 5)])
    query = warehouse_hours.start(
        read_file_stream(spark, f"{site.input}/print_log.parquet", "print_log"),
        "1 second",
    )
    try:
        query.processAllAvailable()
        site.deliver(print_log=[make_label(at("08:20"), 7)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_records(warehouse_hours.read()) == [("8", at("09:00"), 2, 12)]


def test_late_label_merges_sessions_across_midnight(site):
    query = live.stream_print_sessions
    after_midnight = at("00:40", day=1)
    initial_df = site.catch_up(
        query, print_log=[make_label(at("23:40"), 1), make_label(after_midnight, 2)]
    )
    assert initial_df.count() == 2
    merged_df = site.catch_up(query, print_log=[make_label(at("00:10", day=1), None)])
    assert sorted_records(merged_df) == [("8", at("23:40"), after_midnight, 3, 3)]


def test_late_snapshots_split_and_retract_gaps(site):
    def ingest_and_get_gap_lengths(*snapshots):
        gaps_df = site.catch_up(live.stream_snapshot_gaps, line_hours=list(snapshots))
        return [hours for *_, hours in sorted_records(gaps_df)]

    assert ingest_and_get_gap_lengths(
        snapshot(at("09:00")), snapshot(at("09:00", day=10))
    ) == [239]
    assert ingest_and_get_gap_lengths(snapshot(at("11:00")), snapshot(at("09:00"))) == [
        1,
        237,
    ]
    assert ingest_and_get_gap_lengths(snapshot(at("10:00")), snapshot(at("05:00"))) == [
        3,
        237,
    ]


def test_multi_day_alert_is_extended_and_split(site):
    def ingest_and_get_alert_lengths(snapshots):
        alerts_df = site.catch_up(live.stream_stoppage_alerts, line_hours=snapshots)
        return [hours for *_, hours, _ in sorted_records(alerts_df)]

    def hour_end(offset):
        return at("01:00") + timedelta(hours=offset)

    assert ingest_and_get_alert_lengths(
        hourly_snapshots(hour_end(0), 120, time_fltstp=600)
    ) == [120]
    assert ingest_and_get_alert_lengths([snapshot(hour_end(120), time_fltstp=900)]) == [
        121
    ]
    assert ingest_and_get_alert_lengths([snapshot(hour_end(119), time_fltstp=0)]) == [
        119
    ]
    assert ingest_and_get_alert_lengths([snapshot(hour_end(70), time_fltstp=599)]) == [
        70,
        48,
    ]


def test_upsert_prefers_real_snapshot_over_newer_placeholder(site):
    site.catch_up(live.stream_snapshot_upsert, line_hours=[snapshot(at("09:00"))])
    upserted_df = site.catch_up(
        live.stream_snapshot_upsert, line_hours=[snapshot(at("08:59"), cnt=40)]
    )
    assert sorted_records(upserted_df, "cnt", "is_placeholder", "versions") == [
        (40, False, 2)
    ]


def test_refreshes_only_affected_grids_using_current_labels(site):
    query = live.stream_refresh_shift_reports
    site.catch_up(
        query,
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("08:00"), at("12:00"), line) for line in "ab"],
        line_hours=[snapshot(at("10:00"), line) for line in "ab"],
    )
    grids_df = site.catch_up(
        query,
        print_log=[make_label(at("09:30"), 50, line) for line in "ab"],
        line_hours=[snapshot(at("09:00"), "a")],
    )
    warehouse_df = grids_df.filter("metric = 'Warehouse Bottles'")
    assert sorted_records(warehouse_df, "line", "h0", "h1") == [
        ("a", 0, 50),
        ("b", 0, None),
    ]


def test_deleting_current_run_restores_previous_run(site):
    def apply_change(op, change_id, row):
        changes = [{**row, "op": op, "change_id": change_id}]
        return sorted_records(
            site.catch_up(live.stream_line_status, job_run_changes=changes),
            "job",
            "status",
        )

    first_run = make_run(1, at("08:00"), None)
    second_run = make_run(0, at("08:00", day=3), None)
    site.deliver(job_runs=[first_run])
    assert apply_change("insert", 1, second_run) == [(0, "off")]
    assert apply_change("update", 2, {**first_run, "finish_time": at("09:00")}) == [
        (0, "off")
    ]
    assert apply_change("delete", 4, second_run) == [(1, "between_jobs")]
    assert apply_change("update", 3, second_run) == [(1, "between_jobs")]
    assert apply_change("delete", 5, first_run) == []


def test_single_file_source_is_append_only(spark, make_tables, tmp_path):
    input_dir = make_tables()

    def overwrite_and_run_stream(*bottle_counts):
        labels = arrow_table(
            "print_log", [make_label(at("08:10"), count) for count in bottle_counts]
        )
        pq.write_table(labels, Path(input_dir, "print_log.parquet"))
        return sorted_records(
            live.stream_warehouse_hourly(spark, input_dir, str(tmp_path)), "warehouse"
        )

    assert overwrite_and_run_stream(5) == [(5,)]
    assert overwrite_and_run_stream(5, 2, 5) == [(12,)]
    with pytest.raises(ValueError, match="have left their table"):
        overwrite_and_run_stream(5, 2)


def test_batch_size_is_configurable(spark, site):
    for _ in range(5):
        site.deliver(print_log=[make_label(at("08:10"), 1)])
    live.stream_warehouse_hourly(
        spark, site.input, site.output, files_per_batch=6, max_file_days=1
    )
    assert len(list(Path(site.output, "hours", "_commits").glob("*.json"))) == 1


@pytest.mark.parametrize(
    "name, result_table",
    [
        ("stream_print_sessions", "sessions"),
        ("stream_snapshot_gaps", "gaps"),
        ("stream_stoppage_alerts", "alerts"),
    ],
)
def test_month_late_row_rewrites_only_its_day_partition(site, name, result_table):
    def ingest_and_get_partitions(timestamps, lines):
        result_df = site.catch_up(
            getattr(live, name),
            print_log=[make_label(ts, 1, line) for ts in timestamps for line in lines],
            line_hours=[
                snapshot(ts, line, time_fltstp=900)
                for ts in timestamps
                for line in lines
            ],
        )
        assert_same_rows(result_df, run_sql(name, site.input))
        latest_commit = max(Path(site.output, result_table, "_commits").glob("*.json"))
        return set(json.loads(latest_commit.read_text())["folders"])

    times = ("09:00", "10:00", "14:00")
    before = ingest_and_get_partitions(
        [at(time, day) for day in range(30) for time in times], "ab"
    )
    after = ingest_and_get_partitions([at("11:00", day=1)], "a")
    assert [partition.split("/")[1] for partition in after - before] == [
        "day=2024-01-09"
    ]


def test_late_snapshot_appends_readings_without_rewriting_partition(spark, site):
    query = live.stream_refresh_shift_reports
    site.catch_up(
        query,
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("08:00"), at("12:00"))],
        line_hours=[snapshot(at("09:00"), time_stp=600, time_break=60)],
    )
    readings_table = StoredTable(spark, f"{site.output}/readings")
    files_before = set(readings_table.read().inputFiles())
    grids_df = site.catch_up(
        query, line_hours=[snapshot(at("09:01"), time_stp=300, time_break=120)]
    )
    assert files_before < set(readings_table.read().inputFiles())
    totals = dict(sorted_records(grids_df, "metric", "total"))
    assert (
        totals["Stopped Recorded"],
        totals["Break Recorded"],
        totals["Total Time"],
    ) == (5, 1, 60)


@pytest.mark.parametrize("lines", [1000, BROADCAST_ROWS + 1])
def test_raw_labels_are_not_shuffled_when_shifts_exceed_broadcast_threshold(
    spark, make_tables, plan_of, lines
):
    shifts_df = spark.range(BROADCAST_ROWS + 1).selectExpr(
        f"string(id % {lines}) AS line",
        f"date_add(DATE '2024-01-08', int(id div {lines})) AS shift_date",
        "2 AS shift",
    )
    tables = PlantTables.from_parquet(
        spark, make_tables(print_log=[make_label(at("08:00"), 5)])
    )
    labels_df = filter_tables_for_shifts(tables, shifts_df).print_log
    assert "SortMergeJoin" not in plan_of(labels_df)
    assert sorted_records(labels_df) == [("8", at("08:00"), 5)]
