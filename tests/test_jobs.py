"""Tests that write jobs are idempotent, independent of batching and safe to restart."""

import random
import re
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shiftledger import PlantTables
from shiftledger.jobs.publish import Outbox
from shiftledger.jobs.restate import get_shift_totals_table
from shiftledger.operators import skew
from shiftledger.plans import quality, reports, upkeep
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.schemas import MESSAGE_KEY, SCHEMAS, SchemaError
from shiftledger.sources.stored_table import StoredTable
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.tables import read_rows


@pytest.fixture
def tables(spark, messy_dir):
    return PlantTables.from_parquet(spark, messy_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


def totals_by_shift(data_dir, metrics, **table_overrides):
    totals = run_sql("shift_totals", data_dir, **table_overrides)
    return {
        row[:3]: row[3:]
        for row in sorted_records(totals, "line", "shift_date", "shift", *metrics)
    }


def interleave(old, new):
    return tuple(value for pair in zip(old, new) for value in pair)


def test_restarted_load_writes_each_row_exactly_once(spark, messy_dir, tables, output):
    with stopped_before_commit("tables/print_log", 1):
        upkeep.load_plant_tables(spark, tables, output)
    counts = upkeep.load_plant_tables(spark, tables, output)
    assert_same_rows(counts, run_sql("load_plant_tables", messy_dir))

    store = PlantStore(spark, output)
    for name in ("print_log", "time_log"):
        quarantined_df = store.quarantine(name).read().select(*SCHEMAS[name])
        assert_same_rows(
            store.over(tables).table(name).union(quarantined_df), tables.table(name)
        )


def test_load_writes_nothing_on_schema_mismatch(spark, tables, tmp_path):
    with pytest.raises(SchemaError):
        upkeep.load_plant_tables(
            spark, tables.replaced(time_log=tables.job_plan), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_reports_from_store_reflect_backfill_and_merged_changes(
    spark, messy_dir, tables, output
):
    upkeep.load_plant_tables(spark, tables, output)
    upkeep.backfill_missing_hours(spark, tables, output)
    upkeep.merge_job_run_changes(spark, tables, output)
    stored_tables = PlantStore(spark, output).over(tables)
    assert quality.missing_hours(spark, stored_tables).isEmpty()

    day = date(2024, 1, 29)
    expected = run_sql(
        "shift_report",
        messy_dir,
        line_hours=run_sql("backfill_missing_hours", messy_dir),
        job_runs=run_sql("merge_job_run_changes", messy_dir),
    )
    report_df = reports.shift_report(spark, stored_tables, day, day)
    assert_same_rows(report_df, expected.filter(pc.field("shift_date") == day))


def test_requested_hours_are_appended_or_quarantined_exactly_once(
    spark, messy_dir, tables, output
):
    with stopped_before_commit("line_hours", 2):
        upkeep.insert_requested_hours(spark, tables, output)
    inserted_df = upkeep.insert_requested_hours(spark, tables, output)
    assert_same_rows(inserted_df, run_sql("insert_requested_hours", messy_dir))
    assert upkeep.insert_requested_hours(spark, tables, output).isEmpty()

    store = PlantStore(spark, output)
    assert_same_rows(
        store.over(tables).line_hours, tables.line_hours.union(inserted_df)
    )
    invalid_df = tables.repair_requests.filter(
        "hour IS NULL OR hour NOT BETWEEN 0 AND 23"
    )
    assert_same_rows(store.quarantine("repair_requests").read(), invalid_df)


def test_backfill_is_idempotent_and_preserves_flags(spark, messy_dir, tables, output):
    expected = run_sql("backfill_missing_hours", messy_dir)
    with stopped_before_commit("line_hours", 2):
        upkeep.backfill_missing_hours(spark, tables, output)
    for _ in range(2):
        backfilled_df = upkeep.backfill_missing_hours(spark, tables, output)
        assert_same_rows(backfilled_df, expected)
    assert_same_rows(
        upkeep.backfill_missing_hours(spark, tables.replaced(line_hours=backfilled_df)),
        expected,
    )


def test_merge_handles_out_of_order_and_replayed_changes(
    spark, messy_dir, tables, output
):
    with stopped_before_commit("job_runs", 2):
        upkeep.merge_job_run_changes(spark, tables, output)
    assert_same_rows(PlantStore(spark, output).over(tables).job_runs, tables.job_runs)

    for batch_filter in (
        "change_id >= 60",
        "change_id BETWEEN 20 AND 70",
        "change_id < 30",
    ):
        changes_df = tables.job_run_changes.filter(batch_filter)
        merged_df = upkeep.merge_job_run_changes(
            spark, tables.replaced(job_run_changes=changes_df), output
        )
    assert_same_rows(merged_df, run_sql("merge_job_run_changes", messy_dir))


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_restatement_after_changes_matches_full_recompute(
    spark, request, output, folder
):
    data_dir = request.getfixturevalue(folder)
    merged_runs = run_sql("merge_job_run_changes", data_dir)
    metrics = ["hours", "scheduled_bottles", "scheduled_setup", "off_time"]
    old = totals_by_shift(data_dir, metrics)
    new = totals_by_shift(data_dir, metrics, job_runs=merged_runs)
    null_metrics = (None,) * len(metrics)
    expected = [
        (
            *key,
            "added" if key not in old else "removed" if key not in new else "changed",
        )
        + interleave(old.get(key, null_metrics), new.get(key, null_metrics))
        for key in sorted(old | new)
        if old.get(key) != new.get(key)
    ]

    with stopped_before_commit("run_versions", 1):
        upkeep.restate_after_job_changes(spark, data_dir, output)
    for _ in range(2):
        assert (
            sorted_records(upkeep.restate_after_job_changes(spark, data_dir, output))
            == expected
            != []
        )
    stored_df = get_shift_totals_table(spark, output).read()
    assert_same_rows(stored_df, run_sql("shift_totals", data_dir, job_runs=merged_runs))


@pytest.mark.parametrize(
    "order, broadcast_rows", [((0, 1), skew.BROADCAST_ROWS), ((1, 0), 0)]
)
def test_change_batches_in_either_order_match_single_batch(
    spark, messy_dir, tables, output, monkeypatch, order, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    for parity in order:
        batch_df = tables.job_run_changes.filter(f"change_id % 2 = {parity}")
        upkeep.restate_after_job_changes(
            spark, tables.replaced(job_run_changes=batch_df), output
        )
    merged_runs = run_sql("merge_job_run_changes", messy_dir)
    stored_df = get_shift_totals_table(spark, output).read()
    assert_same_rows(
        stored_df, run_sql("shift_totals", messy_dir, job_runs=merged_runs)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_restatement_after_backfill_matches_full_recompute(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    metrics = ["hours", "scheduled_bottles", "warehouse_bottles", "running_recorded"]
    old = totals_by_shift(data_dir, metrics)
    new = totals_by_shift(
        data_dir, metrics, line_hours=run_sql("backfill_missing_hours", data_dir)
    )
    expected = [
        key + interleave(old.get(key, (0,) * len(metrics)), new[key])
        for key in sorted(new)
        if old.get(key) != new[key]
    ]
    assert (
        sorted_records(upkeep.restate_after_backfill(spark, data_dir)) == expected != []
    )


def test_republishing_overwrites_only_selected_shift(spark, tables, output):
    reports.shift_report_outbox(spark, tables, output)
    day = date(2024, 1, 29)
    updated_tables = tables.replaced(
        plants=tables.plants.withColumn("contact", F.lit("the new desk"))
    )
    republished_df = reports.shift_report_outbox(
        spark, updated_tables, output, day, day, shift=2
    )

    outbox_df = Outbox(spark, output).messages.read()
    assert outbox_df.count() == (6 + 5) * 3
    assert sorted_records(republished_df, "plant_id", "shift_date", "shift") == [
        (1, day, 2),
        (2, day, 2),
    ]
    assert_same_rows(
        outbox_df.filter(F.col("body").contains("the new desk")), republished_df
    )


def test_scheduled_reports_are_independent_of_batching_and_row_order(
    spark, messy_dir, tables, make_tables, output
):
    rows = {name: read_rows(messy_dir, name) for name in SCHEMAS}
    shuffled_dir = make_tables(
        **{name: random.Random(1).sample(r, len(r)) for name, r in rows.items()}
    )
    single_batch_df = reports.scheduled_shift_reports(spark, shuffled_dir)

    odd_batch, even_batch = (
        tables.replaced(
            report_runs=tables.report_runs.filter(f"pmod(hash(run_time), 2) = {parity}")
        )
        for parity in (1, 0)
    )
    reports.scheduled_shift_reports(spark, odd_batch, output)
    with stopped_before_commit("outbox", 2):
        reports.scheduled_shift_reports(spark, even_batch, output)
    incremental_df = reports.scheduled_shift_reports(spark, odd_batch, output)
    assert_same_rows(incremental_df, single_batch_df)

    rerun_df = reports.scheduled_shift_reports(spark, tables, output)
    assert sorted(rerun_df.inputFiles()) == sorted(incremental_df.inputFiles())


def test_scheduled_reports_and_published_history_share_output_dir(
    spark, messy_dir, tables, output
):
    expected = run_sql("requested_message_headers", messy_dir)
    history_df = reports.shift_report_outbox(spark, tables, output)
    assert_same_rows(
        reports.scheduled_shift_reports(spark, tables, output).drop("body"), expected
    )
    assert_same_rows(Outbox(spark, output).messages.read(), history_df)

    assert_same_rows(reports.shift_report_outbox(spark, tables, output), history_df)
    assert_same_rows(
        reports.scheduled_shift_reports(spark, tables, output).drop("body"), expected
    )


def test_changing_lookback_adds_newly_requested_shifts(spark, tables, output):
    recent_df = reports.scheduled_shift_reports(spark, tables, lookback_hours=8)
    delay_expr = (
        "last_run_time - CAST(shift_date AS TIMESTAMP_NTZ) - shift * INTERVAL 8 HOURS"
    )
    delays = sorted_records(recent_df.selectExpr(delay_expr))
    assert delays and all(0 <= delay.total_seconds() < 8 * 3600 for (delay,) in delays)

    initial_keys, all_keys = (
        set(
            sorted_records(
                reports.scheduled_shift_reports(spark, tables, output, hours),
                *MESSAGE_KEY,
            )
        )
        for hours in (72, 8)
    )
    assert (
        initial_keys
        < all_keys
        == initial_keys | set(sorted_records(recent_df, *MESSAGE_KEY))
    )


def test_new_report_run_reads_only_affected_partitions(
    spark, tables, output, monkeypatch
):
    for _ in range(2):
        messages_df = reports.scheduled_shift_reports(spark, tables, output)
    plant_id, day, shift, run_time = sorted_records(
        messages_df, *MESSAGE_KEY, "last_run_time"
    )[0]
    partitions_read = set()
    original_write = StoredTable._write

    def spy_write(table, rows, name):
        for path in rows.inputFiles():
            partitions_read.update(
                re.findall(r"/(\w+)/write=[^/]*/shift_date=(.*)/part", path)
            )
        return original_write(table, rows, name)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    report_run_df = spark.sql(
        f"SELECT {plant_id}L plant_id, TIMESTAMP_NTZ '{run_time}' + INTERVAL 1 MICROSECOND run_time"
    )
    reports.scheduled_shift_reports(
        spark, tables.replaced(report_runs=report_run_df), output
    )
    assert partitions_read == {
        ("firings", f"{day}"),
        ("outbox", f"{day}/shift={shift}"),
    }
