"""Tests for closing shift books: cleaning, quarantine reasons and bottle count reconciliation."""

import pytest
from pyspark.sql import DataFrameWriter

from shiftledger.jobs.books import ReconciliationError
from shiftledger.operators import cleaning
from shiftledger.plans.upkeep import close_shift_books
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import open_tables
from shiftledger.sources.stored_table import StoredTable
from tests.compare import sorted_records
from tests.interrupt import stopped_before_commit
from tests.tables import (
    MONDAY,
    arrow_table,
    at,
    make_label,
    make_plant_lines,
    plan,
    make_run,
    snapshot,
)

NOW = at("08:00")

# Three hours at 6,000 bottles, six snapshots added, and 1,700 = 1,100 + 500 + 100 labelled bottles.
EXPECTED_FIRST_SHIFT = (1, "8", MONDAY, 1, 3, 6, 18000, 1100, 5000, 0, 1700, 500, 100)


@pytest.fixture
def folder(make_tables):
    return make_tables(
        plant_lines=make_plant_lines("8"),
        job_plan=[plan(1), plan(2), plan(3)],
        job_runs=[
            *2 * [make_run(1, at("00:00"), at("02:59:59"))],
            make_run(1, at("00:00"), None),
            make_run(2, at("01:30"), at("01:10")),
            make_run(3, at("04:00"), at("06:00")),
        ],
        job_run_changes=[
            {**make_run(3, at("04:00"), None), "change_id": 1, "op": "delete"},
            {
                **make_run(2, at("02:59"), at("02:59:30")),
                "change_id": 2,
                "op": "insert",
            },
        ],
        line_hours=[
            snapshot(at("01:00"), cnt=5000),
            snapshot(at("01:10")),
            snapshot(at("02:00")),
        ],
        print_log=[
            *2
            * [
                make_label(at("00:30"), 500),
                make_label(at("00:40"), None),
                make_label(at("00:50"), 9, None),
            ],
            make_label(at("02:30"), 600),
            make_label(at("04:30"), 100),
            make_label(None, 7),
        ],
    )


def test_computes_totals_and_records_quarantine_reasons(spark, folder, tmp_path):
    assert sorted_records(close_shift_books(spark, folder, str(tmp_path), NOW)) == [
        EXPECTED_FIRST_SHIFT
    ]

    store = PlantStore(spark, f"{tmp_path}/books")
    for name, valid_count, reasons in [
        ("job_runs", 2, ["finishes_before_start", "repeated", "superseded"]),
        ("print_log", 4, ["no_line", "no_line", "no_time", "repeated", "repeated"]),
        ("line_hours", 8, ["needless_placeholder"]),
    ]:
        assert store.table(name).read().count() == valid_count
        assert [
            row[0] for row in sorted_records(store.quarantine(name).read(), "reason")
        ] == reasons


def test_rerun_after_interruption_is_idempotent(spark, folder, tmp_path):
    with stopped_before_commit("quarantine/job_runs", 1):
        close_shift_books(spark, folder, str(tmp_path), NOW)
    assert sorted_records(close_shift_books(spark, folder, str(tmp_path), NOW)) == [
        EXPECTED_FIRST_SHIFT
    ]
    assert (
        PlantStore(spark, f"{tmp_path}/books").quarantine("print_log").read().count()
        == 5
    )


def test_totals_are_not_written_when_reconciliation_fails(
    spark, folder, tmp_path, monkeypatch
):
    clean_prints = cleaning.clean_prints

    def clean_and_drop_label(print_log):
        valid_df, rejected_df = clean_prints(print_log)
        return valid_df.filter("erp_quantity <> 600"), rejected_df

    monkeypatch.setattr(cleaning, "clean_prints", clean_and_drop_label)
    with pytest.raises(ReconciliationError, match="raw_bottles=1700"):
        close_shift_books(spark, folder, str(tmp_path), NOW)
    assert not StoredTable(spark, f"{tmp_path}/books/shift_totals").exists()


def test_intermediate_results_are_not_recomputed_across_writes(
    spark, folder, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plan_nodes.extend(
            writer._df._jdf.queryExecution().sparkPlan().toString().splitlines()
        )
        original_write(writer, *args, **kwargs)

    def count_nodes(*substrings: str) -> int:
        return sum(
            all(substring in node for substring in substrings) for node in plan_nodes
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    close_shift_books(spark, folder, str(tmp_path), NOW)
    assert count_nodes("FileScan", "books/tables/print_log") == 1
    assert count_nodes("FileScan", "line_hours.parquet") == 4
    assert count_nodes("partial_max(struct(finish_time") == 1


def test_keeps_snapshots_with_nulls_and_drops_all_redundant_placeholders(
    spark, make_tables
):
    rows = [
        *2
        * [
            snapshot(at("01:00"), cnt=None),
            snapshot(at("01:10")),
            snapshot(at("02:00")),
        ],
        snapshot(at("01:00"), None, cnt=5),
        snapshot(at("01:00"), None),
    ]
    snapshots_df = open_tables(spark, make_tables(line_hours=rows)).line_hours
    valid_df, rejected_df = cleaning.clean_snapshots(snapshots_df)
    assert sorted_records(rejected_df, "line", "t_stamp") == 2 * [("8", at("01:10"))]
    assert (valid_df.count(), valid_df.filter("line IS NULL").count()) == (6, 2)
    assert [df.count() for df in cleaning.clean_snapshots(snapshots_df.limit(0))] == [
        0,
        0,
    ]


@pytest.mark.parametrize("copies", [10_001, 10_002])
def test_rejects_every_duplicate_of_heavily_duplicated_label(spark, copies):
    labels_df = spark.createDataFrame(
        arrow_table("print_log", copies * [make_label(at("09:00"), 6)])
    )
    valid_df, rejected_df = cleaning.clean_prints(labels_df)
    assert (valid_df.count(), rejected_df.count()) == (1, copies - 1)
