"""Check that partitioning runs by start date and duration allows pruning without losing rows."""

import re
from datetime import datetime

import pytest

from shiftledger import PlantTables
from shiftledger.plans import reports, upkeep
from shiftledger.sources.plant_store import PlantStore
from tests.compare import sorted_records
from tests.scans import count_scanned_partitions
from tests.tables import MONDAY, at, hourly_snapshots, make_plant_lines, plan, make_run

OPEN, YEAR_LONG, MISTYPED, DAILY = 1, 2, 3, 4


@pytest.fixture
def rows():
    return {
        "job_plan": [plan(job) for job in (OPEN, YEAR_LONG, MISTYPED, DAILY)],
        "job_runs": [
            make_run(OPEN, at("23:00", -3), None),
            make_run(YEAR_LONG, at("09:00", -365), at("20:00")),
            make_run(MISTYPED, datetime(1024, 1, 8), at("12:00")),
            *(
                make_run(DAILY, at("07:00", day), at("09:30", day))
                for day in range(-30, 5)
            ),
        ],
        "line_hours": hourly_snapshots(at("09:00"), 1),
    }


def test_daily_report_prunes_runs_with_start_date_lower_bound(
    spark, make_tables, rows, tmp_path, plan_of
):
    source = PlantTables.from_parquet(spark, make_tables(**rows))
    store = PlantStore(spark, tmp_path)
    store.working_copy("job_runs", source)
    store_report_df, source_report_df = (
        reports.shift_report(spark, tables, MONDAY, MONDAY)
        for tables in (store.over(source), source)
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= date_sub\(2024-01-08, span_days",
        plan_of(store_report_df),
    )
    assert count_scanned_partitions(store_report_df, "job_runs") == {4 + 1 + 1}
    assert sorted_records(store_report_df) == sorted_records(source_report_df)
    assert ("Avg Scheduled BPM", 400) in sorted_records(store_report_df, "metric", "h0")


def test_handover_scans_only_partitions_that_can_overlap(spark, make_tables, rows):
    report_runs = [{"plant_id": 1, "run_time": at("08:05", day)} for day in (0, 0, -20)]
    data_dir = make_tables(
        **rows, plant_lines=make_plant_lines("8"), report_runs=report_runs
    )
    handover_df = reports.shift_handover_runs(spark, data_dir, lookback_hours=8)
    assert count_scanned_partitions(handover_df, "job_runs") == {4 + 4 + 1 + 1}
    monday_df = handover_df.filter(handover_df.shift_date == MONDAY)
    assert sorted_records(monday_df, "job") == [
        (OPEN,),
        (YEAR_LONG,),
        (MISTYPED,),
        (DAILY,),
    ]
    assert (DAILY, 60) in sorted_records(monday_df, "job", "minutes_so_far")


def test_updated_finish_time_moves_run_between_span_partitions(
    spark, make_tables, tmp_path
):
    short_run, long_run = (
        make_run(1, at("08:00"), finish) for finish in (at("09:00"), at("09:00", 100))
    )
    for change_id, (version, span_days) in enumerate(
        [(long_run, "192"), (short_run, "3")]
    ):
        change = {**version, "change_id": change_id, "op": "update"}
        data_dir = make_tables(job_runs=[short_run], job_run_changes=[change])
        merged_df = upkeep.merge_job_run_changes(spark, data_dir, str(tmp_path))
        assert sorted_records(merged_df, "finish_time") == [(version["finish_time"],)]
        assert PlantStore(spark, tmp_path).table("job_runs").partitions() == {
            (str(MONDAY), span_days)
        }
