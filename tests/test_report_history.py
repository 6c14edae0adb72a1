"""Check that request batches are served from the stored history with partition pruning."""

from datetime import date, datetime

import pytest

from shiftledger import PlantTables
from shiftledger.jobs.report_history import ReportHistory
from shiftledger.plans import reports
from shiftledger.plans.defaults import AS_OF
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.plant_settings import make_request
from tests.scans import count_scanned_partitions
from tests.tables import arrow_table, at, hourly_snapshots, make_label, plan, make_run

TWO_DAY_REQUESTS = [
    make_request("8", datetime(2024, 1, 9), datetime(2024, 1, 10)),
    make_request("8", datetime(2024, 1, 9, 8, 30), datetime(2024, 1, 9, 16)),
    make_request("8", datetime(2024, 1, 25, 8), datetime(2024, 1, 25, 16)),
]


@pytest.fixture(scope="module")
def history(spark, sample_dir, tmp_path_factory):
    history = ReportHistory(
        spark, str(tmp_path_factory.mktemp("history")), line_groups=3
    )
    history.record(PlantTables.from_parquet(spark, sample_dir))
    return history


@pytest.fixture
def two_days(spark, make_tables):
    return PlantTables.from_parquet(
        spark, make_tables(report_requests=TWO_DAY_REQUESTS)
    ).report_requests


def test_scans_only_partitions_for_requested_days_and_lines(
    history, sample_dir, two_days
):
    result_df = history.answer(two_days, AS_OF)
    assert len(history.hours.partitions()) > 100
    assert count_scanned_partitions(result_df, "hours") == {2}
    (run_partition_count,) = count_scanned_partitions(result_df, "runs")
    assert run_partition_count < len(history.runs.partitions()) / 8
    requests = arrow_table("report_requests", TWO_DAY_REQUESTS)
    assert_same_rows(
        result_df, run_sql("report_request_batch", sample_dir, report_requests=requests)
    )


def test_bloom_filter_drops_unrequested_lines_before_shuffle(
    history, two_days, settings, plan_of
):
    settings(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        }
    )
    assert "might_contain" in plan_of(history.answer(two_days, AS_OF))


def test_later_batches_reuse_history_until_refreshed(spark, make_tables, tmp_path):
    def build_table_rows(days: int) -> dict:
        return {
            "job_plan": [plan(1), plan(2)],
            "job_runs": [
                make_run(1, at("08:00", -400), at("09:30")),
                make_run(2, at("08:00", 1), None),
            ],
            "line_hours": [
                row
                for day in range(days)
                for row in hourly_snapshots(at("09:00", day), 2)
            ],
            "print_log": [make_label(at("08:10", day), 900) for day in range(days)],
        }

    def run_batch(table_rows: dict, **options) -> list[tuple]:
        data_dir = make_tables(
            **table_rows,
            report_requests=[make_request("8", at("08:30"), at("09:59", 1))]
        )
        result_df = reports.report_request_batch(
            spark, data_dir, str(tmp_path), **options
        )
        return sorted_records(
            result_df,
            "expected_hours",
            "hours",
            "scheduled_bottles",
            "attainment",
            "jobs",
        )

    assert run_batch(build_table_rows(1), line_groups=5) == [(25, 2, 9000, 0.1, [1])]
    assert run_batch({}) == [(25, 2, 9000, 0.1, [1])]
    assert run_batch(build_table_rows(2), refresh_from=date(2024, 1, 9)) == [
        (25, 3, 15000, 0.12, [1, 2])
    ]
    assert run_batch({}, as_of=at("08:30", 1)) == [(25, 3, 12000, 0.15, [1, 2])]
