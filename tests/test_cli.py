"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from shiftledger import cli
from shiftledger.plans.catalog import QUERIES
from tests.tables import at, hourly_snapshots, plan, make_run

AS_OF_ARGS = ["--as-of", "2024-01-31T00:00"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_passes_options_to_query_and_saves_result(messy_dir, tmp_path):
    options = (
        "--lines 8 1 --first-date 2024-01-30 --as-of 2024-01-30T12:00 --rule overlap"
    )
    cli.main(
        ["shift_report", messy_dir, *options.split(), "--save", str(tmp_path / "grids")]
    )
    saved = pq.read_table(tmp_path / "grids").to_pydict()
    assert set(saved["line"]) == {"1", "8"}
    assert {str(day) for day in saved["shift_date"]} == {"2024-01-30", "2024-01-31"}


def test_query_reads_from_backfilled_store(messy_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "missing")
    cli.main(["backfill_missing_hours", messy_dir, *AS_OF_ARGS, "--output", store_dir])
    cli.main(
        [
            "missing_hours",
            messy_dir,
            *AS_OF_ARGS,
            "--store",
            store_dir,
            "--save",
            result_dir,
        ]
    )
    assert len(pq.read_table(result_dir)) == 0


def test_as_of_is_required(messy_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["scheduled_shift_reports", messy_dir])
    assert "required: --as-of" in capsys.readouterr().err


def test_hourly_performance_applies_filters_ordering_and_custom_breaks(
    make_tables, tmp_path
):
    data_dir = make_tables(
        job_plan=[plan(1)],
        job_runs=[
            make_run(1, at("22:00"), at("05:00", 1), line, setup_time=50)
            for line in "78"
        ],
        line_hours=[
            row for line in "78" for row in hourly_snapshots(at("21:00"), 8, line)[::-1]
        ],
    )
    options = (
        "--lines 8 --start 2024-01-08T22:00 --end 2024-01-09T02:00 --breaks 22:30+25"
    )
    output_args = ["--order-by", "hour_end", "--save", str(tmp_path / "hours")]
    cli.main(
        ["hourly_performance", data_dir, *AS_OF_ARGS, *options.split(), *output_args]
    )
    saved = pq.read_table(tmp_path / "hours").to_pydict()
    assert saved["hour"] == [22, 23, 0, 1]
    assert saved["time_sch_setup"] == [60, 15, 0, 0]
    assert saved["time_fltstp"] == [0] * 4


def test_on_demand_report_numbers_selected_hours_chronologically(make_tables, tmp_path):
    lines = ("8", "08")
    data_dir = make_tables(
        job_plan=[plan(1)],
        job_runs=[
            make_run(1, at("22:00"), at("05:00", 1), line, setup_time=50)
            for line in lines
        ],
        line_hours=[
            row
            for line in lines
            for row in hourly_snapshots(at("21:00"), 8, line)[::-1]
        ],
    )
    options = (
        "--line 8 --start 2024-01-08T23:00 --end 2024-01-09T02:59 --breaks 22:30+25"
    )
    output_args = ["--in-time-order", "--save", str(tmp_path / "hours")]
    cli.main(
        [
            "hourly_report_on_demand",
            data_dir,
            *AS_OF_ARGS,
            *options.split(),
            *output_args,
        ]
    )
    saved = pq.read_table(tmp_path / "hours").to_pydict()
    assert (saved["row_no"], saved["hour"]) == ([1, 2, 3], [23, 0, 1])
    assert saved["time_sch_setup"] == [15, 0, 0]
