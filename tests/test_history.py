"""Tests that job run history is independent of how change records are ordered and batched."""

import pytest

from shiftledger import PlantTables
from shiftledger.plans.upkeep import job_run_history
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.interrupt import stopped_before_commit
from tests.tables import at, make_run

HISTORY_COLUMNS = (
    "job",
    "version_no",
    "setup_time",
    "is_deleted",
    "from_change_id",
    "to_change_id",
)


def make_open_run(job: int, setup_time: int | None) -> dict:
    return make_run(job, at("08:00"), None, setup_time=setup_time)


def make_change(
    change_id: int, job: int, setup_time: int | None, op: str = "update"
) -> dict:
    return {**make_open_run(job, setup_time), "change_id": change_id, "op": op}


@pytest.fixture
def deliver(spark, make_tables, tmp_path):
    def merge_into_history(runs: list[dict], *changes: dict) -> list[tuple]:
        data_dir = make_tables(job_runs=runs, job_run_changes=list(changes))
        return sorted_records(
            job_run_history(spark, data_dir, str(tmp_path)), *HISTORY_COLUMNS
        )

    return merge_into_history


def test_noop_changes_do_not_create_versions(deliver):
    assert deliver(
        [make_open_run(1, None), make_open_run(1, 10)],
        make_change(1, 1, 10),
        make_change(2, 1, None),
        make_change(3, 1, None),
        make_change(4, 1, 30, "delete"),
        make_change(5, 1, 40, "delete"),
        make_change(6, 2, 5, "delete"),
        make_change(7, 2, 5, "DELETE"),
    ) == [
        (1, 1, 10, False, None, 2),
        (1, 2, None, False, 2, 4),
        (1, 3, None, True, 4, None),
        (2, 1, 5, False, 7, None),
    ]


def test_late_change_turns_noop_into_version_and_new_runs_are_inserted(deliver):
    assert deliver([make_open_run(1, 10)], make_change(9, 1, 10)) == [
        (1, 1, 10, False, None, None)
    ]
    assert deliver(
        [make_open_run(1, 10), make_open_run(2, 5)], make_change(4, 1, 20)
    ) == [
        (1, 1, 10, False, None, 4),
        (1, 2, 20, False, 4, 9),
        (1, 3, 10, False, 9, None),
        (2, 1, 5, False, None, None),
    ]


def test_handles_out_of_order_interrupted_and_replayed_batches(
    spark, messy_dir, tmp_path
):
    tables = PlantTables.from_parquet(spark, messy_dir)

    def apply_changes(predicate: str):
        batch_tables = tables.replaced(
            job_run_changes=tables.job_run_changes.filter(predicate)
        )
        return job_run_history(spark, batch_tables, str(tmp_path))

    apply_changes("change_id > 40")
    with stopped_before_commit("run_history", 2):
        apply_changes("change_id < 60")
    assert_same_rows(
        apply_changes("change_id < 60"), run_sql("job_run_history", messy_dir)
    )
