"""Compute final shift totals from cleaned tables and reconcile the labelled bottle counts.

Output goes to a separate store, so reconciliation never modifies a working copy::

    books/tables/<name>        cleaned runs, labels and snapshots, partitioned by day
    books/quarantine/<name>    rows rejected during cleaning, with the reason
    books/shift_totals         shift totals, partitioned by day

Every table is fully overwritten and the totals are written last, so it is safe to rerun an
interrupted job.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import total
from shiftledger.functions.shifts import (
    shift_columns_from_timestamp,
    shift_columns_from_hour_end,
)
from shiftledger.jobs.parallel import run_in_parallel
from shiftledger.operators import cleaning, gaps
from shiftledger.operators.changes import (
    upsert_versions,
    changes_to_versions,
    filter_live_runs,
)
from shiftledger.operators.report import build_report_cells
from shiftledger.operators.scope import due_shifts
from shiftledger.operators.snapshots import with_hour_end
from shiftledger.operators.warehouse import filter_valid_prints, with_warehouse
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import HOUR_KEY, SHIFT_KEY
from shiftledger.sources.stored_table import StoredTable
from shiftledger.sources.workspace import materialize_as_parquet

_REPORT_METRIC_COLUMNS = [
    "scheduled_bottles",
    "warehouse_bottles",
    "filler_bottles",
    "off_time",
]
_METRIC_COLUMNS = [
    "hours",
    "backfilled_hours",
    *_REPORT_METRIC_COLUMNS,
    "raw_bottles",
    "repeated_bottles",
    "unreported_bottles",
]


class ReconciliationError(RuntimeError):
    """A shift's raw bottle count differs from its reported, duplicate and unreported total."""


def reconcile_shift_totals(
    source: PlantTables, folder: str, as_of: datetime
) -> DataFrame:
    """Write cleaned tables and due shifts' totals under ``folder``, and return the stored totals.

    Raises :class:`ReconciliationError`, leaving the stored totals unchanged, if any shift fails to
    reconcile.
    """
    spark = source.plant_lines.sparkSession
    store = PlantStore(spark, f"{folder}/books")

    def clean_and_write(name: str, clean_fn) -> None:
        valid_df, rejected_df = clean_fn()
        store.table(name).overwrite(valid_df)
        store.quarantine(name).overwrite(rejected_df)

    runs = filter_live_runs(
        upsert_versions(source.job_runs, changes_to_versions(source.job_run_changes))
    )
    cleaning_steps = {
        "job_runs": partial(cleaning.clean_runs, runs),
        "print_log": partial(cleaning.clean_prints, source.print_log),
        "line_hours": partial(_fill_snapshot_gaps, source, as_of),
    }
    run_in_parallel(spark, clean_and_write, cleaning_steps.items())

    totals_df = materialize_as_parquet(
        _compute_reconciliation_totals(source, store, as_of), "closing-totals"
    )
    is_reconciled = F.expr(
        "raw_bottles = warehouse_bottles + repeated_bottles + unreported_bottles"
    )
    if mismatches := totals_df.filter(~is_reconciled).take(3):
        raise ReconciliationError(
            f"labelled bottles are unaccounted for, as in {mismatches}"
        )

    totals_table = StoredTable(
        spark, f"{folder}/books/shift_totals", {"shift_date": F.col("shift_date")}
    )
    totals_table.overwrite(totals_df)
    return totals_table.read()


def _fill_snapshot_gaps(
    source: PlantTables, as_of: datetime
) -> cleaning.CleaningResult:
    """Clean the snapshots and backfill each missing expected hour with a flagged row of zeros."""
    valid_df, rejected_df = cleaning.clean_snapshots(
        source.table("line_hours", ["is_backfilled"])
    )
    missing_hours = gaps.find_absent_hours(source.plant_lines, source.line_hours, as_of)
    backfill_df = gaps.build_zero_snapshots(missing_hours).withColumn(
        "is_backfilled", F.lit(True)
    )
    filled_df = valid_df.unionByName(backfill_df, allowMissingColumns=True).fillna(
        {"is_backfilled": False}
    )
    return cleaning.CleaningResult(filled_df, rejected_df)


def _compute_hourly_metrics(cleaned_tables: PlantTables, as_of: datetime) -> DataFrame:
    """Compute metrics for each hour that is reported or has printed labels.

    One full outer join assigns labels to both reported and unreported hours. The report's own
    warehouse column is dropped to avoid scanning and aggregating the labels a second time.
    """
    reported_hours = build_report_cells(cleaned_tables, as_of).selectExpr(
        *HOUR_KEY, *_REPORT_METRIC_COLUMNS, "1 AS hours"
    )
    all_hours = with_warehouse(
        reported_hours.drop("warehouse_bottles"), cleaned_tables.print_log, "full"
    )
    is_reported = F.isnotnull("hours")
    labelled_bottles = F.col("warehouse")
    bottle_columns = {
        "warehouse_bottles": F.when(is_reported, labelled_bottles),
        "unreported_bottles": F.when(~is_reported, labelled_bottles),
    }
    return all_hours.withColumns(bottle_columns).drop("warehouse")


def _compute_reconciliation_totals(
    source: PlantTables, store: PlantStore, as_of: datetime
) -> DataFrame:
    """Aggregate the metrics for each due shift.

    Raw bottle counts come from the source and all other counts from the stored tables, so
    reconciling them also detects labels that were lost or duplicated during a write.
    """
    # Materialize so that the hourly joins and the aggregation below do not compete for task memory.
    hourly_metrics = materialize_as_parquet(
        _compute_hourly_metrics(store.over(source), as_of), "hours"
    )
    backfilled_hours = with_hour_end(
        store.table("line_hours").read().filter("is_backfilled")
    )
    duplicate_prints = (
        store.quarantine("print_log")
        .read()
        .filter("reason = 'repeated'")
        .drop("reason")
    )

    hourly_dfs = [
        hourly_metrics,
        backfilled_hours.selectExpr(*HOUR_KEY, "1 AS backfilled_hours"),
    ]
    label_dfs = [
        filter_valid_prints(source.print_log).withColumnRenamed(
            "erp_quantity", "raw_bottles"
        ),
        duplicate_prints.withColumnRenamed("erp_quantity", "repeated_bottles"),
    ]
    metric_dfs = [
        df.withColumns(shift_columns_from_hour_end("hour_end")) for df in hourly_dfs
    ]
    metric_dfs += [
        df.withColumns(shift_columns_from_timestamp("man_t_stamp")) for df in label_dfs
    ]
    totals_by_shift = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy(*SHIFT_KEY)
        .agg(*(total(name).alias(name) for name in _METRIC_COLUMNS))
    )
    return (
        due_shifts(source.plant_lines, as_of)
        .join(totals_by_shift, SHIFT_KEY, "left")
        .fillna(0, _METRIC_COLUMNS)
        .select("plant_id", *SHIFT_KEY, *_METRIC_COLUMNS)
    )
