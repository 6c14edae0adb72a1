"""Load the five source tables into the store, counting every row as loaded or quarantined."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.jobs.parallel import run_in_parallel
from shiftledger.operators.timelog import has_valid_line, has_valid_shift
from shiftledger.operators.warehouse import invalid_print_reason
from shiftledger.sources.plant_store import PlantStore
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import DATA_DATE, DATE_SOURCE_COLUMNS

SOURCE_TABLES = ("line_hours", "job_runs", "job_plan", "print_log", "time_log")


def _rejection_reason_exprs() -> dict[str, Column]:
    """Map each table that may have unreportable rows to a rejection reason, null for valid rows."""
    return {
        "print_log": invalid_print_reason(),
        "time_log": (
            F.when(~has_valid_line().eqNullSafe(True), "no_line")
            .when(F.isnull("transdate"), "no_time")
            .when(~has_valid_shift().eqNullSafe(True), "bad_shift")
        ),
    }


def load_tables(source: PlantTables, store: PlantStore) -> DataFrame:
    """Overwrite the stored source and quarantine tables, and return the written row counts.

    All schemas are validated before anything is written. The writes are independent and run in
    parallel, so the small tables do not wait for the large one.
    """
    rejection_reasons = _rejection_reason_exprs()
    writes = []
    for name in SOURCE_TABLES:
        df = source.table(name)
        if name in rejection_reasons:
            flagged_df = df.withColumns(
                {
                    DATA_DATE: F.to_date(DATE_SOURCE_COLUMNS[name]),
                    "status": rejection_reasons[name],
                }
            )
            writes.append(
                (name, store.quarantine(name), flagged_df.filter(F.isnotnull("status")))
            )
            df = df.filter(rejection_reasons[name].isNull())
        writes.append((name, store.table(name), df))

    def write_and_count(name, table, df) -> DataFrame:
        table.overwrite(df)
        return _count_written_rows(name, table.read())

    return reduce(
        DataFrame.unionByName, run_in_parallel(store.spark, write_and_count, writes)
    )


def _count_written_rows(name: str, written_df: DataFrame) -> DataFrame:
    defaults = {DATA_DATE: F.lit(None).cast("date"), "status": F.lit("loaded")}
    return (
        written_df.withColumns(
            {
                key: value
                for key, value in defaults.items()
                if key not in written_df.columns
            }
        )
        .groupBy(F.lit(name).alias("table_name"), *defaults)
        .agg(F.count("*").alias("row_count"))
    )
