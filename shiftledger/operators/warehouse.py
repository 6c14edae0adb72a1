"""Warehouse output derived from the label print log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import null_to_zero, total
from shiftledger.sources.schemas import FILED_HOUR, HOUR_KEY


def filter_valid_prints(print_log: DataFrame) -> DataFrame:
    """Keep labels with a non-null line and timestamp, both of which reports require."""
    return print_log.filter(F.isnotnull("line") & F.isnotnull("man_t_stamp"))


def invalid_print_reason() -> Column:
    """Return the reason :func:`filter_valid_prints` rejects a label, or null if it is valid."""
    return F.when(F.isnull("line"), "no_line").when(F.isnull("man_t_stamp"), "no_time")


def get_label_timestamps(print_log: DataFrame, is_hot_line: Column) -> DataFrame:
    """Return the ``line`` and timestamp ``at`` of each label.

    Rows on hot lines are deduplicated to avoid overloading a task. Other lines skip that shuffle.
    """
    timestamps_df = filter_valid_prints(print_log).selectExpr(
        "line", "man_t_stamp AS at"
    )
    return timestamps_df.filter(~is_hot_line).union(
        timestamps_df.filter(is_hot_line).distinct()
    )


def warehouse_hourly(print_log: DataFrame) -> DataFrame:
    """Count labels and sum bottles per line and clock hour, including reversals and duplicates.

    This is the reports' only scan of the largest table. ``window`` derives the hour with integer
    arithmetic, and each task partially aggregates its labels before the shuffle.
    """
    has_stored_hour = FILED_HOUR in print_log.columns
    hour_end = (
        F.col(FILED_HOUR)
        if has_stored_hour
        else F.window("man_t_stamp", "1 hour")["end"]
    )
    return (
        filter_valid_prints(print_log)
        .select("line", hour_end.alias("hour_end", metadata={}), "erp_quantity")
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("prints"), total("erp_quantity").alias("warehouse"))
    )


def with_warehouse(
    hours_df: DataFrame, print_log: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each hour's ``warehouse`` bottle count, defaulting to 0 for hours without labels.

    With ``how="full"``, hours that appear only in the print log are also included.
    """
    warehouse_df = warehouse_hourly(print_log).drop("prints")
    return hours_df.join(warehouse_df, HOUR_KEY, how).withColumn(
        "warehouse", null_to_zero("warehouse")
    )
