"""Match logged quality holds to the warehouse labels whose pallets must be blocked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    add_seconds,
    hour_number,
)
from shiftledger.functions.text import normalize_text
from shiftledger.operators.intervals import explode_range, explode_span_boundaries
from shiftledger.operators.ordered import (
    as_of_join,
    with_running_sums,
    with_running_extremes,
    with_hour_blocks,
)
from shiftledger.operators.runs import is_off, get_job_starts
from shiftledger.operators.skew import (
    broadcast_if_small,
    build_hot_key_condition,
    build_lookup_table,
)
from shiftledger.operators.timelog import filter_dated_line_rows, logged_timestamp
from shiftledger.operators.warehouse import filter_valid_prints
from shiftledger.sources.schemas import OFF_JOB_ID
from shiftledger.sources.workspace import materialize_as_parquet

HOLD_ACTIVITY = "quality hold"

# Faults are detected with a delay, so a hold's coverage begins this long before its logged start.
LEAD_MINUTES = 60


def extract_quality_holds(
    time_log: DataFrame, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Return distinct holds with ``line``, ``start``, ``end`` and ``opens`` (the coverage start)."""
    rollover_seconds = F.when(
        F.col("endtime") < F.col("starttime"), SECONDS_PER_DAY
    ).otherwise(0)
    return (
        filter_dated_line_rows(time_log)
        .filter(normalize_text("description") == HOLD_ACTIVITY)
        .select(
            "line",
            logged_timestamp("starttime").alias("start"),
            add_seconds(logged_timestamp("endtime"), rollover_seconds).alias("end"),
        )
        .withColumn("opens", add_seconds("start", -lead_minutes * SECONDS_PER_MINUTE))
        .filter(F.col("opens") < F.col("end"))
        .distinct()
    )


def find_held_labels(
    holds: DataFrame, print_log: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Return each distinct positive-quantity label covered by a hold, with its job.

    ``holds`` is the output of :func:`extract_quality_holds`. Labels are never joined to individual
    holds. Only labels in hours that overlap a hold are shuffled, and as-of joins then look up the
    line's coverage state and most recently started job.
    """
    holds = materialize_as_parquet(holds, "holds")
    overlapping_hour = explode_range(hour_number("opens"), hour_number("end"))
    hold_hours = build_lookup_table(
        holds.withColumn("hour_no", overlapping_hour), ["line", "hour_no"]
    )
    candidate_labels = materialize_as_parquet(
        filter_valid_prints(print_log)
        .filter(F.col("erp_quantity") > 0)
        .withColumn("hour_no", hour_number("man_t_stamp"))
        .join(broadcast_if_small(hold_hours), ["line", "hour_no"], "left_semi")
        .selectExpr("line", "man_t_stamp AS at", "erp_quantity")
        .distinct(),
        "labels-near-holds",
    )

    line_keys = (
        candidate_labels.select("line")
        .union(holds.select("line"))
        .union(job_runs.select("line"))
    )
    is_hot_key = build_hot_key_condition(line_keys, "line")
    held_labels = (
        as_of_join(
            candidate_labels,
            _compute_coverage_changes(holds, is_hot_key),
            ["line"],
            is_hot_key,
        )
        .select(*candidate_labels.columns, F.col("value_before").alias("cover"))
        .filter("cover.holds > 0")
    )
    job_starts = get_job_starts(job_runs.filter(~is_off())).withColumnRenamed(
        "job", "value"
    )
    return as_of_join(held_labels, job_starts, ["line"], is_hot_key).select(
        "line",
        F.col("at").alias("man_t_stamp"),
        "erp_quantity",
        F.coalesce("value_before", F.lit(OFF_JOB_ID)).alias("job"),
        "cover.*",
    )


def _compute_coverage_changes(holds: DataFrame, is_hot_key: Column) -> DataFrame:
    """Return each change in a line's hold coverage, with its time ``at`` and new state ``value``.

    A running max and min are sufficient: while a line has any active hold, the latest end among
    holds already opened and the earliest start among holds not yet ended both belong to active holds.
    """
    step = F.col("step")
    boundaries = (
        explode_span_boundaries(holds, "opens", "end")
        .groupBy("line", "at")
        .agg(
            F.sum(step).alias("step"),
            F.min(F.when(step < 0, F.col("start"))).alias("first_hold_start"),
            F.max(F.when(step > 0, F.col("end"))).alias("last_hold_end"),
        )
    )
    bucketed_boundaries = with_hour_blocks(boundaries, "at", is_hot_key)
    running_counts = with_running_sums(
        bucketed_boundaries, ["line"], ["at"], {"holds": step}
    )
    return with_running_extremes(
        running_counts,
        ["line"],
        "at",
        greatest_so_far="last_hold_end",
        least_ahead="first_hold_start",
    ).select(
        "line",
        "at",
        F.struct("holds", "first_hold_start", "last_hold_end").alias("value"),
    )
