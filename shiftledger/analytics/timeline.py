"""Per-line state timelines and detection of overlapping runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import seconds_between
from shiftledger.operators.intervals import (
    join_points_to_spans,
    explode_span_boundaries,
)
from shiftledger.operators.ordered import (
    with_running_sums,
    with_hour_blocks,
    with_previous,
)
from shiftledger.operators.runs import is_off, build_run_spans
from shiftledger.operators.skew import build_hot_key_condition


def find_overlapping_runs(job_runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return pairs of runs that overlap on the same line and therefore inflate its target.

    Two runs overlap if and only if the later one starts during the earlier one.
    """
    spans = build_run_spans(job_runs, as_of)
    earlier_runs = spans.toDF("job_a", "line", "start_a", "end_a")
    later_runs = spans.toDF("job_b", "line", "start_b", "end_b")
    return (
        join_points_to_spans(
            earlier_runs, later_runs, ["line"], "start_a", "end_a", at="start_b"
        )
        .filter("start_a < start_b OR job_a < job_b")
        .withColumn("overlap_end", F.least("end_a", "end_b"))
        .select("line", "job_a", "start_a", "job_b", "start_b", "overlap_end")
        .withColumn("overlap_seconds", seconds_between("start_b", "overlap_end"))
    )


def _classify_line_state(off_period_count: Column, job_count: Column) -> Column:
    return (
        F.when((off_period_count > 0) & (job_count > 0), "conflict")
        .when(off_period_count > 0, "off")
        .when(job_count > 0, "production")
        .otherwise("uncovered")
    )


def line_timeline(job_runs: DataFrame, as_of: datetime) -> DataFrame:
    """Split each line's history into contiguous production, off, conflict or uncovered segments."""
    delta = F.col("step")
    deltas = (
        explode_span_boundaries(
            build_run_spans(job_runs, as_of), "start_time", "end_time"
        )
        .groupBy("line", "at")
        .agg(
            F.sum(F.when(is_off(), delta).otherwise(0)).alias("off_step"),
            F.sum(F.when(is_off(), 0).otherwise(delta)).alias("job_step"),
        )
        .filter("off_step <> 0 OR job_step <> 0")
    )
    deltas = with_hour_blocks(deltas, "at", build_hot_key_condition(job_runs, "line"))
    active_counts = with_running_sums(
        deltas, ["line"], ["at"], {"off_periods": "off_step", "jobs": "job_step"}
    )

    # Each state transition closes the segment that started at the previous transition.
    previous_state = _classify_line_state(
        F.expr("off_periods - off_step"), F.expr("jobs - job_step")
    )
    transitions = active_counts.filter(
        previous_state != _classify_line_state(F.col("off_periods"), F.col("jobs"))
    )
    return (
        with_previous(
            transitions.withColumn("state", previous_state), ["line"], ["at"], "at"
        )
        .filter(F.isnotnull("previous"))
        .selectExpr("line", "previous AS segment_start", "at AS segment_end", "state")
        .withColumn("seconds", seconds_between("segment_start", "segment_end"))
    )
