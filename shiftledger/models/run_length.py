"""Predict a run's duration at its start time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_MINUTE,
    timestamp_ntz_literal,
    seconds_between,
)
from shiftledger.functions.numeric import null_to_zero
from shiftledger.models.medians import (
    from_log_ratio,
    median_log_ratio,
    shrink_toward_zero,
)
from shiftledger.operators.runs import deduplicate_runs, is_off
from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.workspace import checkpoint_dataframe

# Number of finished runs at which a pack size's or line's offset is shrunk by half.
_SHRINKAGE_RUNS = 10

_MIN_MINUTES = 1.0


def predict_run_lengths(
    job_runs: DataFrame, job_plan: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict durations of runs starting from ``train_until`` on, training on runs finished before.

    Plans assume no downtime, so actual running time is modelled as a multiple of the planned time.
    The median ratio is taken per line and pack size, which is robust to runs that were aborted or
    left open for days. The model is the weighted mean of those medians on a log scale, plus offsets
    for pack size, line and their interaction.
    """
    duration_seconds = seconds_between("start_time", "finish_time")
    runs = (
        deduplicate_runs(job_runs.filter(~is_off()))
        .join(job_plan.filter(F.col("duration") > 0), "job")
        .withColumns(
            {
                "pack_size": null_to_zero("pack_size"),
                "setup_minutes": null_to_zero("setup_time"),
                "running_minutes": F.col("duration") * 60,
                "actual_minutes": F.when(
                    duration_seconds > 0, duration_seconds / SECONDS_PER_MINUTE
                ),
            }
        )
    )

    observed_log_ratio = median_log_ratio(
        F.expr("(actual_minutes - setup_minutes) / running_minutes")
    )
    training_df = checkpoint_dataframe(
        runs.filter(
            F.isnotnull("actual_minutes")
            & (F.col("finish_time") < timestamp_ntz_literal(train_until))
        )
        .groupBy("line", "pack_size")
        .agg(F.count("*").alias("runs"), observed_log_ratio.alias("observed"))
    )
    on_plan_log_ratio = F.log2(F.lit(2.0))
    intercept = training_df.agg(
        F.coalesce(_run_weighted_mean(F.col("observed")), on_plan_log_ratio)
    ).first()[0]
    training_df, scoring_df = (
        df.withColumn("stretch", F.lit(intercept))
        for df in (
            training_df,
            runs.filter(F.col("start_time") >= timestamp_ntz_literal(train_until)),
        )
    )
    for group_keys in (["pack_size"], ["line"], ["line", "pack_size"]):
        offset = shrink_toward_zero(
            _run_weighted_mean(F.expr("observed - stretch")),
            F.sum("runs"),
            _SHRINKAGE_RUNS,
        )
        offsets = build_lookup_table(training_df, group_keys, offset.alias("offset"))
        training_df, scoring_df = (
            _apply_offsets(df, offsets, group_keys) for df in (training_df, scoring_df)
        )

    adjusted_minutes = F.col("running_minutes") * from_log_ratio(F.col("stretch"))
    predicted = F.greatest(
        F.col("setup_minutes") + adjusted_minutes, F.lit(_MIN_MINUTES)
    )
    return scoring_df.select(
        "line",
        "job",
        "start_time",
        F.expr("setup_minutes + running_minutes").alias("planned_minutes"),
        "actual_minutes",
        predicted.alias("predicted_minutes"),
    )


def _run_weighted_mean(value: Column) -> Column:
    """Aggregate to a mean weighted by ``runs``, using decimals so row order has no effect."""
    return F.sum(value.cast("decimal(12,6)") * F.col("runs")).cast("double") / F.sum(
        "runs"
    )


def _apply_offsets(
    runs: DataFrame, offsets: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = runs.join(offsets, join_keys, "left")
    return joined.withColumn("stretch", F.col("stretch") + null_to_zero("offset")).drop(
        "offset"
    )
