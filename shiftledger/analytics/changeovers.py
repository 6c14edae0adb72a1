"""Changeover metrics: concurrent setups, pack size transitions and downtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    add_seconds,
    from_day_number,
    day_number,
    start_of_day,
    seconds_between,
)
from shiftledger.functions.numeric import clip_at_zero
from shiftledger.operators.intervals import explode_range, explode_span_boundaries
from shiftledger.operators.ordered import (
    as_of_join,
    with_running_sums,
    with_hour_blocks,
    with_previous,
)
from shiftledger.operators.runs import deduplicate_runs, is_off, setup_seconds
from shiftledger.operators.skew import build_hot_key_condition
from shiftledger.operators.warehouse import get_label_timestamps


def plant_setup_peaks(job_runs: DataFrame, plant_lines: DataFrame) -> DataFrame:
    """Compute the peak number of lines in scheduled setup per plant and day, and its earliest time.

    Setups are split at midnight so that days can be processed independently. One running count
    detects when each line enters and leaves setup, and a second counts those lines per plant.
    """
    day_start = start_of_day("setup_date")
    daily_setups = (
        job_runs.filter(~is_off() & (F.col("setup_time") > 0))
        .withColumn("end_time", add_seconds("start_time", setup_seconds()))
        .withColumn(
            "day_no", explode_range(day_number("start_time"), day_number("end_time"))
        )
        .withColumn("setup_date", from_day_number("day_no"))
        .withColumn("begins", F.greatest("start_time", day_start))
        .withColumn(
            "ends", F.least("end_time", add_seconds(day_start, SECONDS_PER_DAY))
        )
        .filter("begins < ends")
    )

    boundaries = explode_span_boundaries(daily_setups, "begins", "ends")
    state_changes = (
        _compute_running_count(
            boundaries,
            ["line", "setup_date"],
            build_hot_key_condition(job_runs, "line"),
        )
        .withColumn("step", F.expr("int(level > 0) - int(level - step > 0)"))
        .filter("step <> 0")
        .join(plant_lines, "line")
    )
    peak_sort_key = F.struct(-F.col("level"), "at")
    return (
        _compute_running_count(
            state_changes, ["plant_id", "setup_date"], crowded=F.lit(True)
        )
        .groupBy("plant_id", "setup_date")
        .agg(
            F.max("level").alias("peak_lines"),
            F.min(peak_sort_key)["at"].alias("peak_at"),
        )
    )


def _compute_running_count(
    boundaries: DataFrame, group_cols: list[str], crowded: Column
) -> DataFrame:
    """Return the net ``step`` and its running sum, ``level``, per group and timestamp."""
    net_steps = boundaries.groupBy(*group_cols, "at").agg(F.sum("step").alias("step"))
    return with_running_sums(
        with_hour_blocks(net_steps, "at", crowded),
        group_cols,
        ["at"],
        {"level": "step"},
    )


def changeover_matrix(
    job_runs: DataFrame, job_plan: DataFrame, plant_lines: DataFrame
) -> DataFrame:
    """Count pack size transitions per plant, with their mean and median scheduled setup time."""
    runs = deduplicate_runs(job_runs.filter(~is_off())).drop("finish_time")
    runs = with_hour_blocks(
        runs, "start_time", build_hot_key_condition(job_runs, "line")
    )
    pack_sizes = job_plan.filter(F.isnotnull("pack_size")).select("job", "pack_size")
    frequency = F.col("times")
    non_null_setup_count = F.sum(F.when(F.isnotnull("setup_time"), frequency))
    return (
        with_previous(runs, ["line"], ["start_time", "job"], "job")
        .filter("job <> previous")
        .join(pack_sizes.toDF("previous", "from_pack"), "previous")
        .join(pack_sizes.toDF("job", "to_pack"), "job")
        .groupBy("line", "from_pack", "to_pack", "setup_time")
        .agg(F.count("*").alias("times"))
        .join(plant_lines, "line")
        .groupBy("plant_id", "from_pack", "to_pack")
        .agg(
            F.sum(frequency).alias("changeovers"),
            (F.sum(F.col("setup_time") * frequency) / non_null_setup_count).alias(
                "mean_setup"
            ),
            # Exact median that buffers one count per distinct setup time, not one value per run.
            F.percentile("setup_time", 0.5, frequency).alias("median_setup"),
        )
    )


def changeover_print_gap(job_runs: DataFrame, print_log: DataFrame) -> DataFrame:
    """Measure actual downtime as the gap between label prints around each scheduled setup end."""
    setup_end = add_seconds("start_time", clip_at_zero(setup_seconds()))
    setups = deduplicate_runs(job_runs.filter(~is_off())).select(
        "line", "job", "start_time", setup_end.alias("at")
    )
    is_hot_key = build_hot_key_condition(
        print_log.select("line").union(job_runs.select("line")), "line"
    )
    label_timestamps = get_label_timestamps(
        print_log.filter(F.col("erp_quantity") > 0), is_hot_key
    )
    return as_of_join(
        setups, label_timestamps.withColumn("value", F.col("at")), ["line"], is_hot_key
    ).select(
        "line",
        "job",
        "start_time",
        F.col("at").alias("due"),
        F.col("value_before").alias("last_before"),
        F.col("value_after").alias("first_after"),
        seconds_between("value_before", "value_after").alias("gap_seconds"),
        seconds_between("at", "value_after").alias("delay_seconds"),
    )
