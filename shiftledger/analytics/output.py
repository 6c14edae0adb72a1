"""Output analytics: job attribution, filler-to-warehouse reconciliation and label print gaps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.machines import QUANTILE_ACCURACY
from shiftledger.functions.allocation import OVERLAP_RULE
from shiftledger.functions.clock import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_WEEK,
    to_clock_seconds,
    elapsed_seconds,
)
from shiftledger.functions.numeric import null_to_zero, total, integer_divide
from shiftledger.operators.ordered import (
    as_of_join,
    with_running_sums,
    cumulative_frame,
    with_hour_blocks,
    with_previous,
)
from shiftledger.operators.runs import (
    clip_runs,
    is_off,
    get_job_starts,
    planned_bottles,
    run_hours,
    with_plan,
)
from shiftledger.operators.skew import (
    build_hot_key_condition,
    measure_key_skew,
    compute_num_tasks,
)
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour
from shiftledger.operators.warehouse import (
    get_label_timestamps,
    filter_valid_prints,
    with_warehouse,
)
from shiftledger.sources.schemas import HOUR_KEY, OFF_JOB_ID


def filler_warehouse_balance(line_hours: DataFrame, print_log: DataFrame) -> DataFrame:
    """Compute the running balance of bottles filled but not yet labelled on each line.

    Labels in hours with no filler count are summed separately, so that a missing snapshot does not
    distort the balance.
    """
    hours = with_warehouse(
        aggregate_snapshots_by_hour(line_hours, "cnt"), print_log, "full"
    ).selectExpr(
        *HOUR_KEY,
        "cnt AS filled",
        "warehouse AS labelled",
        "cnt - warehouse AS difference",
    )
    week_block = F.when(
        build_hot_key_condition(line_hours, "line"),
        integer_divide(to_clock_seconds("hour_end"), SECONDS_PER_WEEK),
    )
    unmatched = F.when(F.isnull("filled"), F.col("labelled"))
    sum_exprs = {"balance": "difference", "unmatched_labelled": unmatched}
    return with_running_sums(
        hours.withColumn("block", week_block), ["line"], ["hour_end"], sum_exprs
    ).drop("block")


def job_warehouse_output(
    print_log: DataFrame, job_runs: DataFrame, job_plan: DataFrame
) -> DataFrame:
    """Attribute labels to jobs and find when each job reached its planned quantity.

    Labelling lags the filler, so each label is assigned to the most recently started job, even if
    that job has ended. Labels printed before a line's first job are assigned to ``OFF_JOB_ID``.
    """
    labels = filter_valid_prints(print_log).selectExpr(
        "line", "man_t_stamp AS at", "1L AS prints", "erp_quantity AS bottles"
    )

    # Attach the planned quantity to the job starts to avoid another shuffle of the labels.
    job_starts = (
        get_job_starts(job_runs.filter(~is_off()))
        .join(job_plan, "job", "left")
        .withColumn("value", F.struct("job", planned_bottles()))
    )

    # Process skewed lines separately so that only they incur the extra shuffles.
    skew_stats = measure_key_skew(
        print_log.select("line").union(job_runs.select("line")), "line"
    )
    is_hot_key = skew_stats.crowded
    spark = print_log.sparkSession
    num_tasks = compute_num_tasks(spark, skew_stats.rows - skew_stats.crowded_rows)
    regular_df = _attribute_labels_by_line(
        labels.filter(~is_hot_key), job_starts.filter(~is_hot_key), num_tasks
    )
    hot_label_totals = (
        labels.filter(is_hot_key).groupBy("line", "at").agg(*_label_sum_exprs())
    )
    hot_df = _attribute_labels_by_block(
        hot_label_totals,
        job_starts.filter(is_hot_key),
        compute_num_tasks(spark, skew_stats.crowded_rows),
    )
    return _aggregate_by_job(regular_df).union(_aggregate_by_job(hot_df))


def _label_sum_exprs() -> list[Column]:
    return [total(name).alias(name) for name in ("prints", "bottles")]


def _attribute_labels_by_line(
    labels: DataFrame, job_starts: DataFrame, num_tasks: int
) -> DataFrame:
    """Add each label's job and that job's running total (``made``), with one shuffle by line."""
    is_label = F.isnull("value")
    line_window = cumulative_frame(Window.partitionBy("line").orderBy("at", is_label))
    cumulative_bottles = F.sum("bottles").over(
        Window.partitionBy("line", "job").orderBy("at")
    )
    return (
        labels.unionByName(
            job_starts.select("line", "at", "value"), allowMissingColumns=True
        )
        .repartition(num_tasks, "line")
        .withColumn("started", F.last("value", ignorenulls=True).over(line_window))
        .filter(is_label)
        .select(*labels.columns, "started.*")
        .fillna({"job": OFF_JOB_ID})
        .withColumn("made", null_to_zero(cumulative_bottles))
    )


def _attribute_labels_by_block(
    labels: DataFrame, job_starts: DataFrame, num_tasks: int
) -> DataFrame:
    attributed_labels = (
        as_of_join(labels, job_starts, ["line"], crowded=F.lit(True), tasks=num_tasks)
        .select(*labels.columns, "block", "value_before.*")
        .fillna({"job": OFF_JOB_ID})
    )
    return with_running_sums(
        attributed_labels, ["line", "job"], ["at"], {"made": "bottles"}
    )


def _aggregate_by_job(attributed_labels: DataFrame) -> DataFrame:
    return attributed_labels.groupBy("line", "job").agg(
        *_label_sum_exprs(),
        F.min("at").alias("first_print"),
        F.max("at").alias("last_print"),
        F.max("planned_bottles").alias("planned_bottles"),
        F.min(F.when(F.expr("made >= planned_bottles"), F.col("at"))).alias(
            "reached_at"
        ),
    )


def job_filler_output(
    line_hours: DataFrame, job_runs: DataFrame, job_plan: DataFrame, as_of: datetime
) -> DataFrame:
    """Allocate each hour's filled bottles and fault time to jobs in proportion to minutes run."""
    hours = aggregate_snapshots_by_hour(line_hours, "cnt", "time_fltstp")
    planned_runs = with_plan(
        clip_runs(job_runs.filter(~is_off()), hours), job_plan, "inner"
    )
    share = F.col("job_minutes") / F.sum("job_minutes").over(
        Window.partitionBy(*HOUR_KEY)
    )
    return (
        run_hours(planned_runs, as_of, OVERLAP_RULE)
        .groupBy(*HOUR_KEY, "job")
        .agg(F.sum("job_minutes").alias("job_minutes"))
        .filter(F.col("job_minutes") > 0)
        .withColumn("share", share)
        .join(hours, HOUR_KEY)
        .groupBy("line", "job")
        .agg(
            F.count("*").alias("hours"),
            F.sum("job_minutes").alias("job_minutes"),
            total(F.expr("share * cnt")).alias("filled"),
            (total(F.expr("share * time_fltstp")) / SECONDS_PER_MINUTE).alias(
                "fault_minutes"
            ),
        )
    )


def compute_print_gap_quantiles(print_log: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 seconds between labels per line."""
    is_hot_key = build_hot_key_condition(print_log, "line")
    label_timestamps = with_hour_blocks(
        get_label_timestamps(print_log, is_hot_key), "at", is_hot_key
    )
    quantiles = F.percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_previous(label_timestamps, ["line"], ["at"], "at")
        .filter("previous < at")
        .select("line", elapsed_seconds("previous", "at").alias("gap"))
        .groupBy("line")
        .agg(
            F.count("*").alias("gaps"),
            F.max("gap").alias("longest"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )
