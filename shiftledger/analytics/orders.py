"""Production order close-out reporting across shifts and lines."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.output import job_filler_output, job_warehouse_output
from shiftledger.functions.numeric import divide_if_positive, total
from shiftledger.operators.ordered import as_of_join
from shiftledger.operators.runs import is_off, get_job_starts, planned_bottles
from shiftledger.operators.skew import build_hot_key_condition, build_lookup_table
from shiftledger.operators.timelog import filter_dated_line_rows, logged_timestamp
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import ORDER_PREFIX, RUN_KEY


def assign_jobs_to_log_entries(time_log: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return ``job``, ``is_inferred`` and ``hours`` for each log entry that has a start time.

    A manually entered order number is used only if it exactly matches a job that has run on the
    entry's line. Otherwise the job is inferred by an as-of join to the most recently started run,
    even if that run has ended or is an off period. The job is null before a line's first run.
    """
    runs_with_prodid = job_runs.withColumn(
        "prodid", F.concat(F.lit(ORDER_PREFIX), "job")
    )
    timed_rows = filter_dated_line_rows(time_log).filter(F.isnotnull("starttime"))
    entries = timed_rows.select(
        "line", "prodid", "hours", logged_timestamp("starttime").alias("at")
    )
    is_hot_key = build_hot_key_condition(
        timed_rows.select("line").union(job_runs.select("line")), "line"
    )
    job_starts = get_job_starts(job_runs).withColumnRenamed("job", "value")
    return (
        as_of_join(entries, job_starts, ["line"], is_hot_key)
        .join(
            build_lookup_table(runs_with_prodid, ["line", "prodid", "job"]),
            ["line", "prodid"],
            "left",
        )
        .selectExpr(
            "coalesce(job, value_before) AS job", "job IS NULL AS is_inferred", "hours"
        )
    )


def build_order_report(tables: PlantTables, as_of: datetime) -> DataFrame:
    """Report planned, filled and labelled bottles and logged issues per planned or executed job.

    Sources are unioned and aggregated instead of joined on the job. This handles skew: even an
    order that accounts for a third of a table is partially aggregated before the shuffle.
    """
    runs, plan = tables.job_runs, tables.job_plan
    source_dfs = [
        plan.select("job", planned_bottles()),
        runs.select(RUN_KEY).distinct().selectExpr("job", "1 AS runs"),
        job_filler_output(tables.line_hours, runs, plan, as_of).select("job", "filled"),
        job_warehouse_output(tables.print_log, runs, plan).selectExpr(
            "job", "bottles AS labelled"
        ),
        assign_jobs_to_log_entries(tables.time_log, runs),
    ]
    planned = F.max("planned_bottles")
    labelled = total("labelled")
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            source_dfs,
        )
        .filter(~is_off())
        .groupBy("job")
        .agg(
            total("runs").alias("runs"),
            planned.alias("planned_bottles"),
            total("filled").alias("filled"),
            labelled.alias("labelled"),
            divide_if_positive(labelled, planned).alias("completion"),
            F.count("is_inferred").alias("log_entries"),
            total(F.when(F.col("hours") > 0, F.col("hours"))).alias("logged_hours"),
            F.count_if("is_inferred").alias("inferred_entries"),
        )
    )
