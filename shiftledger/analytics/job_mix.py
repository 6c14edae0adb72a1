"""Job mix analytics: approximate distinct job counts by plant and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import week_start
from shiftledger.operators.runs import is_off

# Sketches of 2 ** 14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_jobs(job_runs: DataFrame, plant_lines: DataFrame) -> DataFrame:
    """Estimate distinct jobs started per plant and week, per plant, per week and overall.

    Runs are scanned once to build a HyperLogLog sketch per line and week. Each grouping level
    merges those sketches.
    """
    grouping_level = F.get(
        F.lit(["plant_week", "plant", "week", "all"]), F.grouping_id().cast("int")
    )
    return (
        job_runs.filter(~is_off())
        .groupBy("line", week_start(F.to_date("start_time")).alias("week_start"))
        .agg(
            F.count("*").alias("runs"),
            F.hll_sketch_agg("job", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .join(plant_lines, "line")
        .cube("plant_id", "week_start")
        .agg(
            grouping_level.alias("level"),
            F.sum("runs").alias("runs"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("jobs"),
        )
        .select("level", "plant_id", "week_start", "runs", "jobs")
    )
