"""Crew performance comparison, controlling for line and time of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import SECONDS_PER_DAY, to_clock_seconds
from shiftledger.functions.numeric import divide_if_positive, total
from shiftledger.operators.calendars import PLANT_SHIFT_KEY

_CREW_KEY = ["plant_id", "staffing", "crew"]
_METRIC_COLUMNS = (
    "hours",
    "scheduled_bottles",
    "warehouse_bottles",
    "stopped_recorded",
)


def compute_crew_performance(
    shift_totals: DataFrame, staffed_shifts: DataFrame
) -> DataFrame:
    """Aggregate ``shift_totals`` by crew and compare each crew with the plant's other crews.

    Crews are compared within peer groups that share a line and shift start time, so a crew is not
    penalized for a slow line or night shifts. ``expected_bottles`` is the crew's target multiplied
    by the other crews' attainment in each group, ``compared_bottles`` is its actual output in those
    groups, and ``output_index`` is the ratio of actual to expected.

    Shifts that were unstaffed or had no rota get their own row per plant and are excluded from the
    comparison. Every bottle of a shift is thus counted once, and unplanned production is visible.
    """
    peer_window = Window.partitionBy("line", "starts_at")
    has_crew = F.isnotnull("crew")
    sum_exprs = [total(name).alias(name) for name in _METRIC_COLUMNS]

    def sum_other_crews(name: str) -> Column:
        return F.sum(F.when(has_crew, F.col(name))).over(peer_window) - F.when(
            has_crew, F.col(name)
        )

    peer_attainment = divide_if_positive(
        sum_other_crews("warehouse_bottles"), sum_other_crews("scheduled_bottles")
    )
    comparable_output = F.when(F.isnotnull("expected"), F.col("warehouse_bottles"))
    return (
        shift_totals.join(staffed_shifts, PLANT_SHIFT_KEY)
        .groupBy(
            *_CREW_KEY,
            "line",
            (to_clock_seconds("shift_start") % SECONDS_PER_DAY).alias("starts_at"),
        )
        .agg(*sum_exprs)
        .withColumn("expected", peer_attainment * F.col("scheduled_bottles"))
        .groupBy(*_CREW_KEY)
        .agg(
            *sum_exprs,
            total(comparable_output).alias("compared_bottles"),
            total("expected").alias("expected_bottles"),
        )
        .withColumn(
            "attainment", divide_if_positive("warehouse_bottles", "scheduled_bottles")
        )
        .withColumn(
            "output_index", divide_if_positive("compared_bottles", "expected_bottles")
        )
    )
