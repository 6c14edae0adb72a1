"""Forecast each line's warehouse output for a shift before the shift starts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.numeric import clip_at_zero, null_to_zero, divide_if_positive
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.models.medians import (
    from_log_ratio,
    median_log_ratio,
    shrink_toward_zero,
)
from shiftledger.operators.snapshots import with_hour_end
from shiftledger.operators.warehouse import warehouse_hourly
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.workspace import checkpoint_dataframe

# Weeks of history at which a line's own weekday-shift median and the pooled forecast weigh equally.
_SHRINKAGE_WEEKS = 4


def compute_shift_output(line_hours: DataFrame, print_log: DataFrame) -> DataFrame:
    """Return the ``actual`` labelled bottle count for each line and shift that has a snapshot."""
    shifts = (
        with_hour_end(line_hours)
        .withColumns(shift_columns_from_hour_end("hour_end"))
        .groupBy(*SHIFT_KEY)
        .agg(F.bool_or("is_24_7").alias("is_24_7"))
    )
    warehouse_totals = (
        warehouse_hourly(print_log)
        .withColumns(shift_columns_from_hour_end("hour_end"))
        .groupBy(*SHIFT_KEY)
        .agg(F.sum("warehouse").alias("actual"))
    )
    return shifts.join(warehouse_totals, SHIFT_KEY, "left").fillna({"actual": 0})


def forecast_output(shifts: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast :func:`compute_shift_output` from ``forecast_from`` on, training on earlier shifts.

    The forecast starts from the line's median shift output, scaled by weekly seasonality pooled
    separately over 24/7 and other lines. It moves toward the line's own median for that weekday and
    shift as history accumulates. ``baseline``, the line's mean output, is included for comparison.
    The windows hold three rows per line and day.
    """
    is_training = F.col("shift_date") < forecast_from
    training_actual = F.col("known")
    line_window = Window.partitionBy("line")
    slot_window = Window.partitionBy("line", "weekday", "shift")
    is_mostly_24_7 = (
        F.avg(F.when(is_training, F.col("is_24_7").cast("int"))).over(line_window)
        >= 0.5
    )
    shifts_with_stats = checkpoint_dataframe(
        shifts.withColumns(
            {
                "known": F.when(is_training, F.col("actual")),
                "weekday": F.weekday("shift_date"),
            }
        ).withColumns(
            {
                "line_mean": F.avg(training_actual).over(line_window),
                "line_median": F.median(training_actual).over(line_window),
                "round_the_clock": F.coalesce(is_mostly_24_7, F.lit(True)),
                "slot_median": F.median(training_actual).over(slot_window),
                "slot_weeks": F.count(training_actual).over(slot_window),
            }
        )
    )

    # Small enough to broadcast: at most 2 line types x 7 days x 3 shifts = 42 rows.
    seasonality_key = ["round_the_clock", "weekday", "shift"]
    seasonality = shifts_with_stats.groupBy(*seasonality_key).agg(
        from_log_ratio(
            median_log_ratio(divide_if_positive(training_actual, "line_median"))
        ).alias("factor")
    )
    overall_mean = shifts_with_stats.agg(null_to_zero(F.avg(training_actual))).first()[
        0
    ]

    pooled_forecast = F.coalesce("line_median", F.lit(overall_mean)) * F.coalesce(
        "factor", F.lit(1)
    )
    slot_offset = shrink_toward_zero(
        F.col("slot_median") - pooled_forecast, F.col("slot_weeks"), _SHRINKAGE_WEEKS
    )
    return (
        shifts_with_stats.filter(~is_training)
        .join(F.broadcast(seasonality), seasonality_key, "left")
        .select(
            *SHIFT_KEY,
            "actual",
            F.coalesce("line_mean", F.lit(overall_mean)).alias("baseline"),
            clip_at_zero(pooled_forecast + slot_offset).alias("predicted"),
        )
    )
