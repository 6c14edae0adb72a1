"""Impute bottle counts for hours without a snapshot, using the warehouse labels.

Hourly label totals are a poor proxy for output, since a whole pallet is labelled at once, some
minutes after its last bottle. Each label's quantity is therefore prorated over the interval in
which its bottles were filled. The label delay and the ratio of filled to labelled bottles are
estimated per line from historical data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    SECONDS_PER_WEEK,
    to_clock_seconds,
    end_of_hour,
    timestamp_ntz_literal,
)
from shiftledger.functions.numeric import (
    clip_at_zero,
    null_to_zero,
    divide_if_positive,
    round_half_away_from_zero,
    integer_divide,
)
from shiftledger.operators.gaps import find_absent_hours
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour
from shiftledger.operators.warehouse import filter_valid_prints, with_warehouse
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.schemas import HOUR_KEY

# Candidate delays from filling to labelling. The first is the default for lines without history.
_LABEL_DELAY_MINUTES = (3, 0, 2, 4, 6, 10)

# Cap a pallet's fill time at this multiple of the typical time; longer gaps include idle time.
_MAX_FILL_TIME_RATIO = 1.5

# Minimum number of hours required to use a line's own median.
_MIN_EXAMPLES = 8


def allocate_labels_to_hours(print_log: DataFrame) -> DataFrame:
    """Allocate labelled bottles to the line and hour in which they were filled.

    Each ``after_<n>`` column assumes a label delay of n minutes. Duplicates and reversals are
    excluded. Labels are pre-aggregated by minute, so each line-week window partition holds at most
    10,080 rows regardless of print volume.
    """
    printed_at = F.col("at")
    bottles = F.col("bottles")
    fill_start = F.col("begun")
    week_window = Window.partitionBy("line", "week")
    typical_seconds = F.median(F.col("wait") / bottles).over(week_window) * bottles
    fill_seconds = F.ceil(
        F.least("wait", typical_seconds * _MAX_FILL_TIME_RATIO, F.lit(SECONDS_PER_HOUR))
    )

    def sum_allocated_bottles(delay: int) -> Column:
        hour_start = F.col("hour_no") * SECONDS_PER_HOUR + delay * SECONDS_PER_MINUTE
        overlap_seconds = clip_at_zero(
            F.least(printed_at, hour_start + SECONDS_PER_HOUR)
            - F.greatest(fill_start, hour_start)
        )
        return F.sum(
            round_half_away_from_zero(
                bottles * (overlap_seconds / (printed_at - fill_start))
            )
        ).alias(f"after_{delay}")

    first_hour = integer_divide(
        fill_start - max(_LABEL_DELAY_MINUTES) * SECONDS_PER_MINUTE, SECONDS_PER_HOUR
    )
    return (
        filter_valid_prints(print_log)
        .filter(F.col("erp_quantity") > 0)
        .distinct()
        .withColumn("at", to_clock_seconds("man_t_stamp"))
        .groupBy(
            "line",
            integer_divide(printed_at, SECONDS_PER_WEEK).alias("week"),
            integer_divide(printed_at, SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(F.max(printed_at).alias("at"), F.sum("erp_quantity").alias("bottles"))
        .withColumn(
            "wait", printed_at - F.lag(printed_at).over(week_window.orderBy(printed_at))
        )
        .withColumn("begun", printed_at - fill_seconds)
        .withColumn(
            "hour_no",
            explode_range(first_hour, integer_divide(printed_at, SECONDS_PER_HOUR)),
        )
        .groupBy("line", end_of_hour("hour_no").alias("hour_end"))
        .agg(*map(sum_allocated_bottles, _LABEL_DELAY_MINUTES))
    )


def estimate_missing_hours(
    tables: PlantTables, as_of: datetime, train_until: datetime
) -> DataFrame:
    """Return an ``estimate`` for each missing hour and each observed hour after ``train_until``.

    The latter are a holdout set: their ``actual`` count is returned but never used for fitting.
    ``baseline``, the hour's raw label total, is included for comparison. An hour without labels gets
    its line's median count for such hours, which is zero unless the line has no printer. Sums are
    over integers, so they do not depend on row order. The windows hold one row per line and hour.
    """
    is_training = F.col("hour_end") <= timestamp_ntz_literal(train_until)
    training_actual = F.when(is_training, F.col("actual"))
    line_window = Window.partitionBy("line")

    def median_or_default(value: Column, default: float) -> Column:
        has_enough_examples = F.count(value).over(line_window) >= _MIN_EXAMPLES
        return F.when(has_enough_examples, F.median(value).over(line_window)).otherwise(
            default
        )

    def estimate_count(delay: int) -> Column:
        labelled = null_to_zero(f"after_{delay}")
        scaled = labelled * median_or_default(
            divide_if_positive(training_actual, labelled), 1.0
        )
        return F.when(labelled > 0, scaled).otherwise(
            median_or_default(F.when(labelled == 0, training_actual), 0.0)
        )

    def score_candidate(priority: int, name: str) -> Column:
        error = F.sum(
            F.abs(training_actual - F.col(name)).try_cast("decimal(28,0)")
        ).over(line_window)
        return F.struct(
            error.alias("error"), F.lit(priority), F.col(name).alias("estimate")
        )

    observed_hours = aggregate_snapshots_by_hour(
        tables.line_hours, "cnt"
    ).withColumnRenamed("cnt", "actual")
    missing_hours = find_absent_hours(
        tables.plant_lines, tables.line_hours, as_of
    ).select(HOUR_KEY)
    hours = observed_hours.filter("actual >= 0").unionByName(
        missing_hours, allowMissingColumns=True
    )
    estimates = {
        f"estimate_{delay}": estimate_count(delay) for delay in _LABEL_DELAY_MINUTES
    }
    best_candidate = F.least(
        *(score_candidate(*candidate) for candidate in enumerate(estimates))
    )
    return (
        with_warehouse(hours, tables.print_log)
        .join(allocate_labels_to_hours(tables.print_log), HOUR_KEY, "left")
        .withColumns(estimates)
        .withColumn("estimate", best_candidate["estimate"])
        .filter(training_actual.isNull())
        .select(
            *HOUR_KEY, "actual", clip_at_zero("warehouse").alias("baseline"), "estimate"
        )
    )
