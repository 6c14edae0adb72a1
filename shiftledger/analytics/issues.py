"""Time log analytics: issue cost, recurrence and co-occurrence."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    to_clock_seconds,
    from_clock_seconds,
    start_of_day,
)
from shiftledger.functions.numeric import (
    null_to_zero,
    divide_if_positive,
    total,
    integer_divide,
)
from shiftledger.functions.shifts import shift_columns_from_hour_end
from shiftledger.functions.text import normalize_text
from shiftledger.operators.intervals import explode_span_boundaries
from shiftledger.operators.ordered import with_range_partitioned_sums, with_running_sums
from shiftledger.operators.runs import assumed_end, bottles_per_hour, is_off
from shiftledger.operators.skew import build_hot_key_condition, build_lookup_table
from shiftledger.operators.snapshots import aggregate_snapshots_by_hour
from shiftledger.operators.timelog import filter_dated_line_rows, log_entries
from shiftledger.sources.schemas import SHIFT_KEY, STOP_CAUSES
from shiftledger.sources.workspace import checkpoint_dataframe

NO_ACTIVITY = "(none)"

# Rates are bucketed by magnitude. Each bucket spans a factor of 2**20 and stores its rates as
# fixed-point integers with at least 40 bits of precision.
_METER_BITS, _UNIT_BITS = 20, 40


def _activity_or_default() -> Column:
    return F.coalesce(normalize_text("description"), F.lit(NO_ACTIVITY))


def _log_time_to_clock_seconds(seconds_col: str) -> Column:
    """Convert a seconds-since-midnight column to clock seconds using ``transdate``."""
    return to_clock_seconds(start_of_day("transdate")) + F.col(seconds_col)


def compute_log_coverage(line_hours: DataFrame, time_log: DataFrame) -> DataFrame:
    """Compare machine-recorded stop and setup time with logged time, per line and shift."""
    timer_cols = [*(f"time_{cause}" for cause in STOP_CAUSES), "time_setup"]
    machine_totals = (
        aggregate_snapshots_by_hour(line_hours, *timer_cols)
        .withColumns(shift_columns_from_hour_end("hour_end"))
        .groupBy(*SHIFT_KEY)
        .agg(
            F.count("*").alias("hours"),
            (
                F.sum(sum(null_to_zero(name) for name in timer_cols))
                / SECONDS_PER_MINUTE
            ).alias("machine_minutes"),
        )
    )
    log_totals = (
        log_entries(time_log)
        .groupBy(*SHIFT_KEY)
        .agg(F.count("*").alias("entries"), F.sum("minutes").alias("logged_minutes"))
    )
    return (
        machine_totals.join(log_totals, SHIFT_KEY, "full")
        .fillna(0)
        .select(
            *SHIFT_KEY,
            "hours",
            "machine_minutes",
            "entries",
            (F.col("entries") > 0).alias("has_log"),
            "logged_minutes",
            divide_if_positive("logged_minutes", "machine_minutes").alias("coverage"),
        )
    )


def issue_pareto(
    time_log: DataFrame, plant_lines: DataFrame, major_percent: int = 80
) -> DataFrame:
    """Rank each plant's activities by logged minutes and flag those covering ``major_percent``.

    Entries are aggregated before ranking, and plants with many activities are range-partitioned.
    """
    activities = checkpoint_dataframe(
        log_entries(time_log)
        .filter(F.col("minutes") > 0)
        .groupBy("line", _activity_or_default().alias("activity"))
        .agg(F.count("*").alias("entries"), F.sum("minutes").alias("minutes"))
        .join(plant_lines, "line")
        .groupBy("plant_id", "activity")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("lines"),
            F.sum("minutes").alias("minutes"),
        )
    )
    sum_exprs = {"position": F.lit(1), "so_far": F.col("minutes")}
    cumulative_minutes = F.col("so_far")
    total_minutes = F.col("all_minutes")
    plant_totals = build_lookup_table(
        activities, ["plant_id"], F.sum("minutes").alias("all_minutes")
    )
    return (
        with_range_partitioned_sums(
            activities, ["plant_id"], [F.desc("minutes"), "activity"], sum_exprs
        )
        .join(plant_totals, "plant_id")
        .select(
            *activities.columns,
            F.col("position").cast("int"),
            (cumulative_minutes / total_minutes).alias("cumulative_share"),
            (
                (cumulative_minutes - F.col("minutes")) * 100
                < total_minutes * major_percent
            ).alias("is_major"),
        )
    )


def estimate_lost_bottles(
    time_log: DataFrame, job_runs: DataFrame, job_plan: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate bottles lost per line and activity from log entries' overlap with scheduled runs.

    Prefix sums avoid a range join between entries and runs. Each line tracks cumulative scheduled
    seconds and bottles since its first run, and an entry's loss is the value at its end minus the
    value at its start. The sums use fixed-point integers, so the differences are exact for any
    length of history. Rates are bucketed by magnitude, with a separate sum and scale per bucket.
    """
    rate, unit = bottles_per_hour(), F.col("unit")
    is_finite_nonzero = (rate != 0) & (F.abs(rate) < math.inf)
    bucket_exponent = F.floor((F.log2(F.abs(rate)) - 2) / _METER_BITS) * _METER_BITS
    rates = (
        job_plan.filter(rate.isNotNull())
        .withColumn(
            "unit",
            F.when(
                is_finite_nonzero, F.pow(2.0, bucket_exponent - _UNIT_BITS)
            ).otherwise(rate),
        )
        .withColumn(
            "units",
            F.coalesce(F.when(is_finite_nonzero, F.try_divide(rate, unit)), F.lit(1)),
        )
        .select(
            "job",
            "unit",
            F.col("units").cast("long").cast("decimal(19,0)").alias("units"),
        )
    )
    runs = job_runs.filter(~is_off()).join(rates, "job")
    run_edges = (
        _spans_to_edges(
            runs, to_clock_seconds("start_time"), to_clock_seconds(assumed_end(as_of))
        )
        .groupBy("line", "unit", "at")
        .agg(
            F.sum("step").alias("run_step"),
            F.sum(F.expr("step * units")).alias("rate_step"),
        )
    )

    midnight_offset = F.when(
        F.col("endtime") < F.col("starttime"), SECONDS_PER_DAY
    ).otherwise(0)
    entries = filter_dated_line_rows(time_log).dropna(subset=["starttime", "endtime"])
    entry_edges = (
        _spans_to_edges(
            entries,
            _log_time_to_clock_seconds("starttime"),
            _log_time_to_clock_seconds("endtime") + midnight_offset,
        )
        .groupBy("line", _activity_or_default().alias("activity"), "at")
        .agg(
            F.sum("step").alias("entry_step"),
            F.count_if(F.col("step") > 0).alias("entries"),
        )
        .join(build_lookup_table(runs, ["line", "unit"]), "line", "left")
        .withColumn("unit", null_to_zero(unit))
    )

    # Cumulative value at time t = current rate * t - sum(rate change * time of that change).
    def multiply_by_time(rate_col: str) -> Column:
        return F.col(rate_col).cast("decimal(38,0)") * F.col("at")

    def integrate_over_entries(rate_col: str, offset_col: str) -> Column:
        return -F.sum(
            (multiply_by_time(rate_col) - F.col(offset_col)) * F.col("entry_step")
        )

    sum_exprs = {
        "runs": "run_step",
        "runs_offset": multiply_by_time("run_step"),
        "rate": "rate_step",
        "rate_offset": multiply_by_time("rate_step"),
    }
    is_hot_key = build_hot_key_condition(
        entries.select("line").union(job_runs.select("line")), "line"
    )
    edges = run_edges.unionByName(entry_edges, allowMissingColumns=True)
    edges = edges.withColumn(
        "block", F.when(is_hot_key, integer_divide("at", SECONDS_PER_HOUR))
    )
    return (
        with_running_sums(edges, ["line", "unit"], ["at"], sum_exprs)
        .filter(F.isnotnull("activity"))
        .groupBy("line", "activity", "unit")
        .agg(
            F.sum("entries").alias("entries"),
            integrate_over_entries("runs", "runs_offset").cast("long").alias("seconds"),
            integrate_over_entries("rate", "rate_offset").cast("double").alias("units"),
        )
        .groupBy("line", "activity")
        .agg(
            F.max("entries").alias("entries"),
            F.sum("seconds").alias("overlap_seconds"),
            total(
                F.when(F.col("seconds") > 0, F.col("units") / SECONDS_PER_HOUR * unit)
            ).alias("lost_bottles"),
        )
    )


def _spans_to_edges(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode spans in clock seconds into start and end rows, treating reversed spans as empty."""
    return explode_span_boundaries(
        spans.withColumn("_start", start), "_start", F.greatest("_start", end)
    )


def repeat_issues(time_log: DataFrame) -> DataFrame:
    """Find episodes where an activity recurred on a line within a day, indicating a failed fix.

    Occurrences on the same calendar day always belong to one episode, so they are pre-aggregated
    by day (at most one occurrence per second) and the daily rows are sessionized into episodes.
    """
    issue_key = ["line", "activity"]
    intraday_window = Window.partitionBy(*issue_key, "day").orderBy("start")
    daily_stats = (
        filter_dated_line_rows(time_log)
        .select(
            "line",
            normalize_text("description").alias("activity"),
            _log_time_to_clock_seconds("starttime").alias("start"),
        )
        .dropna()
        .distinct()
        .withColumn("day", integer_divide("start", SECONDS_PER_DAY))
        .withColumn("gap", F.col("start") - F.lag("start").over(intraday_window))
        .groupBy(*issue_key, "day")
        .agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            F.count("*").alias("occurrences"),
            F.min("gap").alias("gap"),
        )
    )

    issue_window = Window.partitionBy(*issue_key).orderBy("day")
    seconds_since_last = F.col("first") - F.lag("last").over(issue_window)
    return (
        daily_stats.withColumn(
            "link", F.when(seconds_since_last <= SECONDS_PER_DAY, seconds_since_last)
        )
        .withColumn("episode", F.count_if(F.isnull("link")).over(issue_window))
        .groupBy(*issue_key, "episode")
        .agg(
            from_clock_seconds(F.min("first")).alias("first_start"),
            from_clock_seconds(F.max("last")).alias("last_start"),
            F.sum("occurrences").alias("occurrences"),
            F.min(F.least("gap", "link")).alias("shortest_gap_seconds"),
        )
        .filter(F.col("occurrences") > 1)
        .drop("episode")
    )


def mine_association_rules(
    time_log: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine association rules between activities logged on the same line and shift.

    A rule must hold in at least ``min_support`` of all logged shifts, and in at least two shifts.
    Activities are deduplicated per basket, so baskets stay small even for shifts with many entries.
    """
    baskets = checkpoint_dataframe(
        log_entries(time_log)
        .select(*SHIFT_KEY, normalize_text("description").alias("activity"))
        .dropna()
        .groupBy(*SHIFT_KEY)
        .agg(F.collect_set("activity").alias("items"))
        .select("items")
    )
    shift_count = baskets.count()
    min_count = max(2, math.ceil(shift_count * min_support))

    # FP-growth rounds its support threshold up, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(shift_count, min_count),
        minConfidence=min_confidence,
    )
    return (
        fp_growth.fit(baskets)
        .associationRules.select(
            F.sort_array("antecedent").alias("antecedent"),
            F.get("consequent", 0).alias("consequent"),
            F.round(F.col("support") * shift_count).cast("long").alias("shifts"),
            "confidence",
            "lift",
        )
        .filter(F.col("shifts") >= min_count)
    )


def find_frequent_problems(
    time_log: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return problem descriptions that account for at least ``min_share`` of all those entered.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    counts them exactly, so the long tail of rare descriptions is never shuffled.
    """
    problems = time_log.select(
        normalize_text("problemdescription").alias("problem")
    ).dropna()
    candidates = problems.freqItems(["problem"], float(min_share) / 2).first()[0]

    counts = problems.groupBy(
        F.when(F.col("problem").isin(candidates), F.col("problem")).alias("problem")
    ).agg(F.count("*").alias("entries"))
    is_frequent = (
        F.col("entries") * min_share.denominator >= F.col("total") * min_share.numerator
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("entries").alias("total"),
        )
        .select(F.inline("counts"), "total")
        .filter(F.isnotnull("problem") & is_frequent)
    )
