"""Job run transformations: plan joins, end times, and expansion into hours and shifts."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import shifts
from shiftledger.functions.allocation import REPORT_RULE, AllocationRule, RunHour
from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    SECONDS_PER_WEEK,
    add_seconds,
    to_clock_seconds,
    day_number,
    end_of_hour,
    from_clock_seconds,
    start_of_day,
    minute_boundaries_between,
    timestamp_ntz_literal,
    seconds_between,
)
from shiftledger.functions.numeric import integer_divide
from shiftledger.functions.shifts import DEFAULT_BREAKS, Break
from shiftledger.operators.intervals import explode_range
from shiftledger.operators.skew import build_lookup_table, repartition_across_cores
from shiftledger.operators.snapshots import with_hour_end
from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.run_index import effective_finish_time
from shiftledger.sources.schemas import (
    HOUR_KEY,
    OFF_JOB_ID,
    MAX_OPEN_RUN_HOURS,
    RUN_KEY,
)

# Off periods on all lines share one job ID, so that join key is salted across this many buckets.
_OFF_JOB_SALT_BUCKETS = 1024

# Allowance added to a run's duration before it is converted to whole minutes.
_RUN_TIME_ALLOWANCE = 3 * SECONDS_PER_MINUTE

# Runs longer than _LONG_RUN seconds are expanded in chunks, derived from epochs of _EPOCH_DAYS days.
_LONG_RUN, _EPOCH_DAYS = 2 * SECONDS_PER_WEEK, 512
_CHUNK_BOUND_COLUMNS = ("_first_day", "_last_day")


def is_off() -> Column:
    """Return whether a run is an off period."""
    return F.col("job") == OFF_JOB_ID


def bottles_per_hour() -> Column:
    """Return the planned rate in bottles per hour, for a run joined to its plan."""
    return F.col("run_rate") * F.col("pack_size")


def scheduled_rate() -> Column:
    """Return the planned rate in bottles per minute."""
    return (bottles_per_hour() / 60).alias("scheduled_rate")


def planned_bottles() -> Column:
    """Return a job's planned bottle count, or null if any input is null."""
    return (bottles_per_hour() * F.col("duration")).alias("planned_bottles")


def with_plan(df: DataFrame, job_plan: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to the plan for its ``job``, and add a ``planned`` flag for matched rows.

    The plan table grows with the data, so it has no broadcast hint. The off job is a known hot key
    and is salted. Other hot keys are left to AQE skew join handling, which applies because both
    sides are plain shuffles.
    """
    max_salt = F.when(is_off(), _OFF_JOB_SALT_BUCKETS - 1).otherwise(0)
    salted_plans_df = job_plan.select(
        "*",
        F.lit(True).alias("planned"),
        F.explode(F.sequence(F.lit(0), max_salt)).alias("_salt"),
    )
    salt = F.when(
        is_off(), F.pmod(F.hash(*df.columns), _OFF_JOB_SALT_BUCKETS)
    ).otherwise(0)
    return (
        df.withColumn("_salt", salt)
        .join(salted_plans_df, ["job", "_salt"], how)
        .withColumn("planned", F.isnotnull("planned"))
        .drop("_salt")
    )


def deduplicate_runs(job_runs: DataFrame) -> DataFrame:
    """Return one row per run, keeping the maximum ``finish_time`` and ``setup_time``."""
    return job_runs.groupBy(*RUN_KEY).agg(
        F.max("finish_time").alias("finish_time"),
        F.max("setup_time").alias("setup_time"),
    )


def get_job_starts(job_runs: DataFrame) -> DataFrame:
    """Return the ``job`` started per line and timestamp ``at``, breaking ties by highest job ID."""
    return job_runs.groupBy("line", F.col("start_time").alias("at")).agg(
        F.max("job").alias("job")
    )


def assumed_end(as_of: datetime) -> Column:
    """Return a run's finish time. Open runs end at ``as_of``, capped at ``MAX_OPEN_RUN_HOURS``."""
    return F.coalesce(
        "finish_time", F.least(effective_finish_time(), timestamp_ntz_literal(as_of))
    )


def setup_seconds() -> Column:
    """Return a run's scheduled setup duration in seconds, excluding breaks."""
    return F.col("setup_time").cast("long") * SECONDS_PER_MINUTE


def build_run_spans(job_runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return deduplicated runs of positive duration, with ``start_time`` and assumed ``end_time``."""
    spans_df = deduplicate_runs(job_runs).select(
        *RUN_KEY, assumed_end(as_of).alias("end_time")
    )
    return spans_df.filter(F.col("end_time") > F.col("start_time"))


def compute_job_durations(
    job_runs: DataFrame, job_plan: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each run's duration and scheduled rate, and the two end times assumed for open runs.

    ``match_until`` determines which hours a run overlaps, and ``count_until`` determines how many
    minutes of those hours are allocated to it.
    """
    start = to_clock_seconds("start_time")
    finish = to_clock_seconds("finish_time")
    return with_plan(job_runs.select(*RUN_KEY, "finish_time"), job_plan).select(
        *RUN_KEY,
        "finish_time",
        integer_divide(finish - start + _RUN_TIME_ALLOWANCE, SECONDS_PER_MINUTE).alias(
            "run_time"
        ),
        F.when(is_off(), minute_boundaries_between(start, finish)).alias(
            "total_off_time"
        ),
        effective_finish_time().alias("match_until"),
        F.coalesce("finish_time", timestamp_ntz_literal(as_of)).alias("count_until"),
        scheduled_rate(),
    )


def clip_runs(job_runs: DataFrame, hours_df: DataFrame) -> DataFrame:
    """Prepare runs for :func:`run_hours` by clipping long runs to the days present in ``hours_df``.

    ``hours_df`` must have ``hour_end`` and may have ``line``. Clipping limits the expansion to days
    with data to report, even if a mistyped finish time is centuries in the future.
    """
    group_columns = [name for name in ("line",) if name in hours_df.columns]
    day = F.col("_first_day")

    def clip_epochs(epochs_df: DataFrame) -> DataFrame:
        dated_df = hours_df.withColumn(
            "_first_day", day_number(add_seconds("hour_end", -SECONDS_PER_HOUR))
        )
        days_df = build_lookup_table(dated_df, [*group_columns, "_first_day"])
        return (
            epochs_df.join(
                days_df.withColumn("_epoch", integer_divide(day, _EPOCH_DAYS)),
                [*group_columns, "_epoch"],
            )
            .filter(day.between(day_number("start_time"), day_number("finish_time")))
            .withColumn("_last_day", day)
        )

    return _chunk_long_runs(job_runs, clip_epochs)


def split_runs(job_runs: DataFrame) -> DataFrame:
    """Prepare runs for :func:`explode_run_shifts` by splitting long runs across tasks, unclipped."""
    first_day = F.col("_epoch") * _EPOCH_DAYS
    chunk_bounds = dict(
        zip(_CHUNK_BOUND_COLUMNS, (first_day, first_day + _EPOCH_DAYS - 1))
    )
    return _chunk_long_runs(
        job_runs,
        lambda df: repartition_across_cores(df, "_epoch").withColumns(chunk_bounds),
    )


def _chunk_long_runs(
    job_runs: DataFrame, chunk_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode any long runs into epochs and replace them with the chunks ``chunk_fn`` returns."""
    is_long = (seconds_between("start_time", "finish_time") > _LONG_RUN).eqNullSafe(
        True
    )
    if job_runs.filter(is_long).isEmpty():
        return job_runs
    first_epoch, last_epoch = (
        integer_divide(day_number(name), _EPOCH_DAYS)
        for name in ("start_time", "finish_time")
    )
    chunks_df = chunk_fn(
        job_runs.filter(is_long).withColumn(
            "_epoch", explode_range(first_epoch, last_epoch)
        )
    )
    return job_runs.filter(~is_long).unionByName(
        chunks_df.drop("_epoch"), allowMissingColumns=True
    )


def clip_runs_to_days(
    runs_df: DataFrame, days_df: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Clip runs for :func:`run_hours` to the given ``line`` and ``day`` pairs within a date range."""
    first_day = F.greatest(
        day_number("start_time"), day_number(start_of_day(first_date))
    )
    last_day = F.least(
        day_number(effective_finish_time()), day_number(start_of_day(last_date))
    )
    target_days_df = days_df.select(
        "line", day_number(start_of_day("day")).alias("_first_day")
    )
    return (
        runs_df.withColumn("_first_day", explode_range(first_day, last_day))
        .join(target_days_df, target_days_df.columns, "left_semi")
        .withColumn("_last_day", F.col("_first_day"))
    )


def with_hour_span(runs_df: DataFrame) -> DataFrame:
    """Add ``_start``, ``_finish``, ``_first_hour`` and ``_last_hour`` to each run.

    Timestamps are converted to clock seconds once per run, so later steps use integer arithmetic.
    ``_has_fraction`` flags start times whose fractional seconds were truncated by the conversion.
    """
    start = F.col("_start")
    span_start = start
    span_end = F.coalesce("_finish", start + MAX_OPEN_RUN_HOURS * SECONDS_PER_HOUR)
    if "_first_day" in runs_df.columns:
        span_start = F.greatest(span_start, F.col("_first_day") * SECONDS_PER_DAY)
        span_end = F.least(
            span_end, F.col("_last_day") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1)
        )
    return runs_df.withColumns(
        {
            "_start": to_clock_seconds("start_time"),
            "_finish": to_clock_seconds("finish_time"),
        }
    ).withColumns(
        {
            "_has_fraction": F.col("start_time") > from_clock_seconds(start),
            "_first_hour": integer_divide(span_start, SECONDS_PER_HOUR),
            "_last_hour": integer_divide(span_end, SECONDS_PER_HOUR),
        }
    )


def with_setup_end(runs_df: DataFrame, delay_minutes: Column) -> DataFrame:
    """Add ``setup_end``, extending the scheduled setup by ``delay_minutes`` of breaks."""
    with_length_df = runs_df.withColumn(
        "_setup_length", setup_seconds() + delay_minutes * SECONDS_PER_MINUTE
    )
    return with_length_df.withColumn(
        "setup_end", add_seconds("start_time", F.col("_setup_length"))
    )


def _explode_by_shift(runs_df: DataFrame, breaks: Sequence[Break]) -> DataFrame:
    """Explode runs to one row per overlapping ``_shift_no``, with that shift's ``setup_end``."""
    first_hour = F.col("_first_hour")
    last_hour = F.col("_last_hour")
    delay_minutes = shifts.first_break_delay(
        F.col("_start"),
        F.col("_has_fraction"),
        setup_seconds(),
        F.col("_shift_no"),
        breaks,
    )
    first_shift = F.when(
        first_hour <= last_hour, integer_divide(first_hour, shifts.SHIFT_HOURS)
    )
    shift_no = explode_range(first_shift, integer_divide(last_hour, shifts.SHIFT_HOURS))
    return with_setup_end(
        with_hour_span(runs_df).withColumn("_shift_no", shift_no), delay_minutes
    )


def explode_run_shifts(
    runs_df: DataFrame, breaks: Sequence[Break] = DEFAULT_BREAKS
) -> DataFrame:
    """Explode runs to one row per overlapping shift, with ``shift_date``, ``shift`` and ``setup_end``.

    Each shift's report considers only its own breaks, so a run's ``setup_end`` can vary by shift.
    """
    run_shifts_df = _explode_by_shift(runs_df, breaks).withColumns(
        shifts.shift_columns_from_number("_shift_no")
    )
    return run_shifts_df.select(
        *runs_df.columns, "shift_date", "shift", "setup_end"
    ).drop(*_CHUNK_BOUND_COLUMNS)


def run_hours(
    runs_df: DataFrame,
    as_of: datetime,
    rule: AllocationRule = REPORT_RULE,
    breaks: Sequence[Break] = DEFAULT_BREAKS,
) -> DataFrame:
    """Explode runs to one row per overlapping clock hour, allocating time according to ``rule``.

    Adds ``hour_end``, ``setup_end``, ``job_minutes``, ``setup_seconds`` and ``off_minutes``. With
    the hour as a join key, runs can be matched to snapshots by equi-join instead of a range join.
    """
    shift_start_hour = F.col("_shift_no") * shifts.SHIFT_HOURS
    run_shifts_df = _explode_by_shift(runs_df, breaks)
    return explode_shift_hours(
        run_shifts_df,
        shift_start_hour,
        shift_start_hour + shifts.SHIFT_HOURS,
        runs_df.columns,
        as_of,
        rule,
    )


def explode_shift_hours(
    run_shifts_df: DataFrame,
    shift_start_hour: Column,
    shift_end_hour: Column,
    columns: Sequence[str],
    as_of: datetime,
    rule: AllocationRule,
) -> DataFrame:
    """Explode shifts of any length into hours, as the final step of :func:`run_hours`.

    Expects one row per run and shift, with the run's hour span and setup end. ``shift_start_hour``
    and ``shift_end_hour`` are hour numbers, and ``columns`` lists the input columns to keep.
    """
    hour_no = explode_range(
        F.greatest("_first_hour", shift_start_hour),
        F.least("_last_hour", shift_end_hour - 1),
    )
    hour_start = F.col("_hour_no") * SECONDS_PER_HOUR
    allocation = rule(
        RunHour(
            hour_start=hour_start,
            hour_end=hour_start + SECONDS_PER_HOUR,
            start=F.col("_start"),
            finish=F.col("_finish"),
            until=F.coalesce("_finish", to_clock_seconds(timestamp_ntz_literal(as_of))),
            setup_end=F.col("_start") + F.col("_setup_length"),
            active_seconds=F.col("active_time"),
        )
    )
    return run_shifts_df.withColumn("_hour_no", hour_no).select(
        *(name for name in columns if name not in _CHUNK_BOUND_COLUMNS),
        end_of_hour("_hour_no").alias("hour_end"),
        "setup_end",
        *(value.alias(name) for name, value in allocation._asdict().items()),
    )


def build_job_hours(
    tables: PlantTables, as_of: datetime, rule: AllocationRule = REPORT_RULE
) -> DataFrame:
    """Build the hourly report's detail rows: one per planned run and hour that has a snapshot."""
    snapshot_hours_df = build_lookup_table(with_hour_end(tables.line_hours), HOUR_KEY)
    planned_runs_df = with_plan(
        clip_runs(tables.job_runs, snapshot_hours_df), tables.job_plan, "inner"
    )
    return (
        run_hours(planned_runs_df, as_of, rule, tables.breaks)
        .join(snapshot_hours_df, HOUR_KEY, "left_semi")
        .select(
            "line",
            "job",
            "start_time",
            "finish_time",
            "hour_end",
            "setup_end",
            "job_minutes",
            (F.col("setup_seconds") / SECONDS_PER_MINUTE).alias("setup_minutes"),
            scheduled_rate(),
        )
    )


def setup_end_all_breaks(
    job_runs: DataFrame, breaks: Sequence[Break] = DEFAULT_BREAKS
) -> DataFrame:
    """Compute each setup's end time, pausing for every break it overlaps across shifts and days."""
    start_time = F.col("start_time")
    setup_time = F.col("setup_time")
    start = F.col("start")
    last_second = F.col("last_second")
    keeps_fraction = F.col("keeps_fraction")

    # A setup that starts during a break is deferred to the break's end, which is a whole second.
    # Any other setup keeps its fractional start, and so extends into one additional second.
    starts_mid_second = (start_time > from_clock_seconds(start)) & ~shifts.is_in_break(
        start, breaks
    )
    seconds_spanned = setup_seconds() + keeps_fraction.cast("int")
    setup_end = F.when(
        keeps_fraction, add_seconds(start_time, last_second - start)
    ).otherwise(from_clock_seconds(last_second + 1))
    break_count = shifts.count_completed_breaks(
        last_second, breaks
    ) - shifts.count_completed_breaks(start, breaks)
    return (
        job_runs.filter(~is_off())
        .withColumn("start", to_clock_seconds(start_time))
        .withColumn("keeps_fraction", starts_mid_second)
        .withColumn(
            "last_worked", shifts.to_work_clock(start, breaks) + seconds_spanned - 1
        )
        .withColumn("last_second", shifts.from_work_clock(F.col("last_worked"), breaks))
        .select(
            "line",
            "job",
            "start_time",
            "setup_time",
            F.when(setup_time > 0, setup_end)
            .when(setup_time <= 0, start_time)
            .alias("setup_end"),
            F.when(setup_time > 0, break_count)
            .when(setup_time <= 0, 0)
            .alias("breaks_met"),
        )
    )
