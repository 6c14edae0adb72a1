"""Reassign snapshots with late timestamps to the hour they describe.

Rounding to the nearest hour is wrong once a snapshot is more than half an hour late. Instead, each
reading is assigned the hour end just before or just after its timestamp, such that hour ends never
decrease within a line. Each line uses the best such assignment by these criteria, in order:

1. the most readings whose stored ``hour`` matches their hour end,
2. the most distinct hour ends,
3. the smallest total distance between timestamps and hour ends,
4. the later hour end at the first reading that differs.

The readings within one clock hour form a *slot*. Because order is preserved, the only decision in a
slot is the split point from which readings round up instead of down, and adjacent slots depend only
on which of its two boundaries it uses. Running sums therefore reduce a slot of any size to three
*options*: all down, all up, and the best split. The first criterion alone resolves nearly every
slot. Only ambiguous slots and their neighbours are solved with dynamic programming.
"""

import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    end_of_hour,
    from_clock_seconds,
    hour_number,
    round_to_hour,
)
from shiftledger.operators.ordered import with_range_partitioned_sums
from shiftledger.sources.workspace import materialize_as_parquet

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READING_KEY = ["line", "t_stamp", "hour"]
_SLOT_KEY = ["line", "slot"]
_MICROS_PER_SECOND = 1_000_000


class _AssignmentPlan(NamedTuple):
    """The cost and first choice of the best assignment from a given slot onward. Lower is better."""

    unused_ends: int
    distance: int
    choice: int


def assign_hours(line_hours: DataFrame) -> DataFrame:
    """Return the assigned and rounded hour end for each distinct line, timestamp and stored hour.

    ``closes_gap`` is true if none of the line's readings round to the assigned hour. ``opens_gap``
    is true if none are assigned to the rounded hour.
    """
    readings = (
        line_hours.select(*_READING_KEY)
        .distinct()
        .withColumn("slot", hour_number("t_stamp"))
    )
    readings = materialize_as_parquet(readings, "readings")
    slots = _with_slot_boundary_flags(
        _with_chosen_option(
            materialize_as_parquet(_build_slot_options(readings), "slot-options")
        )
    )

    is_assigned_up = (F.struct("t_stamp", "hour") >= F.col("first_up")).eqNullSafe(True)
    rounds_up = round_to_hour("t_stamp") > F.col("t_stamp")

    def get_boundary_flag(is_upper: Column, flag_name: str) -> Column:
        return F.when(is_upper, F.col(f"upper_{flag_name}")).otherwise(
            F.col(f"lower_{flag_name}")
        )

    return readings.join(slots, _SLOT_KEY).select(
        *_READING_KEY,
        end_of_hour(F.col("slot") - 1 + is_assigned_up.cast("int")).alias("hour_end"),
        round_to_hour("t_stamp").alias("rounded_hour_end"),
        (~get_boundary_flag(is_assigned_up, "rounded")).alias("closes_gap"),
        (~get_boundary_flag(rounds_up, "used")).alias("opens_gap"),
    )


def correct_snapshot_timestamps(line_hours: DataFrame) -> DataFrame:
    """Replace timestamps that would round to the wrong hour with their assigned hour end."""
    reassigned = assign_hours(line_hours).filter("hour_end <> rounded_hour_end")
    return (
        line_hours.join(
            reassigned.select(*_READING_KEY, "hour_end"), _READING_KEY, "left"
        )
        .withColumn("t_stamp", F.coalesce("hour_end", "t_stamp"))
        .select(line_hours.columns)
    )


def _build_slot_options(readings: DataFrame) -> DataFrame:
    """Return, per slot, the ``options`` matching the most stored hours, plus rounding flags.

    Options are ordered by the number of readings they assign ``down``, and are scored relative to
    assigning all readings up.
    """
    slot, timestamp = F.col("slot"), F.col("t_stamp")
    offset_seconds = (timestamp - from_clock_seconds(slot * SECONDS_PER_HOUR)).cast(
        "decimal(10,6)"
    )
    offset_micros = (offset_seconds * _MICROS_PER_SECOND).cast("long")

    def matches_stored_hour(end_hour_no: Column) -> Column:
        return (
            F.col("hour") == end_hour_no % (SECONDS_PER_DAY // SECONDS_PER_HOUR)
        ).cast("int")

    gain = matches_stored_hour(slot) - matches_stored_hour(slot + 1)
    cost = 2 * offset_micros - SECONDS_PER_HOUR * _MICROS_PER_SECOND
    increments = {"down": F.lit(1), "gain": gain, "cost": cost}
    running_sums = with_range_partitioned_sums(
        readings, _SLOT_KEY, ["t_stamp", "hour"], increments
    )

    def build_option(
        down_count: Column, gain: Column, cost: Column, first_up: Column
    ) -> Column:
        fields = {
            "misses": -gain,
            "distance": cost,
            "down": down_count,
            "first_up": first_up,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # A reading timestamped exactly on the hour is a full hour from the next, so it cannot round up.
    preceding_sums = (F.col(name) - increment for name, increment in increments.items())
    split_option = F.when(
        offset_micros > 0, build_option(*preceding_sums, F.struct("t_stamp", "hour"))
    )
    is_first = F.col("down") == 1
    options = F.array(
        F.min(F.when(is_first, split_option)),
        F.min(F.when(~is_first, split_option)),
        build_option(*map(F.sum, increments.values()), F.lit(None)),
    )
    min_misses = F.array_min(F.col("options")["misses"])
    return (
        running_sums.groupBy(*_SLOT_KEY)
        .agg(
            options.alias("options"),
            F.bool_or(cost < 0).alias("lower_rounded"),
            F.bool_or(cost >= 0).alias("upper_rounded"),
        )
        .withColumn(
            "options",
            F.filter("options", lambda option: option["misses"] == min_misses),
        )
    )


def _get_adjacent_slot_flag(flag: Column, offset: int) -> Column:
    """Return ``flag`` for the line's slot an hour earlier or later, or false if there is none.

    The window has at most one row per calendar hour, which bounds its size.
    """
    window = Window.partitionBy("line").orderBy("slot")
    is_adjacent = F.lead("slot", offset).over(window) == F.col("slot") + offset
    return (is_adjacent & F.lead(flag, offset).over(window)).eqNullSafe(True)


def _with_chosen_option(slots: DataFrame) -> DataFrame:
    """Add each slot's ``chosen`` option."""
    is_ambiguous = F.size("options") > 1
    needs_solver = (
        is_ambiguous
        | _get_adjacent_slot_flag(is_ambiguous, -1)
        | _get_adjacent_slot_flag(is_ambiguous, 1)
    )

    def summarize_option(option: Column) -> Column:
        boundary_flags = (option["down"] > 0).alias("lower"), option[
            "first_up"
        ].isNotNull().alias("upper")
        return F.struct(*boundary_flags, option["distance"].alias("distance"))

    choices = (
        slots.withColumn("matters", needs_solver)
        .filter("matters")
        .select(*_SLOT_KEY, F.transform("options", summarize_option).alias("options"))
        .groupBy("line")
        .applyInArrow(_solve_line_assignment, "line string, slot long, choice int")
    )
    chosen = F.get("options", F.coalesce("choice", F.lit(0)))
    return slots.join(choices, _SLOT_KEY, "left").withColumn("chosen", chosen)


def _solve_line_assignment(slots: pa.Table) -> pa.Table:
    """Choose an option per slot with a backward dynamic programming pass and a forward traceback.

    The only state is whether the previous slot used the shared hour end. Ties are broken in favour
    of the first option, which assigns the fewest readings down.
    """
    slots = slots.sort_by("slot")
    slot_numbers = slots["slot"].to_pylist()
    options = slots["options"].to_pylist()
    adjacent_to_next = [
        next_slot == slot + 1
        for slot, next_slot in zip(slot_numbers, [*slot_numbers[1:], None])
    ]

    plans, best_by_state = [], [_AssignmentPlan(0, 0, 0)] * 2
    for slot_options, is_adjacent in zip(reversed(options), reversed(adjacent_to_next)):
        suffix_plans = [
            best_by_state[is_adjacent and option["upper"]] for option in slot_options
        ]
        best_by_state = [
            min(
                _AssignmentPlan(
                    suffix_plan.unused_ends
                    + (lower_taken or not option["lower"])
                    + (not option["upper"]),
                    suffix_plan.distance + option["distance"],
                    choice,
                )
                for choice, (option, suffix_plan) in enumerate(
                    zip(slot_options, suffix_plans)
                )
            )
            for lower_taken in (False, True)
        ]
        plans.append(best_by_state)

    choices, lower_taken = [], False
    for plan, slot_options, is_adjacent in zip(
        reversed(plans), options, adjacent_to_next
    ):
        choices.append(plan[lower_taken].choice)
        lower_taken = is_adjacent and slot_options[choices[-1]]["upper"]
    return slots.select(["line", "slot"]).append_column(
        "choice", pa.array(choices, pa.int32())
    )


def _with_slot_boundary_flags(slots: DataFrame) -> DataFrame:
    """Flag whether any of the line's readings round to, or are assigned to, each slot boundary."""
    first_up = F.col("chosen.first_up")
    slot_flags = {
        "rounded": (F.col("lower_rounded"), F.col("upper_rounded")),
        "used": (F.col("chosen.down") > 0, first_up.isNotNull()),
    }
    flag_columns = []
    for flag_name, (lower, upper) in slot_flags.items():
        flag_columns.append(
            (lower | _get_adjacent_slot_flag(upper, -1)).alias(f"lower_{flag_name}")
        )
        flag_columns.append(
            (upper | _get_adjacent_slot_flag(lower, 1)).alias(f"upper_{flag_name}")
        )
    return slots.select(*_SLOT_KEY, first_up.alias("first_up"), *flag_columns)
