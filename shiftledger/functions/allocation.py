"""Rules for allocating a run's time to clock hours.

Every report operator takes an ``AllocationRule``, so a plant can compare rules or supply its own.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    minute_boundaries_between,
)
from shiftledger.functions.numeric import clip_at_zero


class RunHour(NamedTuple):
    """A run paired with one hour that it overlaps. All times are in clock seconds."""

    hour_start: Column
    hour_end: Column
    start: Column
    finish: Column  # null while the run is open
    until: Column  # the finish time, or the as-of time for an open run
    setup_end: Column  # null if the run has no scheduled setup time
    active_seconds: Column


class Allocation(NamedTuple):
    """Time allocated to a run in one hour. ``off_minutes`` applies if the run is an off period."""

    job_minutes: Column
    setup_seconds: Column
    off_minutes: Column


AllocationRule = Callable[[RunHour], Allocation]
"""A function that computes the time allocated to a run in one hour."""


def customary_allocation(run: RunHour) -> Allocation:
    """Allocate time using the plants' established rule for setting targets.

    The rule over-allocates in known cases: a short run's full duration goes to its first hour, an
    off period extends to the end of the hour it starts in, and a setup can extend past its run.
    """
    minutes_to_hour_end = minute_boundaries_between(run.start, run.hour_end)
    starts_in_hour = minutes_to_hour_end < 60
    carryover_minutes = F.least(
        minute_boundaries_between(run.hour_start, run.until), F.lit(60)
    )
    is_short = run.active_seconds.between(SECONDS_PER_MINUTE, SECONDS_PER_HOUR)

    job_minutes = (
        F.when(
            starts_in_hour & is_short, minute_boundaries_between(run.start, run.finish)
        )
        .when(starts_in_hour, minutes_to_hour_end)
        .otherwise(carryover_minutes)
    )
    setup_seconds = (
        F.when(
            run.start > run.hour_start, F.least(run.setup_end, run.hour_end) - run.start
        )
        .when(run.setup_end > run.hour_end, SECONDS_PER_HOUR)
        .when(run.setup_end > run.finish, run.finish - run.hour_start)
        .otherwise(clip_at_zero(run.setup_end - run.hour_start))
    )
    off_minutes = F.when(starts_in_hour, minutes_to_hour_end).otherwise(
        clip_at_zero(carryover_minutes)
    )
    return Allocation(job_minutes, setup_seconds, off_minutes)


def overlap_allocation(run: RunHour) -> Allocation:
    """Allocate time by the hour's actual overlap with the run and with its setup."""
    overlap_start = F.greatest(run.start, run.hour_start)
    overlap_end = F.least(run.until, run.hour_end)
    minutes = clip_at_zero(minute_boundaries_between(overlap_start, overlap_end))
    setup_overlap_end = F.when(
        run.setup_end.isNotNull(), F.least(run.setup_end, overlap_end)
    )
    return Allocation(minutes, clip_at_zero(setup_overlap_end - overlap_start), minutes)


REPORT_RULE: AllocationRule = customary_allocation
OVERLAP_RULE: AllocationRule = overlap_allocation
ALLOCATION_RULES = {"report": REPORT_RULE, "overlap": OVERLAP_RULE}
