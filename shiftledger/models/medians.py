"""Robust estimators shared by the forecasting models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.numeric import null_to_zero, round_half_away_from_zero

_STEPS_PER_UNIT = 200


def median_log_ratio(ratio: Column) -> Column:
    """Aggregate to the median of ``sign(ratio) * log2(1 + abs(ratio))``.

    Spark's exact median keeps a count per distinct value. Quantising on a log scale keeps that
    histogram small for any group and any ratios, and unlike a sketch it is independent of row order.
    """
    steps = round_half_away_from_zero(
        F.signum(ratio) * F.log2(1 + F.abs(ratio)) * _STEPS_PER_UNIT
    )
    return F.median(steps) / _STEPS_PER_UNIT


def from_log_ratio(value: Column) -> Column:
    """Invert the log transform applied by :func:`median_log_ratio`."""
    return F.signum(value) * (F.pow(2.0, F.abs(value)) - 1)


def shrink_toward_zero(
    offset: Column, sample_size: Column, prior_weight: int
) -> Column:
    """Shrink an estimated offset by adding ``prior_weight`` pseudo-observations of zero."""
    return null_to_zero(offset * sample_size / (sample_size + prior_weight))
