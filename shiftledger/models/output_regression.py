"""Estimate each line's hourly output without downtime, and the output lost per downtime minute.

Each line gets its own least-squares fit. With three timers the normal equations can be solved in
column expressions, so one aggregation fits all lines without loading a line's rows into one task.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.sources.schemas import HOUR_KEY

MIN_HOURS = 24

_SLOPE_TO_TIMER = {
    "per_stop_minute": "time_stp",
    "per_setup_minute": "time_setup",
    "per_break_minute": "time_break",
}

# A timer is collinear if the others leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11

# Timers count whole seconds, so a variance below this is rounding noise around a constant.
_MIN_VARIANCE = 1e-15


def _is_plausible() -> Column:
    """Return whether an hour is valid for fitting; negative or null counts are excluded."""
    return F.expr("cnt >= 0 AND running >= 0")


def _fit_coefficients(counters: DataFrame) -> DataFrame:
    """Return ``hours``, ``full_hour`` and the slopes per line; singular fits have null slopes."""
    variables = [*_SLOPE_TO_TIMER.values(), "cnt"]
    num_features = len(_SLOPE_TO_TIMER)
    pairs = [
        (i, j)
        for i, j in combinations_with_replacement(range(num_features + 1), 2)
        if i < num_features
    ]
    moments = (
        counters.filter(_is_plausible())
        .groupBy("line")
        .agg(
            F.count("*").alias("hours"),
            *(F.avg(name).alias(name) for name in variables),
            *(
                F.covar_pop(variables[i], variables[j]).alias(f"cov_{i}_{j}")
                for i, j in pairs
            ),
        )
        .filter(F.col("hours") >= MIN_HOURS)
    )

    # Gaussian elimination on the upper triangle of the covariance matrix; cnt is its last column.
    cov = {(i, j): F.col(f"cov_{i}_{j}") for i, j in pairs}
    is_full_rank = F.lit(True)
    for k in range(num_features):
        is_full_rank &= (
            cov[k, k] > F.col(f"cov_{k}_{k}") * _COLLINEARITY_TOLERANCE + _MIN_VARIANCE
        )
        for i, j in pairs:
            if i > k:
                cov[i, j] -= cov[k, i] * F.try_divide(cov[k, j], cov[k, k])

    slopes: dict[int, Column] = {}
    for k in reversed(range(num_features)):
        explained = sum(cov[k, j] * slope for j, slope in slopes.items())
        slopes[k] = F.try_divide(cov[k, num_features] - explained, cov[k, k])

    fitted = moments.withColumns(
        {
            name: F.when(is_full_rank, slopes[k])
            for k, name in enumerate(_SLOPE_TO_TIMER)
        }
    )
    return fitted.select(
        "line",
        "hours",
        (F.col("cnt") - _downtime_effect()).alias("full_hour"),
        *_SLOPE_TO_TIMER,
    )


def _downtime_effect() -> Column:
    return sum(F.col(slope) * F.col(timer) for slope, timer in _SLOPE_TO_TIMER.items())


def _with_residuals(counters: DataFrame) -> DataFrame:
    return (
        counters.join(_fit_coefficients(counters), "line")
        .withColumn("expected", F.col("full_hour") + _downtime_effect())
        .withColumn("residual", F.col("cnt") - F.col("expected"))
        .withColumn(
            "squared_error", F.when(_is_plausible(), F.expr("residual * residual"))
        )
    )


def fit_line_output_regression(counters: DataFrame) -> DataFrame:
    """Return each line's regression coefficients and RMSE, fitted on its hourly counters."""
    return (
        _with_residuals(counters)
        .groupBy("line")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("hours", "full_hour", *_SLOPE_TO_TIMER)
            ),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
        )
    )


def find_outlier_hours(counters: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return the hours whose absolute residual exceeds ``threshold`` times their line's RMSE.

    Lines with an RMSE below one bottle are skipped, as that is too small to be a meaningful scale.
    """
    rmse = F.sqrt(F.avg("squared_error").over(Window.partitionBy("line")))
    return (
        _with_residuals(counters)
        .withColumn("score", F.when(rmse >= 1, F.col("residual") / rmse))
        .filter(F.abs("score") > threshold)
        .withColumn("direction", F.when(F.col("score") < 0, "low").otherwise("high"))
        .select(*HOUR_KEY, "cnt", "expected", "score", "direction")
    )
