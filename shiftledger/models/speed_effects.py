"""Decompose running speed into line and pack size fixed effects.

The model is ``speed = line_effect + pack_effect``, fitted by least squares. Given the pack effects,
a line's effect is its mean residual, so the system reduces to one equation per pack size regardless
of the number of lines. The conjugate gradient method solves it in about one iteration per pack
size, and in far fewer when lines share many pack sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.numeric import as_column
from shiftledger.sources.workspace import checkpoint_dataframe, materialize_as_parquet

# Hours with less running time than this give unreliable speed measurements.
_MIN_RUNNING_MINUTES = 30

# The solver has converged when no pack size's mean error exceeds this fraction of the top speed.
_TOLERANCE = 1e-11

# Exact arithmetic needs one iteration per pack size; allow this many to cover rounding error.
_ITERATIONS_PER_PACK_SIZE = 10


def speed_cells(hours: DataFrame) -> DataFrame:
    """Return mean speed relative to the scheduled rate per line and pack size.

    Only single-job hours are included.
    """
    return (
        hours.filter("number_of_jobs = 1 AND cnt > 0 AND sch_bottles_per_minute > 0")
        .filter(F.col("running") >= _MIN_RUNNING_MINUTES)
        .groupBy("line", F.col("largest_pack").alias("pack_size"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(F.expr("cnt / (running * sch_bottles_per_minute)")).alias(
                "mean_speed"
            ),
        )
    )


def fit_line_and_pack_effects(speeds: DataFrame) -> DataFrame:
    """Add ``fitted_speed`` and both effects to :func:`speed_cells` output."""
    speeds = checkpoint_dataframe(speeds)
    with_pack_effects = speeds.join(_solve_pack_effects(speeds), "pack_size")
    return (
        with_pack_effects.withColumn(
            "line_effect",
            _weighted_line_mean(F.col("mean_speed") - F.col("pack_effect")),
        )
        .withColumn("fitted_speed", F.col("line_effect") + F.col("pack_effect"))
        .select(*speeds.columns, "fitted_speed", "line_effect", "pack_effect")
    )


def _weighted_line_mean(value: Column | str) -> Column:
    line_window = Window.partitionBy("line")
    return F.sum(as_column(value) * F.col("hours")).over(line_window) / F.sum(
        "hours"
    ).over(line_window)


def _compute_pack_residuals(speeds: DataFrame, value_col: str) -> DataFrame:
    """Sum ``hours`` and hour-weighted deviations of ``value_col`` from line means per pack size."""
    return (
        speeds.withColumn(
            "above",
            (F.col(value_col) - _weighted_line_mean(value_col)) * F.col("hours"),
        )
        .groupBy("pack_size")
        .agg(F.sum("above").alias("imbalance"), F.sum("hours").alias("hours"))
    )


def _solve_pack_effects(speeds: DataFrame) -> DataFrame:
    """Solve for each ``pack_effect`` by conjugate gradient, storing vectors as DataFrame columns."""
    error = F.col("imbalance") / F.col("hours")
    convergence_metrics = [F.sum(error * F.col("imbalance")), F.max(F.abs(error))]

    initial_residuals = _compute_pack_residuals(speeds, "mean_speed")
    state = checkpoint_dataframe(
        initial_residuals.withColumns({"pack_effect": F.lit(0.0), "direction": error})
    )
    squared_norm, max_error, iterations_left = state.agg(
        *convergence_metrics, F.count("*") * _ITERATIONS_PER_PACK_SIZE
    ).first()
    (top_speed,) = speeds.agg(F.max("mean_speed")).first()
    while squared_norm and max_error > _TOLERANCE * top_speed:
        if (iterations_left := iterations_left - 1) < 0:
            raise ArithmeticError(
                f"the pack effects do not settle; the error is still {max_error}"
            )
        with_direction = speeds.join(
            state.select("pack_size", "direction"), "pack_size"
        )
        response = (
            _compute_pack_residuals(with_direction, "direction")
            .drop("hours")
            .toDF("pack_size", "response")
        )
        # A checkpoint would retain the plan's size estimate, which each iteration's joins would square.
        state = materialize_as_parquet(
            state.join(response, "pack_size"), "pack-effects"
        )

        step_size = (
            squared_norm / state.agg(F.sum(F.expr("direction * response"))).first()[0]
        )
        state = state.withColumns(
            {
                "pack_effect": F.col("pack_effect") + step_size * F.col("direction"),
                "imbalance": F.col("imbalance") - step_size * F.col("response"),
            }
        ).drop("response")

        prev_squared_norm, (squared_norm, max_error) = (
            squared_norm,
            state.agg(*convergence_metrics).first(),
        )
        state = state.withColumn(
            "direction", error + squared_norm / prev_squared_norm * F.col("direction")
        )
    return state.select("pack_size", "pack_effect")
