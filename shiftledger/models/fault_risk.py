"""Predict, at the start of each hour, the probability of at least ten minutes of fault downtime."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    hour_number,
    timestamp_ntz_literal,
)
from shiftledger.functions.numeric import clip_at_zero
from shiftledger.operators.snapshots import (
    FAULTY_HOUR_SECONDS,
    aggregate_snapshots_by_hour,
)
from shiftledger.sources.schemas import HOUR_KEY
from shiftledger.sources.workspace import checkpoint_dataframe

# Round coefficients to mask floating-point differences caused by task aggregation order.
_COEFFICIENT_DECIMALS = 4


def _build_features() -> dict[str, Column]:
    """Build rolling features from each line's preceding hours.

    Faults cluster in time, and base rates differ between lines. The windows hold one row per line
    and hour, so partition size is bounded by the date range.
    """
    line_window = Window.partitionBy("line").orderBy("hour_no")

    def trailing_mean(counter: str, lookback_hours: int | None) -> Column:
        trailing_window = line_window.rangeBetween(
            -lookback_hours if lookback_hours else Window.unboundedPreceding, -1
        )
        return clip_at_zero(F.avg(counter).over(trailing_window))

    return {
        "fault_time_last_hour": F.log1p(
            trailing_mean("time_fltstp", 1) / SECONDS_PER_MINUTE
        ),
        "fault_time_6_hours": F.log1p(
            trailing_mean("time_fltstp", 6) / SECONDS_PER_MINUTE
        ),
        "fault_time_ever": F.log1p(
            trailing_mean("time_fltstp", None) / SECONDS_PER_MINUTE
        ),
        "faults_3_hours": F.log1p(trailing_mean("cnt_fltstp", 3)),
        "available_last_hour": F.least(
            trailing_mean("time_ava", 1) / SECONDS_PER_HOUR, F.lit(1)
        ),
        "running_last_hour": F.least(
            trailing_mean("time_run", 1) / SECONDS_PER_HOUR, F.lit(1)
        ),
    }


def predict_fault_risk(line_hours: DataFrame, train_until: datetime) -> DataFrame:
    """Fit a logistic regression on the hours up to ``train_until`` and score the later ones.

    If there is no training data, every risk is 0.5.
    """
    features = _build_features()
    is_training = F.col("hour_end") <= timestamp_ntz_literal(train_until)
    examples = checkpoint_dataframe(
        aggregate_snapshots_by_hour(
            line_hours, "time_fltstp", "cnt_fltstp", "time_ava", "time_run"
        )
        .withColumn("hour_no", hour_number("hour_end"))
        .withColumns(
            {**features, "had_fault": F.col("time_fltstp") >= FAULTY_HOUR_SECONDS}
        )
        .filter(F.isnotnull("had_fault"))
        .select(*HOUR_KEY, "had_fault", *features)
    )

    log_odds = F.lit(0.0)
    if not examples.filter(is_training).isEmpty():
        training_df = examples.filter(is_training).select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("had_fault").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_df)
        weights = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
        terms = (
            F.col(name) * weight for name, weight in zip(features, weights, strict=True)
        )
        log_odds = sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DECIMALS)))

    risk = 1 / (1 + F.exp(-log_odds))
    return examples.filter(~is_training).select(
        *HOUR_KEY, "had_fault", risk.alias("risk")
    )
