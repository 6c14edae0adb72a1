"""Interval helpers that express range conditions as equi-joins and running sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.clock import to_clock_seconds
from shiftledger.functions.numeric import integer_divide

# Maps each range join bin size to the maximum span length it is used for, both in seconds.
_BIN_SIZES = {4: 32, 64: 512, 1024: 8192, 2**14: 2**20, 2**19: 2**26, 2**26: 2**40}


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or none if empty."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_span_boundaries(
    spans: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Emit two rows per span: ``step`` +1 ``at`` its start and -1 ``at`` its end.

    A running sum of ``step`` gives the number of spans active at any time, without a self-join.
    """
    return spans.select(
        "*", F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("at", "step")
    )


def join_points_to_spans(
    spans: DataFrame,
    points: DataFrame,
    group_cols: Sequence[str],
    start: str,
    end: str,
    at: str,
) -> DataFrame:
    """Join each span to the points of the same group that fall within ``[start, end)``.

    This is a binned range join: each span uses a bin size suited to its length, and each point is
    replicated for every bin size. A span is only compared with points in or near it, so the cost
    is proportional to the output size even when many short spans fall within the same hour.
    """
    start_sec = to_clock_seconds(start)
    end_sec = to_clock_seconds(end)
    size_cases = [
        F.when(end_sec - start_sec <= max_length, size)
        for size, max_length in _BIN_SIZES.items()
    ]
    bin_size = F.col("_width")

    binned_spans = spans.withColumn(
        "_width", F.coalesce(*size_cases, F.lit(max(_BIN_SIZES)))
    ).withColumn(
        "_cell",
        explode_range(
            integer_divide(start_sec, bin_size), integer_divide(end_sec, bin_size)
        ),
    )
    binned_points = points.withColumn(
        "_width", F.explode(F.lit(list(_BIN_SIZES)))
    ).withColumn("_cell", integer_divide(to_clock_seconds(at), bin_size))
    return (
        binned_spans.join(binned_points, [*group_cols, "_width", "_cell"])
        .filter((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end)))
        .drop("_width", "_cell")
    )
