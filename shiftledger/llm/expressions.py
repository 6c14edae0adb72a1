"""String and array column expressions that run in linear or near-linear time on very long values."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan (e.g. running sum or max) in log n stride-doubling passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let_bind(values.cast("array<long>"), scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans and return them sorted.

    Spans are structs with ``start`` as their first field and an ``end`` field. A merged span takes
    its other fields from its first input span.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        indices = F.transform(sorted_spans, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: (i == 0) | (sorted_spans[i].start > F.get(max_ends, i - 1)),
        )
        last_indices = F.filter(
            indices,
            lambda i: F.coalesce(
                F.get(sorted_spans, i + 1).start > max_ends[i], F.lit(True)
            ),
        )
        return F.zip_with(
            first_indices,
            last_indices,
            lambda i, j: sorted_spans[i].withField("end", max_ends[j]),
        )

    return let_bind(
        F.sort_array(spans),
        lambda sorted_spans: let_bind(
            running(sorted_spans.end, F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
