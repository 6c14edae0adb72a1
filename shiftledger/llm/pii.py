"""Detect and mask personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each one. A single pass counts each combination of votes across the corpus. Expectation-maximisation
estimates labeler reliability from those counts, and the resulting soft labels train a logistic
regression span classifier that is then applied to the candidates. Text is processed entirely with
built-in Spark expressions and is never shuffled.

Every public function accepts a ``detectors`` parameter. To use custom gazetteers, pass
``DETECTORS | {"name": build_name_detector(given_names, family_names)}``.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftledger.llm import pii_labelers
from shiftledger.llm.expressions import let_bind, merge_spans, running
from shiftledger.llm.fitting import fit_logistic_regression
from shiftledger.llm.label_model import estimate_reliabilities
from shiftledger.llm.pii_labelers import CONTEXT_CHARS, DETECTORS, LABELERS, Detector
from shiftledger.llm.tables import whole_text
from shiftledger.sources.workspace import materialize_as_parquet

Detectors = Mapping[str, Detector]

_CHECK = LABELERS.index("check")
_INTRODUCTION = LABELERS.index("introduction")

# Minimum sample weight for feature combinations anchored by the introduction labeler.
_INTRODUCTION_WEIGHT = 20


@dataclass(frozen=True)
class SpanModel:
    """The fitted label model and span classifier for one detector."""

    # Vote probabilities, indexed by labeler, class and vote + 1.
    reliabilities: np.ndarray
    # Classifier weights, indexed by feature (labelers, then context features) and value + 1.
    weights: np.ndarray
    bias: float


def fit_span_models(
    docs: DataFrame, detectors: Detectors = DETECTORS
) -> dict[str, SpanModel]:
    """Fit one model per detector on all documents, omitting detectors with no candidates.

    Only counts are collected to the driver, one per combination of votes and context features.
    The labelers bound the number of combinations to under 7,000 per detector.
    """
    return _fit_models_by_detector(
        docs, _extract_candidates(detectors, F.length), detectors
    )


def find_pii(
    docs: DataFrame,
    models: Mapping[str, SpanModel] | None = None,
    threshold: float = 0.5,
    detectors: Detectors = DETECTORS,
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``: structs of start, end, kind and certain.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by kind in
    detector order, and may overlap. Email addresses are marked ``certain`` and always reported, as
    are IP addresses, card numbers and international phone numbers that pass validation. Other
    candidates are reported if the classifier scores them above ``threshold``. If ``models`` is
    omitted, they are fitted on ``docs``, still scanning each text only once. Null or empty texts
    have no spans, long texts are not truncated, and duplicate rows are preserved.
    """
    candidates_df = docs.select(
        "doc_id", _extract_candidates(detectors, F.length).alias("candidates")
    )
    if models is None:
        candidates_df = materialize_as_parquet(candidates_df, "pii-candidates")
        models = _fit_models_by_detector(candidates_df, F.col("candidates"), detectors)
    spans = _select_spans(F.col("candidates"), models, threshold, detectors)
    return candidates_df.select(
        "doc_id", F.transform(spans, lambda s: s.dropFields("order")).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    models: Mapping[str, SpanModel] | None = None,
    threshold: float = 0.5,
    detectors: Detectors = DETECTORS,
) -> DataFrame:
    """Replace each ``find_pii`` span with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping or adjacent spans are merged and tagged with the first span's kind. Null texts
    remain null.
    """

    # Use byte offsets: seeking by byte is O(1), while seeking by character scans from the start.
    def mask_spans(spans: Column, data: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1).end, F.lit(0))
            gap = F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
            return gap.cast("string")

        def format_segment(span: Column, i: Column) -> Column:
            return F.format_string(
                "%s[%s]", gap_before(i, span.start), F.upper(span.kind)
            )

        masked_prefix = F.array_join(F.transform(spans, format_segment), "")
        return F.concat(masked_prefix, gap_before(F.size(spans), F.length(data)))

    candidates = _extract_candidates(detectors, F.octet_length)
    models = (
        _fit_models_by_detector(docs, candidates, detectors)
        if models is None
        else models
    )
    merged_spans = merge_spans(_select_spans(candidates, models, threshold, detectors))
    data = F.col("text").cast("string").cast("binary")
    return docs.withColumn(
        "text",
        let_bind(merged_spans, lambda s: let_bind(data, lambda d: mask_spans(s, d))),
    )


def _extract_candidates(
    detectors: Detectors, length_fn: Callable[[Column], Column]
) -> Column:
    """Extract each detector's leftmost non-overlapping matches with votes and context features.

    Text is split into matches and the gaps between them; offsets are cumulative sums of lengths.
    """
    text = whole_text()
    context_chars = F.lit(CONTEXT_CHARS)
    prefilters = list(dict.fromkeys(detector.needs for detector in detectors.values()))

    def split_on(pattern: str) -> Column:
        def with_gaps(matches: Column) -> Column:
            return F.when(F.size(matches) > 0, F.array(matches, F.split(text, pattern)))

        return let_bind(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    def split_by_detector(prefilter_hits: Column) -> Column:
        return F.array(
            *(
                F.when(prefilter_hits[prefilters.index(d.needs)], split_on(d.pattern))
                for d in detectors.values()
            )
        )

    def build_candidates(segments: Column, detector_index: Column) -> Column:
        matches, gaps = segments[0], segments[1]

        def build_candidate(end: Column, i: Column) -> Column:
            def compute_features(context: Column) -> Column:
                before, after = context[0], context[1]
                votes = pii_labelers.compute_labeler_votes(
                    [*detectors.values()], detector_index, matches[i], before, after
                )
                return F.concat(
                    votes, pii_labelers.extract_context_features(before, after)
                )

            context = F.array(
                F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            return F.struct(
                detector_index.alias("detector"),
                (end - length_fn(matches[i])).alias("start"),
                end.alias("end"),
                let_bind(context, compute_features).alias("signs"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return F.when(
            segments.isNotNull(),
            F.transform(running(offset_deltas, add), build_candidate),
        )

    candidates = F.transform(
        let_bind(F.array(*map(text.rlike, prefilters)), split_by_detector),
        build_candidates,
    )
    return F.flatten(F.array_compact(candidates))


def _fit_models_by_detector(
    docs: DataFrame, candidates: Column, detectors: Detectors
) -> dict[str, SpanModel]:
    counts_by_detector: dict[str, list[Row]] = {}
    counts_df = docs.select(F.inline(candidates)).groupBy("detector", "signs").count()
    for row in sorted(counts_df.collect()):
        counts_by_detector.setdefault(list(detectors)[row.detector], []).append(row)
    return {
        name: _fit_span_model(rows, detectors[name])
        for name, rows in counts_by_detector.items()
    }


def _fit_span_model(count_rows: list[Row], detector: Detector) -> SpanModel:
    """Estimate soft labels from the votes, then fit a classifier on votes and context features.

    Some candidates get fixed labels to anchor the classes. Those whose votes sum to zero or less
    are negative. Certain candidates, and those with an introduction and no negative vote, are
    positive regardless of that sum.
    """
    features, counts = (
        np.array([row[field] for row in count_rows]) for field in ("signs", "count")
    )
    votes = features[:, : len(LABELERS)]
    anchor_labels = np.where(votes.sum(axis=1) > 0, np.nan, 0.0)
    anchor_labels[detector.certain & (votes[:, _CHECK] >= 0)] = 1.0
    has_introduction = (votes[:, _INTRODUCTION] > 0) & (votes >= 0).all(axis=1)
    anchor_labels[has_introduction] = 1.0
    # With no introduction pattern, drop that labeler so its abstentions are not negative evidence.
    applicable_votes = (
        votes if detector.introduction else np.delete(votes, _INTRODUCTION, axis=1)
    )
    soft_labels, reliabilities = estimate_reliabilities(
        applicable_votes, counts, anchor_labels
    )

    counts = np.maximum(counts, has_introduction * _INTRODUCTION_WEIGHT)
    design_matrix = np.column_stack(
        [np.ones(len(features)), features < 0, features > 0]
    )
    weights = fit_logistic_regression(design_matrix, soft_labels, counts, penalty=0.1)
    negative_weights, positive_weights = np.split(weights[1:], 2)
    weights_by_value = np.column_stack(
        [negative_weights, np.zeros_like(negative_weights), positive_weights]
    )
    return SpanModel(reliabilities, weights_by_value, float(weights[0]))


def _select_spans(
    candidates: Column,
    models: Mapping[str, SpanModel],
    threshold: float,
    detectors: Detectors,
) -> Column:
    """Classify a row's candidates and return the accepted spans, sorted."""
    kinds = [detector.kind for detector in detectors.values()]
    detector_params = [
        {
            "order": kinds.index(detector.kind),
            "kind": detector.kind,
            "certain": detector.certain,
        }
        | (
            {"weights": model.weights.tolist(), "bias": model.bias}
            if (model := models.get(name))
            else {}
        )
        for name, detector in detectors.items()
    ]
    params_col = F.from_json(
        F.lit(json.dumps(detector_params)),
        "array<struct<order: int, kind: string, certain: boolean, "
        "weights: array<array<double>>, bias: double>>",
    )

    def classify(candidate: Column) -> Column:
        detector = params_col[candidate.detector]
        features = candidate.signs
        terms = F.zip_with(
            detector.weights, features, lambda weights, value: weights[value + 1]
        )
        log_odds = F.aggregate(terms, detector.bias, lambda total, term: total + term)
        is_certain = detector.certain & (features[_CHECK] >= 0)
        has_positive_vote = F.array_contains(F.slice(features, 1, len(LABELERS)), 1)
        span = F.struct(
            candidate.start.alias("start"),
            detector.order.alias("order"),
            candidate.end.alias("end"),
            detector.kind.alias("kind"),
            is_certain.alias("certain"),
        )
        return F.when(
            is_certain
            | has_positive_vote & (log_odds > math.log(threshold / (1 - threshold))),
            span,
        )

    return F.sort_array(F.array_compact(F.transform(candidates, classify)))
