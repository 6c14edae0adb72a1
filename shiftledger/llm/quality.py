"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a dot product.
Each partition can therefore accumulate the normal equations for all its labelled rows, leaving only
one small linear system to solve on the driver. Leave-one-out scores are then computed in closed
form, and isotonic regression on these out-of-sample scores maps a raw score to a probability.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import split_batches
from shiftledger.llm.fitting import fit_isotonic_knots
from shiftledger.llm.labels import average_labels_per_doc
from shiftledger.llm.tables import whole_text
from shiftledger.sources.workspace import materialize_as_parquet

_SENTENCE_PUNCTUATION = b".,;:?"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION),
    bytes(range(128, 256)),
)

# Number of bins per unit of score used to aggregate leave-one-out scores before calibration.
_CALIBRATION_GRID_SIZE = 500


def compute_document_statistics(text: bytes) -> list[float]:
    """Compute length, character class and repetition features. All are 0 for empty text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    lengths = [len(words), len(text) / n_words, len(words) / n_lines]
    ratios = [
        *(
            (len(text) - len(text.translate(None, byte_class))) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]
    return [*map(math.log1p, lengths), *map(math.sqrt, ratios)]


_NUM_STATISTICS = len(compute_document_statistics(b""))


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` random features for the kernel ``exp(-|(x - y) / scale|^2 / 2)``."""
        samples = np.random.default_rng(seed).standard_normal((len(centre), count // 2))
        return cls(centre, samples / scale[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights on Fourier features, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(doc_id, statistics)`` batches to calibrated ``(doc_id, score)`` batches."""
        for batch in batches:
            raw_score = self.features(_to_matrix(batch["statistics"])) @ self.weights
            score = np.clip(np.interp(raw_score, self.knots, self.levels), 0, 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``statistics`` computed from its full text."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            statistics = [
                compute_document_statistics(text) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = docs.select(
        F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text")
    )
    return texts.mapInArrow(extract_features, "doc_id long, statistics array<double>")


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on all ``extract_document_features`` rows that match ``labels`` (doc_id, label)."""
    train_df = materialize_as_parquet(
        features_df.join(average_labels_per_doc(labels), "doc_id").select(
            "statistics", "label"
        ),
        "labelled",
    )
    feature_cols = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    base_rate, means, stddevs = train_df.agg(
        F.avg("label"),
        F.array(*map(F.avg, feature_cols)),
        F.array(*map(F.stddev_pop, feature_cols)),
    ).first()
    if base_rate is None:
        constant_features = FourierFeatures(
            np.zeros(_NUM_STATISTICS), np.zeros((_NUM_STATISTICS, 1))
        )
        return QualityModel(
            constant_features, np.zeros(2), np.zeros(1), np.full(1, 0.5)
        )

    # Standardised rows are about sqrt(2 * d) apart, so a bandwidth of sqrt(d) suits any corpus.
    scale = np.maximum(stddevs, 0.01) * math.sqrt(_NUM_STATISTICS)
    fourier = FourierFeatures.draw(np.array(means), scale, n_features, seed)
    equations = _build_normal_equations(train_df, fourier, base_rate)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = fourier(_to_matrix(batch["statistics"]))
            label = batch["label"].to_numpy()
            leverage = ((features @ inverse) * features).sum(axis=1)
            raw_score = (features @ weights - leverage * (label - base_rate)) / (
                1 - leverage
            )
            yield pa.record_batch({"raw": np.clip(raw_score, -2, 2), "label": label})

    binned_df = (
        train_df.mapInArrow(score_leave_one_out, "raw double, label double")
        .groupBy(F.floor(F.col("raw") * _CALIBRATION_GRID_SIZE).alias("step"))
        .agg(F.avg("raw"), F.avg("label"), F.count("*"))
        .drop("step")
    )
    return QualityModel(
        fourier, weights, *fit_isotonic_knots(*np.array(binned_df.collect()).T)
    )


def score_quality(
    docs: DataFrame, labels_or_model: DataFrame | QualityModel
) -> DataFrame:
    """Return each ``doc_id`` with a ``score``: the probability that its text is labelled 1.

    Accepts either training labels ``(doc_id, label)`` or a fitted model. The score depends only on
    the text. Null text is scored as empty, and duplicate rows are preserved. Null labels and IDs
    are excluded from training, and multiple labels for one ID are averaged. With no usable labels,
    every score is 0.5. If all labels belong to one class, every score equals that label.
    """
    features_df = extract_document_features(docs)
    model = labels_or_model
    if not isinstance(model, QualityModel):
        features_df = materialize_as_parquet(features_df, "statistics")
        model = fit_quality_model(features_df, labels_or_model)
    return features_df.mapInArrow(model.score, "doc_id long, score double")


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _build_normal_equations(
    train_df: DataFrame, fourier: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute ``[Z'Z | Z'y]`` from per-partition sums, reducing each matrix row in one task."""
    schema = "number long, sums array<double>"
    totals = (
        train_df.mapInArrow(
            partial(_compute_partition_sums, fourier, base_rate), schema
        )
        .repartition("number")
        .mapInArrow(_add_up, schema)
        .toArrow()
    )
    return _to_matrix(totals.sort_by("number")["sums"].combine_chunks())


def _compute_partition_sums(
    fourier: FourierFeatures, base_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        features = fourier(_to_matrix(batch["statistics"]))
        batch_sums = features.T @ np.column_stack(
            [features, batch["label"].to_numpy() - base_rate]
        )
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        yield pa.record_batch({"number": np.arange(len(sums)), "sums": list(sums)})


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row_idx, sums in zip(
            batch["number"].to_pylist(), _to_matrix(batch["sums"])
        ):
            totals[row_idx] = totals.get(row_idx, 0) + sums
    if totals:
        yield pa.record_batch({"number": list(totals), "sums": list(totals.values())})
