"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on a bounded sample of labelled documents, with token labels derived from the
words and prefixes that distinguish the toxic documents. It is then applied to every token of every
text. Forward-backward gives each token's marginal probability of being in a toxic span. Consecutive
high-probability tokens form the toxic spans, and a logistic regression on summary statistics of the
marginals gives the document score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import (
    lengths_to_offsets,
    find_consecutive_runs,
    slice_texts,
)
from shiftledger.llm.crf import fit_crf, forward_backward
from shiftledger.llm.fitting import fit_logistic_regression, sigmoid
from shiftledger.llm.labels import average_labels_per_doc
from shiftledger.llm.minhash import MinHashConfig
from shiftledger.llm.tables import whole_text
from shiftledger.llm.toxic_tokens import TokenBatch, label_tokens, tokenize
from shiftledger.operators.skew import broadcast_if_small
from shiftledger.sources.workspace import materialize_as_parquet

# Per-class limits on the number of documents and bytes of text in the training sample.
MAX_SAMPLE_DOCUMENTS = 5_000
MAX_SAMPLE_BYTES = 8_000_000

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF, with the known values and their weights for each feature template."""

    values: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def chances(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's marginal probability of being in a toxic span."""
        emissions = np.full(len(tokens.words), self.bias)
        for feature, values, weights in zip(
            tokens.features(), self.values, self.weights
        ):
            indices = pc.index_in(feature, values).fill_null(-1).to_numpy()
            emissions += np.append(weights, 0.0)[indices]
        return forward_backward(
            emissions[tokens.word], self.coupling, tokens.linked
        ).inside


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that score documents from its marginals."""

    tagger: SpanTagger
    summary_weights: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the toxicity ``score`` and toxic ``spans`` of each text."""
        tokens = tokenize(texts)
        marginals = self.tagger.chances(tokens)
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        first, last = (
            toxic_indices[boundary]
            for boundary in find_consecutive_runs(
                toxic_indices, tokens.owner[toxic_indices]
            )
        )
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(tokens.owner[first], minlength=len(texts))
            ).astype(np.int32),
            pa.StructArray.from_arrays(
                [tokens.start[first], tokens.end[last]], ["start", "end"]
            ),
        )
        scores = sigmoid(_summarize_marginals(tokens, marginals) @ self.summary_weights)
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit on the full texts of documents with ``labels`` (doc_id, label), up to per-class limits.

    Sampling uses a hash of the id, so it is deterministic. Null labels and ids are ignored,
    multiple labels for one id are averaged, and near-duplicates count once. Unless both classes are
    present, no spans are tagged and every text gets the same score, which is below 0.5 unless all
    labelled documents are toxic.
    """
    texts, is_toxic, clean_weight = _sample_training_data(
        docs, labels, max_sample_documents, max_sample_bytes
    )
    tokens = tokenize(texts)
    pa.default_memory_pool().release_unused()
    tagger = _fit_tagger(tokens, is_toxic, clean_weight)
    del tokens
    pa.default_memory_pool().release_unused()

    # Add a synthetic empty, clean document so that an unlabelled corpus is not scored as toxic.
    batches = [*(texts[rows] for rows in slice_texts(texts)), pa.array([""])]
    summaries = np.vstack(
        [
            _summarize_marginals(batch, tagger.chances(batch))
            for batch in map(tokenize, batches)
        ]
    )
    sample_weights = np.append(np.where(is_toxic, 1.0, clean_weight), 0.5)
    weights = fit_logistic_regression(
        summaries, np.append(is_toxic, 0.0), sample_weights, penalty=0.1
    )
    return ToxicityModel(tagger, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` and toxic ``spans`` (half-open, in code points).

    Predictions depend only on the text. A null or empty text has no spans and scores the same as a
    text with no toxic content. Duplicate rows each produce an output row.
    """
    return docs.select("doc_id", _predict_toxicity(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[rows]) for rows in slice_texts(texts)]
        )

    return predict(whole_text())


def _summarize_marginals(tokens: TokenBatch, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, top two marginals, tanh of expected toxic tokens per 100.

    None of these grows with length alone, so many low-probability tokens do not inflate the score
    of a long text.
    """
    largest, second_largest = np.zeros((2, tokens.texts))
    np.maximum.at(largest, tokens.owner, marginals)
    max_indices = np.flatnonzero(marginals == largest[tokens.owner])
    without_max = marginals.copy()
    without_max[max_indices[np.diff(tokens.owner[max_indices], prepend=-1) != 0]] = 0
    np.maximum.at(second_largest, tokens.owner, without_max)

    lengths = np.maximum(np.bincount(tokens.owner, minlength=tokens.texts), 100)
    toxic_per_hundred = (
        100 * np.bincount(tokens.owner, marginals, tokens.texts) / lengths
    )
    return np.column_stack(
        [np.ones(tokens.texts), largest, second_largest, np.tanh(toxic_per_hundred)]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return sampled texts, their labels, and the clean-class weight that restores class odds."""
    binary_labels = materialize_as_parquet(
        average_labels_per_doc(labels).select(
            "doc_id",
            (F.col("label") >= 0.5).alias("toxic"),
            F.xxhash64("doc_id").alias("draw"),
        ),
        "toxicity-labels",
    )
    toxic_ids, clean_ids = (
        binary_labels.filter(F.col("toxic") == is_toxic)
        .orderBy("draw")
        .limit(max_documents)
        for is_toxic in (True, False)
    )
    candidates = materialize_as_parquet(
        docs.select("doc_id", whole_text().alias("text"))
        .join(
            broadcast_if_small(toxic_ids.unionByName(clean_ids), 2 * max_documents),
            "doc_id",
        )
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", F.octet_length("text")),
        "toxicity-sample",
    )
    remaining_bytes = {True: max_bytes, False: max_bytes}
    selected_hashes = []
    for id_hash, is_toxic, num_bytes in sorted(
        candidates.select("draw", "toxic", "bytes").collect()
    ):
        if num_bytes <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= num_bytes
            selected_hashes.append(id_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        candidates.join(broadcast_if_small(selected_df, len(selected_hashes)), "draw")
        .toArrow()
        .sort_by("draw")
    )
    texts, is_toxic = sample["text"].combine_chunks(), sample[
        "toxic"
    ].to_numpy().astype(bool)

    class_counts = dict(binary_labels.groupBy("toxic").count().collect())
    toxic_sampling_rate, clean_sampling_rate = (
        (np.count_nonzero(is_toxic == label) + 1) / (class_counts.get(label, 0) + 1)
        for label in (True, False)
    )
    keep_mask = _get_near_dedup_mask(texts, is_toxic)
    return (
        texts.filter(keep_mask),
        is_toxic[keep_mask],
        toxic_sampling_rate / clean_sampling_rate,
    )


def _get_near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts in the same class.

    Without deduplication, every word of a duplicated toxic text would become a cue.
    """
    minhash = MinHashConfig(coordinates=16)
    seen_hashes = set()
    keep_mask = []
    for rows in slice_texts(texts):
        signatures = minhash.signatures(minhash.shingle_sets(texts[rows]))
        for signature, is_toxic in zip(signatures, labels[rows].tolist()):
            hashes = set((signature ^ is_toxic).tolist())
            keep_mask.append(len(hashes & seen_hashes) < 0.4 * len(hashes))
            seen_hashes |= hashes
    return np.array(keep_mask, bool)


def _fit_tagger(
    tokens: TokenBatch, is_toxic: np.ndarray, clean_weight: float
) -> SpanTagger:
    noop_tagger = SpanTagger([], [], bias=-30.0, coupling=0.0)
    if not len(tokens.word):
        return noop_tagger
    templates = [feature.dictionary_encode() for feature in tokens.features()]
    offsets = lengths_to_offsets([len(template.dictionary) for template in templates])
    features = np.column_stack(
        [
            template.indices.to_numpy() + int(offset)
            for template, offset in zip(templates, offsets)
        ]
    )
    tags = label_tokens(tokens, features, is_toxic, clean_weight)
    if not tags.any():
        return noop_tagger

    # Only features of tagged tokens get a weight. Tokens that neither have such a feature nor are
    # adjacent to a token that does are interchangeable, so only their count is passed to the CRF.
    active_features = np.unique(features[tokens.word[tags]])
    feature_id_map = np.zeros(offsets[-1], np.int32)
    feature_id_map[active_features] = 1 + np.arange(len(active_features))
    features = feature_id_map[features]
    has_feature = np.pad(features.any(axis=1)[tokens.word], 1)
    train_indices = np.flatnonzero(
        has_feature[:-2] | has_feature[1:-1] | has_feature[2:]
    )
    linked = tokens.linked[train_indices] & (np.diff(train_indices, prepend=-2) == 1)
    weights, bias, coupling = fit_crf(
        features[tokens.word[train_indices]],
        tags[train_indices],
        linked,
        lone_outside=len(tags) - len(train_indices),
    )
    split_points = np.searchsorted(active_features, offsets[1:-1])
    values = [
        template.dictionary.take(feature_ids - offset)
        for template, feature_ids, offset in zip(
            templates, np.split(active_features, split_points), offsets
        )
    ]
    return SpanTagger(values, np.split(weights[1:], split_points), bias, coupling)
