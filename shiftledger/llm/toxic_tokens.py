"""Tokenization, features and weakly supervised token labels for the toxicity tagger."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.batches import (
    split_by_byte_class,
    get_bytes_and_offsets,
    offsets_to_text_indices,
)

# Prefix lengths used as features in addition to the whole word, so inflections share features.
_PREFIX_LENGTHS = (3, 4, 5, 6, 8)

# Minimum number of toxic documents and minimum precision for a feature to count as a toxicity cue.
_CUE_DOCUMENTS, _CUE_PRECISION = 3, 0.6


@dataclass(frozen=True)
class TokenBatch:
    """The alphanumeric tokens of a batch of texts, flattened into arrays."""

    # The lowercased vocabulary, and each token's index into it.
    words: pa.Array
    word: np.ndarray
    # Each token's text index and its span within that text, in code points.
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    texts: int

    @property
    def linked(self) -> np.ndarray:
        """Mask of tokens that belong to the same text as the previous token."""
        return np.diff(self.owner, prepend=-1) == 0

    def features(self) -> list[pa.Array]:
        """Return one array per feature template, with a value for each vocabulary word."""
        prefixes = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in _PREFIX_LENGTHS
        )
        return [self.words, *prefixes]


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split texts into tokens. The input must not contain nulls."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    data, text_offsets = get_bytes_and_offsets(normalized)
    is_word_byte = np.array(
        [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.int8
    )
    raw_tokens, start, end = split_by_byte_class(data, text_offsets, is_word_byte)
    raw_tokens = raw_tokens.dictionary_encode()
    lowercased = pc.utf8_lower(raw_tokens.dictionary).dictionary_encode()
    word_ids = lowercased.indices.to_numpy()[raw_tokens.indices.to_numpy()]

    text_indices = offsets_to_text_indices(start, text_offsets)
    continuation_positions = np.flatnonzero((data & 0xC0) == 0x80).astype(np.int32)
    text_starts = (
        text_offsets - np.searchsorted(continuation_positions, text_offsets)
    ).astype(np.int32)[text_indices]
    for offsets in (start, end):
        offsets -= (
            np.searchsorted(continuation_positions, offsets).astype(np.int32)
            + text_starts
        )
    return TokenBatch(
        lowercased.dictionary, word_ids, text_indices, start, end, len(texts)
    )


def label_tokens(
    tokens: TokenBatch, features: np.ndarray, is_toxic: np.ndarray, clean_weight: float
) -> np.ndarray:
    """Return a mask of the tokens in toxic texts that have a cue feature.

    A cue is a feature that occurs mostly in toxic texts, and significantly more often than chance
    after correcting for multiple comparisons. Each word counts once per text. ``features`` holds
    the feature ids of each vocabulary word, and ``clean_weight`` is the sample weight of each clean
    text.
    """
    num_features = int(features.max()) + 1
    text_word_keys = np.sort(
        tokens.owner.astype(np.int64) * len(features) + tokens.word
    )
    text_indices, word_ids = np.divmod(
        text_word_keys[np.diff(text_word_keys, prepend=-1) != 0], len(features)
    )
    in_toxic = is_toxic[text_indices]

    def count_by_feature(words: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(words, minlength=len(features))
        return np.bincount(
            features.ravel(), np.repeat(word_counts, features.shape[1]), num_features
        )

    toxic_counts = count_by_feature(word_ids[in_toxic])
    clean_counts = count_by_feature(word_ids[~in_toxic])
    base_rate = (in_toxic.sum() + 1) / (len(in_toxic) + 2)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    log_likelihood_ratio = toxic_counts * np.log(
        np.maximum(toxic_rate, 1e-12) / base_rate
    ) + clean_counts * np.log(np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate))
    num_tests = np.count_nonzero(toxic_counts + clean_counts >= _CUE_DOCUMENTS)
    is_cue = (log_likelihood_ratio > np.log(num_tests + 1)) & (toxic_rate > base_rate)
    is_cue &= toxic_counts >= _CUE_PRECISION * (
        toxic_counts + clean_weight * clean_counts
    )

    has_cue = in_toxic & is_cue[features].any(axis=1)[word_ids]
    doc_feature_ids = (
        np.unique(
            text_indices[has_cue, None] * num_features + features[word_ids[has_cue]]
        )
        % num_features
    )
    is_cue &= np.bincount(doc_feature_ids, minlength=num_features) >= _CUE_DOCUMENTS
    return is_toxic[tokens.owner] & is_cue[features].any(axis=1)[tokens.word]
