"""Shingling, MinHash signatures and exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges, split_batches

PARITY_BITS = 1024
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. Signatures have ``coordinates`` values.
    ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold; more
    similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 96
    miss_chance: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )
        if self.least_matches < 1:
            raise ValueError("too few coordinates for this threshold and miss chance")

    @property
    def least_matches(self) -> int:
        """Minimum number of matching signature coordinates for a pair to be a candidate."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = (
            tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        word_counts = np.bincount(text_indices, minlength=len(texts))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
        )

        # Zero-pad each text so that a short text still forms one complete shingle.
        offsets = lengths_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = vocab_hashes[
            words.indices.to_numpy()
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)

        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        for start, count in zip(offsets.tolist(), shingle_counts.tolist()):
            ordered = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )

    def signatures(self, shingle_sets: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each set's MinHash signature: its minimum under each fixed permutation."""
        multipliers = np.random.PCG64(0).random_raw(self.coordinates)[
            :, None
        ] | np.uint64(1)
        for shingles in shingle_sets:
            min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            yield min_hashes.view(np.int64)

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set's ``size``, ``digest``, ``signature`` and ``sketch``.

        The sketch holds one byte per signature coordinate, followed by the parity of the shingle
        count in each of 1,024 buckets. The Hamming distance between two sets' parity bits is a
        lower bound on the size of their symmetric difference. The bound is weak for larger sets,
        so they also get a finer bitmap with two to four buckets per shingle.
        """
        for batch in split_batches(batches):
            shingle_sets = list(self.shingle_sets(batch["text"]))
            signatures = list(self.signatures(shingle_sets))
            sketches = []
            for shingles, signature in zip(shingle_sets, signatures):
                sketch = (signature >> 8).astype(np.uint8).tobytes()
                sketch += _parities(shingles, PARITY_BITS)
                if len(shingles) > PARITY_BITS:
                    sketch += _parities(shingles, 2 << (len(shingles) - 1).bit_length())
                sketches.append(sketch)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.schema.names
                        if name != "text"
                    },
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": pa.array(signatures, pa.list_(pa.int64())),
                    "sketch": pa.array(sketches, pa.binary()),
                }
            )

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold.

        Rows must be sorted by ``tile`` and ``node``. Each has the node's ``text`` and its
        ``partners``, which must appear earlier in the same tile. Shingle sets are cached per tile,
        so each is built once regardless of how many of the tile's pairs it belongs to.
        """
        threshold = Fraction(str(self.threshold))
        current_tile = None
        shingles_by_node = {}
        for batch in split_batches(batches):
            edges = []
            columns = (batch[name].to_pylist() for name in ("tile", "node", "partners"))
            for tile, node, partners, shingles in zip(
                *columns, self.shingle_sets(batch["text"])
            ):
                if tile != current_tile:
                    current_tile, shingles_by_node = tile, {}
                shingles_by_node[node] = shingles
                for partner in partners:
                    overlap = len(
                        np.intersect1d(
                            shingles, shingles_by_node[partner], assume_unique=True
                        )
                    )
                    if overlap >= threshold * (
                        len(shingles) + len(shingles_by_node[partner]) - overlap
                    ):
                        edges.append((partner, node))
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )


def _parities(shingles: np.ndarray, num_buckets: int) -> bytes:
    counts = np.bincount(
        shingles.view(np.int64) & (num_buckets - 1), minlength=num_buckets
    )
    return np.packbits(counts & 1).tobytes()
