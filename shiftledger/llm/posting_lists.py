"""Merge blocks of MinHash posting lists into candidate pairs within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.batches import lengths_to_offsets, get_bytes_and_offsets
from shiftledger.llm.minhash import PARITY_BITS, MinHashConfig

CANDIDATE_SCHEMA = (
    "component long, upward boolean, distance double, node long, other long, tile long"
)

# Approximate number of 64-bit words per batch when comparing fine-grained parity sketches.
_WORD_BATCH_SIZE = 1 << 18


def merge_tiles(
    resemblance: MinHashConfig, quota: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count MinHash collisions in each ``tile``'s ``blocks``, within one block or between two.

    For each component, yields up to ``quota`` nearest candidates with lower component ids and up to
    ``quota`` with higher ids. Pairs of a large and a small component are emitted only for the
    small one.
    """
    for batch in batches:
        blocks = batch["blocks"].flatten()
        tile_offsets = lengths_to_offsets(batch["blocks"].value_lengths())
        postings = _Postings(blocks.flatten(), resemblance)
        block_offsets = lengths_to_offsets(blocks.value_lengths().to_numpy()).tolist()
        tile_candidates = []
        for start, end in pairwise(tile_offsets):
            left = slice(block_offsets[start], block_offsets[start + 1])
            right = slice(block_offsets[end - 1], block_offsets[end])
            tile_candidates.append(
                postings.nearest(*postings.candidates(left, right), quota)
            )
        src, dst, distance = postings.nearest(
            *map(np.concatenate, zip(*tile_candidates)), quota
        )
        tile_indices = (
            np.searchsorted(np.take(block_offsets, tile_offsets), src, "right") - 1
        )
        yield pa.record_batch(
            {
                "component": postings.component[src],
                "upward": postings.component[src] < postings.component[dst],
                "distance": distance,
                "node": postings.node[src],
                "other": postings.node[dst],
                "tile": batch["tile"].take(tile_indices),
            }
        )


class _Postings:
    """The concatenated postings of all tiles in a batch."""

    def __init__(self, postings: pa.StructArray, resemblance: MinHashConfig):
        self.node, self.component, self._size, self._is_large = (
            postings.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "component", "size", "is_large")
        )
        sketches = postings.field("sketch")
        prefix_size = resemblance.coordinates + PARITY_BITS // 8
        prefixes = get_bytes_and_offsets(pc.binary_slice(sketches, 0, prefix_size))[
            0
        ].reshape(len(postings), -1)
        signatures, parities = np.split(prefixes, [resemblance.coordinates], axis=1)
        fine_bytes, offsets = get_bytes_and_offsets(
            pc.binary_replace_slice(sketches, 0, prefix_size, b"")
        )
        self._fine = fine_bytes.view(np.uint64)
        self._fine_bounds = offsets // 8
        self._fine_words = np.diff(self._fine_bounds)
        self._values = np.ascontiguousarray(signatures.T)
        self._parities = np.ascontiguousarray(parities).view(np.uint64)
        self._earlier = postings.field("earlier")
        self._least_matches = resemblance.least_matches
        # Symmetric difference of two shingle sets over their total size, at the Jaccard threshold.
        self._greatest_distance = (1 - resemblance.threshold) / (
            1 + resemblance.threshold
        ) + 1e-12

    def candidates(
        self, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source indices, destination indices and distances of candidate pairs."""
        collisions = self._values[:, left, None] == self._values[:, None, right]
        is_candidate = collisions.sum(axis=0, dtype=np.int16) >= self._least_matches
        is_candidate &= self.component[left, None] != self.component[right]
        if is_candidate.any():
            is_candidate &= ~self._met_earlier(left, right)
        a, b = np.nonzero(np.triu(is_candidate) if left == right else is_candidate)
        a, b = a + left.start, b + right.start

        hamming = np.bitwise_count(self._parities[a] ^ self._parities[b]).sum(
            1, dtype=np.int64
        )
        if (word_counts := np.minimum(self._fine_words[a], self._fine_words[b])).any():
            for width in np.unique(word_counts[word_counts > 0]):
                pairs = np.flatnonzero(word_counts == width)
                hamming[pairs] = self._finely_flipped(a[pairs], b[pairs], width)
        min_symmetric_diff = np.maximum(hamming, np.abs(self._size[a] - self._size[b]))
        distance = min_symmetric_diff / (self._size[a] + self._size[b])
        is_near = distance <= self._greatest_distance
        src = np.append(a[is_near], b[is_near])
        dst = np.append(b[is_near], a[is_near])
        should_emit = self._is_large[src] <= self._is_large[dst]
        return (
            src[should_emit],
            dst[should_emit],
            np.tile(distance[is_near], 2)[should_emit],
        )

    def nearest(
        self, src: np.ndarray, dst: np.ndarray, distance: np.ndarray, quota: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return up to ``quota`` nearest pairs per component and direction."""
        if len(src) <= quota:
            return src, dst, distance
        group_key = 2 * self.component[src] + (
            self.component[src] < self.component[dst]
        )
        order = np.lexsort((self.node[dst], self.node[src], distance, group_key))
        selected = order[
            np.arange(len(order)) - np.searchsorted(group_key[order], group_key[order])
            < quota
        ]
        return src[selected], dst[selected], distance[selected]

    def _finely_flipped(self, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        """Return each pair's Hamming distance over fine parities XOR-folded to ``width`` words."""
        rows, inverse = np.unique_inverse(np.stack([a, b]))
        sketches = (
            self._fine[slice(*self._fine_bounds[row : row + 2])] for row in rows
        )
        folded = np.stack(
            [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches]
        )
        chunks = np.array_split(inverse, len(a) * width // _WORD_BATCH_SIZE + 1, axis=1)
        return np.concatenate(
            [np.bitwise_count(folded[x] ^ folded[y]).sum(1) for x, y in chunks]
        )

    def _met_earlier(self, left: slice, right: slice) -> np.ndarray:
        """Return a mask of the pairs that share an earlier posting list and are handled there."""
        earlier_lists = self._earlier[left.start : right.stop]
        list_ids, column_indices = np.unique(
            earlier_lists.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(earlier_lists), len(list_ids)), np.float32)
        membership[
            np.repeat(
                np.arange(len(earlier_lists)), earlier_lists.value_lengths().to_numpy()
            ),
            column_indices,
        ] = 1
        return (
            membership[: left.stop - left.start]
            @ membership[right.start - left.start :].T
            > 0
        )
