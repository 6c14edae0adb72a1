"""Top-k maximum inner product search over the sparse vectors read by one task.

Vectors are sorted by L2 norm and grouped into buckets of similar norm. Each query uses its current
k-th best score as a threshold, and vectors are filtered in three stages of increasing cost:

* **Bucket pruning.** By Cauchy-Schwarz, no inner product exceeds the query's norm times the
  bucket's maximum norm. A query that prunes a bucket also prunes all lower-norm buckets.
* **Coordinate pruning.** Each bucket stores the maximum value per coordinate. Query coordinates
  that together contribute only a small fraction of the threshold are not scanned. Their
  contribution is bounded by those maxima, or by Cauchy-Schwarz on the residual norms. These are
  the frequent terms with long posting lists.
* **Rescoring.** The unscanned coordinates are looked up for the remaining candidates to compute
  exact integer scores.

Floating point is used only for pruning, with a safety margin, so potential ties are never pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shiftledger.llm.batches import lengths_to_offsets, concat_ranges

# A bucket ends where norms drop below this fraction of its maximum, subject to these size limits.
_LENGTH_RATIO = 0.9
_FEWEST_VECTORS = 2048
_MOST_VECTORS = 16_384

# Cap on the unscanned coordinates' share of the threshold. A higher value would weaken pruning.
_UNSCANNED_FRACTION = 0.25

_SAFETY_FACTOR = 1 + 1e-9


class Vectors(NamedTuple):
    """Sparse non-negative integer vectors in compressed sparse row (CSR) layout."""

    ids: np.ndarray
    bounds: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))

    def lengths(self) -> np.ndarray:
        """Return each vector's L2 norm, padded so that rounding never underestimates it."""
        squared_norms = np.bincount(
            self.owners(), self.values.astype(float) ** 2, len(self.ids)
        )
        return np.sqrt(squared_norms) * _SAFETY_FACTOR

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices, in that order."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return Vectors(
            self.ids[rows],
            lengths_to_offsets(sizes),
            self.coordinates[entries],
            self.values[entries],
        )


class TopK:
    """Tracks each query's ``top`` highest-scoring vectors, breaking ties by lowest id.

    ``searched`` counts the query-vector pairs in scanned buckets, and ``rescored`` counts those
    that passed pruning. Scores below a query's entry in ``min_scores`` (default 1) are excluded.
    """

    def __init__(self, queries: Vectors, top: int, min_scores: np.ndarray | int = 1):
        self._queries, self._top = queries, top
        self._lengths = queries.lengths()
        self._thresholds = np.full(len(queries.ids), min_scores, np.int64)
        self._best = [np.zeros((2, 0), np.int64)] * len(queries.ids)
        self.searched = self.rescored = 0

    def offer(self, vectors: Vectors) -> None:
        """Search another batch of vectors, reusing the thresholds from earlier batches."""
        norms = vectors.lengths()
        for rows in _bucket_by_norm(norms):
            active_queries = np.flatnonzero(
                self._lengths * norms[rows[0]] >= self._thresholds
            )
            if not len(active_queries):
                break
            bucket = _NormBucket(
                vectors.take(rows), norms[rows], self._queries.coordinates.max() + 1
            )
            for query in active_queries.tolist():
                entries = slice(*self._queries.bounds[query : query + 2])
                terms = self._queries.coordinates[entries]
                weights = self._queries.values[entries]
                self._keep(
                    query, bucket.survivors(terms, weights, self._thresholds[query])
                )
            self.searched += len(active_queries) * len(rows)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of query ids, vector ids and scores."""
        query_ids = np.repeat(
            self._queries.ids, [best.shape[1] for best in self._best] or 0
        )
        return query_ids, *np.hstack([np.zeros((2, 0), np.int64), *self._best])

    def _keep(self, query: int, candidates: np.ndarray) -> None:
        self.rescored += candidates.shape[1]
        qualifying = candidates[:, candidates[1] >= self._thresholds[query]]
        ids, scores = best = np.hstack([self._best[query], qualifying])
        self._best[query] = best = best[:, np.lexsort((ids, -scores))[: self._top]]
        if best.shape[1] == self._top:
            self._thresholds[query] = best[1, -1]


def _bucket_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket, in descending order of norm."""
    order = np.argsort(-norms)
    negated, start = -norms[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(negated, negated[start] * _LENGTH_RATIO, "right") - start
        )
        size = min(max(num_similar, _FEWEST_VECTORS), _MOST_VECTORS)
        yield order[start : start + size]
        start += size


class _NormBucket:
    """An inverted index over vectors of similar norm, built only if the bucket is searched."""

    def __init__(self, vectors: Vectors, norms: np.ndarray, num_dims: int):
        self._ids = vectors.ids
        self._lengths = norms
        self._size = len(vectors.ids)
        keys = vectors.coordinates.astype(np.int64) * self._size + vectors.owners()
        order = np.argsort(keys)
        self._cells = keys[order]
        self._values = vectors.values[order]
        self._rows = self._cells % self._size
        self._list_sizes = np.bincount(vectors.coordinates, minlength=num_dims)
        self._list_starts = lengths_to_offsets(self._list_sizes)
        self._greatest = np.zeros(len(self._list_sizes), np.int64)
        np.maximum.at(self._greatest, vectors.coordinates, vectors.values)

    def survivors(
        self, coordinates: np.ndarray, weights: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the ids and exact scores, as two rows, of vectors not pruned at ``threshold``."""
        upper_bounds = weights * self._greatest[coordinates]
        order = np.argsort(upper_bounds)
        cutoff = np.searchsorted(
            np.cumsum(upper_bounds[order]), _UNSCANNED_FRACTION * threshold
        )
        unscanned = order[:cutoff]
        scanned = order[cutoff:]

        sizes = self._list_sizes[coordinates[scanned]]
        entries = concat_ranges(self._list_starts[coordinates[scanned]], sizes)
        rows = self._rows[entries]
        values = self._values[entries]
        scores = np.zeros(self._size, np.int64)
        np.add.at(scores, rows, values * np.repeat(weights[scanned], sizes))
        candidates = np.flatnonzero(scores + upper_bounds[unscanned].sum() >= threshold)

        scanned_squares = np.bincount(rows, values.astype(float) ** 2, self._size)[
            candidates
        ]
        residual_bound = np.sqrt(
            self._lengths[candidates] ** 2 - scanned_squares
        ) * np.linalg.norm(weights[unscanned])
        candidates = candidates[
            (scores[candidates] + residual_bound) * _SAFETY_FACTOR >= threshold
        ]

        lookup_keys = (
            coordinates[unscanned, None].astype(np.int64) * self._size + candidates
        )
        positions = np.minimum(
            np.searchsorted(self._cells, lookup_keys), len(self._cells) - 1
        )
        unscanned_values = np.where(
            self._cells[positions] == lookup_keys, self._values[positions], 0
        )
        return np.stack(
            [
                self._ids[candidates],
                scores[candidates] + weights[unscanned] @ unscanned_values,
            ]
        )
