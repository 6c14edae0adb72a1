"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

Triggers are content-defined text windows selected by a rolling hash. A phrase extends from the
start of one trigger to the end of the next. Phrase suffixes that end in their only trigger form a
prefix-free set, so corpus suffixes can be sorted by two keys: the dictionary rank of that phrase
suffix, and the parse suffix that starts at its trigger.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shiftledger.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    find_consecutive_runs,
    split_batches,
)
from shiftledger.llm.tables import DOCUMENT_KEY_COLUMNS


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for finding repeats of ``length`` bytes and of any additional ``longer`` lengths.

    A window is a trigger if its first or last n-gram has a strictly smaller rolling hash than all
    its other n-grams. Every span of ``length`` bytes therefore contains a complete trigger, unless
    its minimum n-gram occurs more than once.
    """

    length: int
    longer: tuple[int, ...] = ()

    def __post_init__(self):
        if self.length < 4:
            raise ValueError("repeats must be at least 4 bytes long")

    @property
    def lengths(self) -> tuple[int, ...]:
        """All repeat lengths to search for."""
        return self.length, *self.longer

    @property
    def gram(self) -> int:
        """The rolling hash n-gram size in bytes: the largest power of two <= ``length / 4``."""
        return 1 << ((self.length // 4).bit_length() - 1)

    @property
    def reach(self) -> int:
        """The distance in bytes between a trigger's first and last n-grams."""
        return (self.length - self.gram + 1) // 2

    @property
    def window(self) -> int:
        """The trigger length in bytes."""
        return self.reach + self.gram

    @property
    def longest_lead(self) -> int:
        """The maximum distance from the start of a repeat to its first trigger."""
        return self.length - self.window

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each trigger in the concatenated texts."""
        if len(data) < self.window:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes, width = data.astype(np.uint32), 1
        while width < self.gram:
            factor = np.uint32(pow(0x9E3779B1, width, 2**32))
            hashes = hashes[:-width] * factor + hashes[width:]
            width = 2 * width
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)

        rolling_min, width = hashes, 1
        while width < self.reach:
            step = min(width, self.reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = np.flatnonzero(
            (hashes[: -self.reach] < rolling_min[1:])
            | (hashes[self.reach :] < rolling_min[:-1])
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.window <= offsets[text_idx + 1]
        return positions[in_bounds], text_idx[in_bounds]

    def parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group the suffixes of at least ``length`` bytes into runs, one per phrase.

        A run's suffixes begin between ``start`` and its trigger, ``lead`` bytes later. ``end`` is
        the end offset needed to cover the longest repeat length, and ``context`` is the hash of the
        bytes from ``start`` to ``end``. ``shard`` is the hash of the trigger. A suffix with no
        trigger in range gets its own run and shard. Runs with a non-null ``length`` are already
        known to be repeats of that length.
        """
        for batch in split_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            text = data.tobytes()
            keys = batch.select(DOCUMENT_KEY_COLUMNS)

            positions, doc_idx = self.triggers(data, offsets)
            min_starts = np.maximum(
                np.concatenate([[0], positions + 1])[:-1], offsets[doc_idx]
            )
            starts = np.maximum(min_starts, positions - self.longest_lead)
            counts = (
                np.minimum(positions, offsets[doc_idx + 1] - self.length) - starts + 1
            )
            valid = counts > 0
            positions = positions[valid]
            doc_idx = doc_idx[valid]
            starts = starts[valid]
            counts = counts[valid]
            ends = np.minimum(positions + max(self.lengths), offsets[doc_idx + 1])
            yield _build_runs_batch(
                keys.take(doc_idx),
                start=starts - offsets[doc_idx],
                end=ends - offsets[doc_idx],
                length=pa.nulls(len(starts), pa.int64()),
                lead=positions - starts,
                shard=_hash_spans(text, positions, positions + self.window),
                context=_hash_spans(text, starts, ends),
            )
            if len(triggerless_starts := self._bare_suffixes(offsets, starts, counts)):
                for length in self.lengths:
                    yield from _iter_triggerless_runs(
                        text, offsets, keys, triggerless_starts, length
                    )

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``(start, end)`` spans covered by repeated substrings of each ``length``.

        The input runs must be sorted by shard and have their context bytes in ``text``.
        """
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            shards = buffer["shard"].to_numpy()
            if last_shard_start := int(np.searchsorted(shards, shards[-1])):
                yield from self._repeats_among(buffer[:last_shard_start])
                buffer = buffer[last_shard_start:]
        if buffer is not None:
            yield from self._repeats_among(buffer)

    def _bare_suffixes(
        self, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the starts of suffixes of at least ``length`` bytes not covered by any run."""
        short_suffix_starts = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        gap_ends = np.sort(np.concatenate([starts, short_suffix_starts]))
        gap_starts = np.sort(np.concatenate([offsets[:-1], starts + counts]))
        return concat_ranges(gap_starts, gap_ends - gap_starts)

    def _parse_suffix_array(
        self, data: np.ndarray, offsets: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context order by shard and parse, and the longest common prefix (LCP) array.

        Both are computed from each context's first trigger onward. Phrases are ranked in the sorted
        dictionary and parses are sorted as rows of ranks, so only the first mismatching phrases of
        adjacent contexts need a bytewise comparison.
        """
        positions, context_idx = self.triggers(data, offsets)
        is_last = np.diff(context_idx, append=-1) != 0
        ends = np.where(
            is_last, offsets[context_idx + 1], np.roll(positions, -1) + self.window
        )
        text = data.tobytes()
        phrases = [
            text[start:end] for start, end in zip(positions.tolist(), ends.tolist())
        ]
        ranks = pc.rank(
            pa.array(phrases, pa.large_binary()), tiebreaker="dense"
        ).to_numpy()

        first_phrase = np.searchsorted(context_idx, np.arange(len(offsets) - 1))
        depth = np.arange(len(positions)) - first_phrase[context_idx]
        parses = np.zeros((len(first_phrase), depth.max() + 1), np.int32)
        parses[context_idx, depth] = ranks
        order = np.lexsort((*parses.T[::-1], shards))

        n_equal = np.cumprod(parses[order[1:]] == parses[order[:-1]], axis=1).sum(
            axis=1
        )
        last_depth = depth[is_last]
        n_equal = np.minimum(
            n_equal, np.minimum(last_depth[order[1:]], last_depth[order[:-1]])
        )
        curr_idx = first_phrase[order[1:]] + n_equal
        prev_idx = first_phrase[order[:-1]] + n_equal
        phrase_lcp = [
            _common_prefix_length(phrases[i], phrases[j])
            for i, j in zip(curr_idx.tolist(), prev_idx.tolist())
        ]
        lcp = (
            positions[curr_idx]
            - positions[first_phrase[order[1:]]]
            + np.array(phrase_lcp, np.int64)
        )
        return order, np.concatenate([[0], lcp * (np.diff(shards[order]) == 0)])

    def _repeats_among(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Find repeats by combining phrase and parse ranks, one phrase suffix length at a time.

        Each iteration prepends a byte to the ranked phrase suffixes to rank the next longer ones.
        When sorted by (phrase suffix, parse suffix), suffixes with a common prefix of any given
        length are adjacent.
        """
        data, offsets = get_bytes_and_offsets(runs["text"])
        lead = runs["lead"].to_numpy()
        rows, lcp = self._parse_suffix_array(data, offsets, runs["shard"].to_numpy())
        parse_rank = np.arange(len(rows))
        phrase_rank = np.cumsum(lcp < self.window)

        repeat_masks = {
            length: np.zeros((len(rows), lead.max() + 1), bool)
            for length in self.lengths
        }
        for distance in range(lead.max() + 1):
            run_offset = lead[rows] - distance
            for length, mask in repeat_masks.items():
                tail_rank = np.cumsum(lcp < length - distance)[parse_rank]
                is_repeat = _pair_mask_to_element_mask(
                    (np.diff(phrase_rank) == 0) & (np.diff(tail_rank) == 0)
                )
                mask[rows[is_repeat], run_offset[is_repeat]] = True

            # Prune unique phrase suffixes, since they remain unique when extended.
            active = (run_offset > 0) & _pair_mask_to_element_mask(
                np.diff(phrase_rank) == 0
            )
            if not active.any():
                break
            rows, parse_rank = rows[active], parse_rank[active]
            prev_byte = data[offsets[rows] + run_offset[active] - 1]
            order = np.argsort(prev_byte, kind="stable")
            rows, parse_rank = rows[order], parse_rank[order]
            differs = (np.diff(prev_byte[order]) != 0) | (
                np.diff(phrase_rank[active][order]) != 0
            )
            phrase_rank = np.concatenate([[0], np.cumsum(differs)])

        starts = runs["start"].to_numpy()
        for length, mask in repeat_masks.items():
            rows, repeat_offsets = np.nonzero(mask)
            yield _build_covered_spans(
                runs.select(DOCUMENT_KEY_COLUMNS),
                rows,
                starts[rows] + repeat_offsets,
                length,
            )


def _build_covered_spans(
    keys: pa.RecordBatch, key_idx: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge repeats of ``length`` bytes with consecutive start positions into spans."""
    first, last = find_consecutive_runs(starts, key_idx)
    lengths = np.full(len(first), length)
    return _build_runs_batch(
        keys.take(key_idx[first]),
        start=starts[first],
        end=starts[last] + length,
        length=lengths,
    )


def _iter_triggerless_runs(
    text: bytes,
    offsets: np.ndarray,
    keys: pa.RecordBatch,
    starts: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield runs for suffixes with no trigger in range, such as those in periodic text."""
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[doc_idx + 1]
    starts = starts[in_bounds]
    doc_idx = doc_idx[in_bounds]
    hashes, first, inverse, counts = np.unique_all(
        _hash_spans(text, starts, starts + length)
    )
    starts = starts - offsets[doc_idx]
    yield _build_runs_batch(
        keys.take(doc_idx[first]),
        start=starts[first],
        end=starts[first] + length,
        length=pa.nulls(len(first), pa.int64()),
        lead=np.zeros_like(first),
        shard=hashes,
        context=hashes,
    )

    # Periodic text repeats within the batch, so emit merged spans to avoid shuffling a row per byte.
    is_duplicate = counts[inverse] > 1
    known_repeats = _build_covered_spans(
        keys, doc_idx[is_duplicate], starts[is_duplicate], length
    )
    for name in ("lead", "shard", "context"):
        known_repeats = known_repeats.append_column(
            name, pa.nulls(len(known_repeats), pa.int64())
        )
    yield known_repeats


def _build_runs_batch(keys: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: keys[name] for name in DOCUMENT_KEY_COLUMNS}, **columns}
    )


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = (
        text[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def _pair_mask_to_element_mask(pair_mask: np.ndarray) -> np.ndarray:
    """Convert a mask over adjacent pairs to a mask of the elements in any selected pair."""
    return np.append(pair_mask, False) | np.append(False, pair_mask)
