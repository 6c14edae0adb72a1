"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the text processed at once, since intermediate arrays are many times larger than the input.
SLICE_BYTES = 1 << 20


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``SLICE_BYTES`` or one oversized text."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive row slices, each totalling about ``SLICE_BYTES`` or one oversized row."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        consumed_bytes = cumulative_sizes[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(cumulative_sizes, consumed_bytes + SLICE_BYTES)),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_consecutive_runs(
    positions: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive positions within a group."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (np.diff(group_ids) != 0)
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def split_by_byte_class(
    data: np.ndarray, offsets: np.ndarray, class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the output of :func:`get_bytes_and_offsets` into runs of the same byte class.

    Returns the tokens with their start and end offsets. ``class_lookup`` maps each byte value to a
    class. Bytes of class 0 are dropped, and each byte of a negative class is its own token.
    """
    byte_classes = class_lookup[data]
    is_token_byte = byte_classes != 0
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = (byte_classes[1:] == byte_classes[:-1]) & (
        byte_classes[1:] > 0
    )
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_token_byte & ~is_continuation[:-1]).astype(np.int32)
    ends = np.flatnonzero(is_token_byte & ~is_continuation[1:]).astype(np.int32) + 1
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(ends - starts), data[is_token_byte])
    )
    return pa.LargeStringArray.from_buffers(len(starts), *buffers), starts, ends


def offsets_to_text_indices(starts: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each offset in ``starts``, which must be sorted."""
    text_indices = np.arange(len(text_offsets) - 1, dtype=np.int32)
    return np.repeat(text_indices, np.diff(np.searchsorted(starts, text_offsets)))
