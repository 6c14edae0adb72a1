"""Encode conversations as token ids with a loss mask, applying the chat template at token level.

The template is never rendered to a string and then tokenised. Each text is escaped and encoded
separately, with reserved ids inserted in between. No token crosses a turn boundary, so the mask
depends only on segment lengths: their prefix sums give the segment offsets, and a prefix sum over
the mask deltas at those offsets gives the mask.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import integer_divide
from shiftledger.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_size,
)
from shiftledger.llm.chat_template import ChatVocabulary
from shiftledger.llm.tables import broadcast_with_code, whole_text
from shiftledger.operators.ordered import with_range_partitioned_sums

# A conversation is split into a new row at the first turn boundary past each multiple of this size.
MAX_ROW_BYTES = 1 << 20

_POSITION_SCHEMA = "conv_id long, first_turn long, is_whole boolean"
_POSITION_COLUMNS = ("conv_id", "first_turn", "is_whole")
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def format_chats(
    turns: DataFrame, vocabulary: ChatVocabulary, row_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Encode ``conv_id, turn, role, text`` rows as ``input_ids`` and ``loss_mask``.

    A conversation that fits in ``row_bytes`` produces one row with ``is_whole`` set. A longer one
    is split at turn boundaries into rows that are encoded in parallel and can be concatenated in
    ``first_turn`` order. Texts are never split or truncated.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and an empty text keeps its
    markers. Rows with a null id form one conversation. Other columns are ignored, and empty input
    produces no rows.
    """
    role = whole_text("role").alias("role")
    text = whole_text().alias("text")
    turn_bytes = F.octet_length("role").cast("long") + F.octet_length("text") + 1
    turns_with_offsets = with_range_partitioned_sums(
        turns.select(F.col("conv_id").cast("long"), "turn", role, text),
        ["conv_id"],
        ["turn", "role", "text"],
        {"place": F.lit(1), "end": turn_bytes},
    )
    chunks = turns_with_offsets.groupBy(
        "conv_id", integer_divide(F.col("end") - turn_bytes, row_bytes).alias("row")
    ).agg(
        F.min("place").alias("first_turn"),
        (F.max("end") < row_bytes).alias("is_whole"),
        F.sum(turn_bytes).alias("bytes"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
    )
    broadcast_vocab = broadcast_with_code(turns.sparkSession, vocabulary)
    schema = f"{_POSITION_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    return chunks.mapInArrow(partial(_encode_batches, broadcast_vocab), schema)


def decode_chats(chats: DataFrame, vocabulary: ChatVocabulary) -> DataFrame:
    """Decode each row of :func:`format_chats` using only its token ids and loss mask.

    ``turns`` holds the roles and texts, and ``loss_text`` all content included in the loss; both
    are unescaped. ``formatted`` is the full decoded row, including control strings.
    """
    broadcast_vocab = broadcast_with_code(chats.sparkSession, vocabulary)
    turns_field = "turns array<struct<role: string, text: string>>"
    schema = f"{_POSITION_SCHEMA}, {turns_field}, loss_text string, formatted string"
    encoded = chats.select(*_POSITION_COLUMNS, "input_ids", "loss_mask")
    return encoded.mapInArrow(partial(_decode_batches, broadcast_vocab), schema)


def _encode_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for row_slice in slice_by_size(input_batch["bytes"].to_numpy()):
            batch = input_batch[row_slice]
            segments_by_row = [
                list(
                    _iter_token_segments(
                        shared.value, row["turns"], begins=row["first_turn"] == 1
                    )
                )
                for row in batch.to_pylist()
            ]
            segment_ids, loss_flags = zip(
                *(segment for segments in segments_by_row for segment in segments)
            )
            segment_offsets = lengths_to_offsets(
                np.fromiter(map(len, segment_ids), np.int64)
            )
            mask_deltas = np.zeros(segment_offsets[-1] + 1, np.int8)
            np.add.at(
                mask_deltas,
                segment_offsets[:-1],
                np.diff(np.array([0, *loss_flags], np.int8)),
            )
            mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
            input_ids = np.concatenate(segment_ids, dtype=np.int32)

            row_offsets = segment_offsets[
                lengths_to_offsets(np.fromiter(map(len, segments_by_row), np.int64))
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _POSITION_COLUMNS},
                    "input_ids": pa.ListArray.from_arrays(row_offsets, input_ids),
                    "loss_mask": pa.ListArray.from_arrays(row_offsets, mask),
                }
            )


def _iter_token_segments(
    vocabulary: ChatVocabulary, turns: list[dict], begins: bool
) -> Iterator[tuple]:
    """Yield each segment's token ids and whether the segment is included in the loss."""
    template = vocabulary.template
    reserved = vocabulary.reserved
    if begins:
        yield [reserved[template.begin]], False
    for turn in turns:
        is_trained = turn["role"] in template.trained
        start_marker, end_marker = template.markers.get(
            turn["role"], template.other[1:]
        )
        if turn["role"] not in template.markers:
            yield [reserved[template.other[0]]], False
            yield from ((ids, False) for ids in vocabulary.encode(turn["role"]))
        yield [reserved[start_marker]], False
        yield from ((ids, is_trained) for ids in vocabulary.encode(turn["text"]))
        yield [reserved[end_marker]], is_trained and template.learn_to_stop


def _decode_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for row_slice in slice_by_size(
            pc.list_value_length(input_batch["input_ids"]).to_numpy()
        ):
            batch = input_batch[row_slice]
            turns, loss_text, formatted = zip(*_decode_rows(shared.value, batch))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _POSITION_COLUMNS},
                    "turns": pa.array(turns, _TURNS_ARROW_TYPE),
                    "loss_text": pa.array(loss_text, pa.string()),
                    "formatted": pa.array(formatted, pa.string()),
                }
            )


def _decode_rows(
    vocabulary: ChatVocabulary, batch: pa.RecordBatch
) -> Iterator[tuple[list, str, str]]:
    """Yield each row's turns, the text included in the loss, and the full decoded text."""
    template = vocabulary.template
    reserved = vocabulary.reserved
    role_by_marker_id = {
        reserved[start_marker]: role
        for role, (start_marker, _) in template.markers.items()
    }
    role_start_id, text_start_id = (reserved[control] for control in template.other[:2])

    ids = batch["input_ids"].flatten().to_numpy()
    is_reserved = vocabulary.is_reserved[ids]
    content_loss_mask = (
        batch["loss_mask"].flatten().to_numpy(zero_copy_only=False) & ~is_reserved
    )
    data, offsets = get_bytes_and_offsets(vocabulary.spellings.take(ids))
    text_bytes = data.tobytes()
    loss_bytes = data[np.repeat(content_loss_mask, np.diff(offsets))].tobytes()
    loss_offsets = lengths_to_offsets(np.diff(offsets) * content_loss_mask)
    control_positions = np.flatnonzero(is_reserved)

    for start, end in pairwise(
        lengths_to_offsets(batch["input_ids"].value_lengths().to_numpy())
    ):
        turns, custom_role = [], None
        lo, hi = np.searchsorted(control_positions, [start, end])
        for pos, next_pos in pairwise(control_positions[lo:hi]):
            text = template.unescape(
                text_bytes[offsets[pos + 1] : offsets[next_pos]].decode()
            )
            if ids[pos] == role_start_id:
                custom_role = text
            elif ids[pos] == text_start_id or ids[pos] in role_by_marker_id:
                turns.append((role_by_marker_id.get(ids[pos], custom_role), text))
        loss_text = template.unescape(
            loss_bytes[loss_offsets[start] : loss_offsets[end]].decode()
        )
        yield turns, loss_text, text_bytes[offsets[start] : offsets[end]].decode()
