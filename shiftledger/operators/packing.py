"""Pack ordered texts into numbered, size-limited parts, for groups of any size.

Each part greedily takes as many whole chunks as fit, so its start depends on all preceding chunks.
This sequential dependency is resolved in the same way as in a parallel prefix sum:

1. Range-partition and sort all rows. A large group spans many partitions.
2. The only state a partition needs from earlier ones is the remaining capacity of the open part.
   Using sizes alone, each partition computes its outgoing state for *every* incoming capacity.
3. Scan these small summaries per group to get each partition's actual starting state.
4. Pack the partitions in parallel, then merge only the parts that may cross a boundary.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shiftledger.operators.skew import broadcast_if_small, build_lookup_table
from shiftledger.sources.workspace import checkpoint_dataframe, materialize_as_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_UTF8_CHAR_BYTES = 4

_RANGE_KEY_SCHEMA = "stream long, range int"
_SUMMARY_SCHEMA = f"{_RANGE_KEY_SCHEMA}, bytes long, needs array<long>, opened array<long>, room array<long>"
_CARRYOVER_SCHEMA = f"{_RANGE_KEY_SCHEMA}, part_no long, room long"


def pack_texts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    max_bytes: int,
    ranges: int | None = None,
) -> DataFrame:
    """Concatenate each group's ``text`` values, in order, into parts of at most ``max_bytes``.

    ``order_cols`` must be unique within a group. A text of up to ``max_bytes`` in UTF-8 is one
    chunk. Longer texts are split greedily at character boundaries, and null or empty texts are
    skipped. The result has the group columns, ``part_no`` from 1 to ``parts``, the ``order_cols``
    of the part's ``first`` and ``last`` chunk as structs, and its ``text``. ``ranges`` sets the
    number of range partitions and does not affect the result.

    ``text`` may be an array. Its elements are packed individually but sorted and shuffled together.
    """
    if max_bytes < _MAX_UTF8_CHAR_BYTES:
        raise ValueError(
            f"a part needs {_MAX_UTF8_CHAR_BYTES} bytes to hold any one character"
        )
    is_array = isinstance(df.schema["text"].dataType, ArrayType)
    texts = F.filter(
        "text" if is_array else F.array("text"), lambda text: F.octet_length(text) > 0
    )
    keys = [*group_cols, *order_cols]
    # Sampling the range bounds takes an extra pass, so materialize to avoid recomputing the texts.
    materialized = materialize_as_parquet(
        df.select(*keys, texts.alias("texts")), "texts"
    )
    partitioned = materialized.repartitionByRange(*([ranges] if ranges else []), *keys)
    # The sampled range bounds are nondeterministic, so checkpoint the result.
    partitioned = checkpoint_dataframe(
        partitioned.sortWithinPartitions(*keys).select(
            F.struct(*group_cols).alias("group"),
            F.struct(*order_cols).alias("place"),
            "texts",
            F.xxhash64(F.to_json(F.struct(*group_cols))).alias("stream"),
            F.spark_partition_id().alias("range"),
        )
    ).filter(F.size("texts") > 0)

    sizes = partitioned.select(
        "stream",
        "range",
        F.transform("texts", F.octet_length).alias("sizes"),
        F.filter("texts", lambda text: F.octet_length(text) > max_bytes).alias(
            "long_texts"
        ),
    )
    carryovers = (
        sizes.mapInArrow(partial(_summarise_range, max_bytes), _SUMMARY_SCHEMA)
        .repartition("stream")
        .sortWithinPartitions("stream", "range")
        .mapInArrow(_compute_carryovers, _CARRYOVER_SCHEMA)
    )
    group_type, order_type = (
        partitioned.schema[name].dataType for name in ("group", "place")
    )
    fragment_schema = StructType.fromDDL(
        "part_no int, parts int, text string, is_whole boolean"
    )
    fragment_schema = (
        fragment_schema.add("group", group_type)
        .add("first", order_type)
        .add("last", order_type)
    )
    # There are at most two carryovers per partition. Broadcasting them preserves the row order.
    with_carryovers = partitioned.join(
        F.broadcast(carryovers), ["stream", "range"], "left"
    )
    return _merge_part_fragments(
        with_carryovers.mapInArrow(partial(_pack_range, max_bytes), fragment_schema)
    )


def _merge_part_fragments(fragments: DataFrame) -> DataFrame:
    """Merge parts that span batches, and fill in part counts for groups at batch boundaries.

    A batch has at most two such groups, so the counts can usually be broadcast to avoid a shuffle.
    """
    observation = Observation()
    fragments = materialize_as_parquet(
        fragments.observe(observation, F.expr("count_if(NOT is_whole) AS n")), "parts"
    )

    sorted_texts = F.sort_array(F.collect_list(F.struct("first", "text")))["text"]
    merged_parts = (
        fragments.filter("NOT is_whole")
        .groupBy("group", "part_no")
        .agg(
            F.max("parts"),
            F.min("first"),
            F.max("last"),
            F.array_join(sorted_texts, ""),
        )
    )
    columns = ["part_no", "parts", "first", "last", "text"]
    complete_parts = fragments.filter("is_whole").select("group", *columns)
    missing_counts = fragments.filter(F.isnull("parts"))
    part_counts = build_lookup_table(
        missing_counts, ["group"], F.max("part_no").alias("counted")
    )
    return (
        complete_parts.union(merged_parts)
        .join(broadcast_if_small(part_counts, observation.get["n"]), "group", "left")
        .withColumn("parts", F.coalesce("parts", "counted"))
        .select("group.*", *columns)
    )


def split_utf8_text(text: bytes, max_bytes: int) -> Iterator[bytes]:
    """Greedily split UTF-8 text at character boundaries into chunks of at most ``max_bytes``."""
    start = 0
    while start < len(text):
        end = start + max_bytes
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        yield text[start:end]
        start = end


def _summarise_range(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise a partition's first and last group, the only ones that can span partitions."""
    boundary_groups = []
    for batch in batches:
        group_bounds = _find_run_boundaries(batch["stream"].to_numpy())
        for start, stop in sorted({group_bounds[0], group_bounds[-1]}):
            group_id, partition_id = (
                batch[name][start].as_py() for name in ("stream", "range")
            )
            if not boundary_groups or boundary_groups[-1][0] != group_id:
                boundary_groups[1:] = [(group_id, partition_id, [])]
            boundary_groups[-1][2].append(batch[start:stop])
    for group_id, partition_id, slices in boundary_groups:
        sizes = []
        for *_, text_sizes, long_texts in _iter_tuples(slices):
            split_texts = (
                split_utf8_text(text.encode(), max_bytes) for text in long_texts
            )
            for size in text_sizes:
                sizes.extend(
                    map(len, next(split_texts)) if size > max_bytes else [size]
                )
        range_key = {
            "stream": [group_id],
            "range": pa.array([partition_id], pa.int32()),
        }
        outcomes = {
            name: [value]
            for name, value in _compute_packing_outcomes(sizes, max_bytes).items()
        }
        yield pa.record_batch(range_key | outcomes)


def _compute_packing_outcomes(
    sizes: Sequence[int], max_bytes: int
) -> dict[str, int | np.ndarray]:
    """Compute the result of packing the chunks for every possible capacity of the open part.

    If the capacity is below ``needs[i]`` but at least the previous threshold, ``opened[i]`` new
    parts are started and the last has ``room[i]`` bytes free. If all ``bytes`` fit, no new part is
    started.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    next_part_start = np.searchsorted(ends, starts + max_bytes, "right")

    # Vectorized over every chunk that could be the first to overflow, advance one part at a time.
    part_start = np.flatnonzero(starts <= max_bytes)
    thresholds = ends[part_start]
    new_parts = np.ones(len(part_start), np.int64)
    while (has_next := next_part_start[part_start] < len(ends)).any():
        part_start = np.where(has_next, next_part_start[part_start], part_start)
        new_parts += has_next
    capacity = max_bytes - (ends[-1] - starts[part_start])

    # Deduplicate consecutive outcomes. The part boundaries converge quickly, so few remain.
    is_run_end = np.append((np.diff(new_parts) != 0) | (np.diff(capacity) != 0), True)
    return {
        "bytes": ends[-1],
        "needs": thresholds[is_run_end],
        "opened": new_parts[is_run_end],
        "room": capacity[is_run_end],
    }


def _compute_carryovers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each group's open part number and remaining capacity at the start of each partition."""
    for group_id, summaries in groupby(_iter_tuples(batches), lambda row: row[0]):
        part_no = capacity = 0
        for (
            _,
            partition_id,
            total_bytes,
            thresholds,
            new_parts,
            capacities,
        ) in summaries:
            range_key = {
                "stream": [group_id],
                "range": pa.array([partition_id], pa.int32()),
            }
            yield pa.record_batch(
                range_key | {"part_no": [part_no], "room": [capacity]}
            )
            if total_bytes <= capacity:
                capacity -= total_bytes
            else:
                outcome_idx = np.searchsorted(thresholds, capacity, "right")
                part_no = part_no + new_parts[outcome_idx]
                capacity = capacities[outcome_idx]


def _pack_range(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of a partition into parts.

    A batch's first and last part may continue in another batch, so their ``is_whole`` is false.
    For the same reason, ``parts`` is null for its first and last group.
    """
    current_group, part_no, capacity = None, 0, 0
    for batch in batches:
        chunks, row_indices = _split_into_pieces(batch["texts"], max_bytes)
        offsets = [
            0,
            *np.cumsum(pc.binary_length(chunks).to_numpy(), dtype=np.int64).tolist(),
        ]
        group_bounds = _find_run_boundaries(batch["stream"].to_numpy()[row_indices])
        first_rows = batch.select(["stream", "part_no", "room"]).take(
            row_indices[[pos for pos, _ in group_bounds]]
        )
        part_numbers, part_counts, part_bounds = [], [], [0]
        for (pos, stop), (group_id, initial_part_no, initial_capacity) in zip(
            group_bounds, _iter_tuples([first_rows])
        ):
            if group_id != current_group:
                current_group = group_id
                part_no = initial_part_no or 0
                capacity = initial_capacity or 0
            is_interior_group = 0 < pos and stop < len(chunks)
            while pos < stop:
                if offsets[pos + 1] - offsets[pos] > capacity:
                    part_no, capacity = part_no + 1, max_bytes
                max_offset = offsets[pos] + capacity
                pos = bisect_right(offsets, max_offset, pos, stop + 1) - 1
                capacity = max_offset - offsets[pos]
                part_numbers.append(part_no)
                part_bounds.append(pos)
            part_counts += [part_no if is_interior_group else None] * (
                len(part_numbers) - len(part_counts)
            )
        part_bounds = np.array(part_bounds, np.int32)
        yield pa.record_batch(
            {
                "part_no": pa.array(part_numbers, pa.int32()),
                "parts": pa.array(part_counts, pa.int32()),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(part_bounds, chunks), ""
                ),
                "is_whole": [
                    0 < i < len(part_numbers) - 1 for i in range(len(part_numbers))
                ],
                "group": batch["group"].take(row_indices[part_bounds[:-1]]),
                "first": batch["place"].take(row_indices[part_bounds[:-1]]),
                "last": batch["place"].take(row_indices[part_bounds[1:] - 1]),
            }
        )


def _split_into_pieces(
    text_lists: pa.ListArray, max_bytes: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Split the texts into ordered chunks, and return them with each chunk's source row index."""
    texts = text_lists.flatten().cast(pa.string())
    row_indices = np.repeat(
        np.arange(len(text_lists)), text_lists.value_lengths().to_numpy()
    )
    arrays = []
    chunk_counts = np.ones(len(texts), np.int64)
    start = 0
    for i in np.flatnonzero(pc.binary_length(texts).to_numpy() > max_bytes).tolist():
        chunks = pa.array(
            split_utf8_text(texts[i].as_py().encode(), max_bytes), pa.string()
        )
        arrays += [texts[start:i], chunks]
        chunk_counts[i], start = len(chunks), i + 1
    return pa.concat_arrays([*arrays, texts[start:]]), np.repeat(
        row_indices, chunk_counts
    )


def _find_run_boundaries(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *change_indices.tolist(), len(values)]))


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
