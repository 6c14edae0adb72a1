"""Streaming SHA-256 of texts stored as ordered chunks, which may be too large for a single value."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_ordered_chunks(
    chunks: DataFrame,
    key: str,
    order: str,
    texts: Sequence[str],
    sums: Sequence[str] = (),
    separator: str = "",
    is_whole: Column | None = None,
) -> DataFrame:
    """Per ``key``, total each ``sums`` column and hash each ``texts`` column concatenated in order.

    Digests are returned in hex. Hashing is sequential, so all chunks of a key stream through one
    task, which holds one batch in memory at a time. A chunk that ``is_whole`` marks as its key's
    only chunk is hashed before the shuffle.
    """
    is_whole = F.lit(False) if is_whole is None else is_whole
    digest_or_text = {
        text: F.when(is_whole, F.sha2(text, 256)).otherwise(F.col(text))
        for text in texts
    }
    prepared_df = chunks.withColumns(digest_or_text).select(
        key, *sums, *texts, is_whole.alias("_whole"), order
    )
    schema = prepared_df.select(key, *sums, *texts).schema.toNullable()
    sorted_df = (
        prepared_df.repartition(key).sortWithinPartitions(key, order).drop(order)
    )
    return sorted_df.mapInArrow(
        partial(_hash_sorted_batches, len(sums), separator.encode()), schema
    )


def _hash_sorted_batches(
    n_sums: int, separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def finalize_groups(groups: list[list]) -> pa.RecordBatch:
        rows = [
            [*group[: 1 + n_sums], *map(_to_hex_digest, group[1 + n_sums :])]
            for group in groups
        ]
        return pa.record_batch(list(zip(*rows)), schema=schema)

    groups = []
    for batch in batches:
        schema = batch.schema.remove(batch.num_columns - 1)
        for key, *values, is_whole in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            numbers, texts = values[:n_sums], values[n_sums:]
            if not groups or groups[-1][0] != key:
                hashes = (
                    texts
                    if is_whole
                    else (hashlib.sha256(text.encode()) for text in texts)
                )
                groups.append([key, *numbers, *hashes])
                continue
            group = groups[-1]
            group[1 : 1 + n_sums] = map(sum, zip(group[1:], numbers))
            for hasher, text in zip(group[1 + n_sums :], texts):
                hasher.update(separator + text.encode())
        if len(groups) > 1:
            yield finalize_groups(groups[:-1])
            groups = groups[-1:]
    if groups:
        yield finalize_groups(groups)


def _to_hex_digest(digest) -> str:
    return digest if isinstance(digest, str) else digest.hexdigest()
