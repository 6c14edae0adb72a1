"""Per-document token counts without fully tokenizing the corpus.

A tokenizer splits text into pre-tokens and then encodes each one independently. Pieces are
therefore counted once per distinct pre-token in the corpus, joined to each document's pre-token
frequencies, and summed. Document token ids are never materialized. To avoid skew from hot keys,
the most frequent pre-tokens are broadcast and only the long tail goes through a shuffle join.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import integer_divide
from shiftledger.llm.batches import lengths_to_offsets, split_batches
from shiftledger.llm.pre_tokens import (
    PreTokenSplitter,
    count_pieces,
    build_subword_tokenizer,
)
from shiftledger.llm.sentence_pieces import WordSplitter, count_word_pieces
from shiftledger.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    release_shuffles,
    whole_text,
)
from shiftledger.sources.workspace import materialize_as_parquet

# Limits on the number of broadcast pre-tokens and the size of each in bytes.
MAX_FREQUENT_PRE_TOKENS = 500_000
_MAX_FREQUENT_PRE_TOKEN_BYTES = 32

# A task aggregates and flushes its buffered per-batch counts once they exceed this many entries.
_MAX_COUNTER_ENTRIES = 1_000_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_frequent: int = MAX_FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` JSON file, and is read on
    the driver. No special tokens are inserted, and there is no padding or truncation. SentencePiece
    treats a special token's string as plain text, while ``tokenizers`` counts it as one token.
    Null and empty texts have zero tokens, and duplicate rows each get their own count.
    ``max_frequent`` limits the number of broadcast pre-tokens and affects performance only.
    """
    spark = docs.sparkSession
    splitter, model, count_fn = load_tokenizer(Path(tokenizer_file))
    add_piece_counts = partial(
        _with_piece_counts, spark.sparkContext.broadcast(model), count_fn
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *build_document_key(), whole_text().alias("text")
    )

    vocabulary = materialize_as_parquet(
        texts.select("text")
        .mapInArrow(partial(_count_pre_tokens, splitter), "pre_token string, uses long")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(add_piece_counts, "pre_token string, uses long, pieces long"),
        "pre-tokens",
    )
    release_shuffles(spark)
    frequent_piece_counts = spark.sparkContext.broadcast(
        _get_frequent_piece_counts(vocabulary, max_frequent)
    )
    doc_counts = materialize_as_parquet(
        texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
            partial(_sum_frequent_tokens, splitter, frequent_piece_counts),
            "doc_id long, key_id long, key_hash long, n_bytes long, tokens long, entries long, "
            "rare array<struct<pre_token: string, frequency: long>>",
        ),
        "pre-token-frequencies",
    )
    rare_sums = (
        doc_counts.select(*DOCUMENT_KEY_COLUMNS, F.inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"),
            F.count("*").alias("summed_entries"),
        )
    )
    # Duplicate rows share a key and were summed together, so divide by the number of copies.
    num_copies = integer_divide(
        F.col("summed_entries"), F.greatest("entries", F.lit(1))
    )
    rare_tokens = F.coalesce(integer_divide(F.col("rare_tokens"), num_copies), F.lit(0))
    return doc_counts.join(rare_sums, DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + rare_tokens).alias("n_tokens")
    )


def load_tokenizer(
    path: Path,
) -> tuple[PreTokenSplitter | WordSplitter, object, Callable]:
    """Load a tokenizer and return its splitter, model and piece-counting function.

    The model is the tokenizer library's own object. Broadcasts don't include class definitions, so
    executors without this package could not deserialize one of its classes.
    """
    if path.suffix == ".model":
        splitter = WordSplitter(path)
        return splitter, splitter.model, count_word_pieces
    config = json.loads(path.read_text(encoding="utf-8"))
    return PreTokenSplitter(config), build_subword_tokenizer(config), count_pieces


def _count_pre_tokens(
    splitter: PreTokenSplitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("pre_token")
            .aggregate([("uses", "sum")])
        )
        return totals.rename_columns(["pre_token", "uses"]).to_batches()

    partial_counts: list[pa.Table] = []
    for batch in split_batches(batches):
        pre_tokens, _, _ = splitter.split(batch["text"])
        counts = np.bincount(pre_tokens.indices.to_numpy())
        partial_counts.append(
            pa.table(
                {"pre_token": pre_tokens.dictionary.cast("string"), "uses": counts}
            )
        )
        if sum(map(len, partial_counts)) > _MAX_COUNTER_ENTRIES:
            yield from aggregate_counts()
            partial_counts.clear()
    if partial_counts:
        yield from aggregate_counts()


def _with_piece_counts(
    model: Broadcast, count: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_counts = count(model.value, batch["pre_token"].to_pylist())
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _get_frequent_piece_counts(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Return piece counts for up to ``limit`` short pre-tokens, chosen by frequency histogram."""
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES
    )
    binned = short_pre_tokens.withColumn("band", F.floor(8 * F.log2("uses")))
    selected_bins, remaining = [], limit
    for bin_id, count in sorted(binned.groupBy("band").count().collect(), reverse=True):
        remaining -= count
        if remaining >= 0:
            selected_bins.append(bin_id)
    selected = (
        binned.filter(F.col("band").isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(selected["pre_token"].to_pylist(), selected["pieces"].to_pylist()))


def _sum_frequent_tokens(
    splitter: PreTokenSplitter, known: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per document, sum the ``tokens`` of frequent pre-tokens and list frequencies of rare ones."""
    for batch in split_batches(batches):
        pre_tokens, text_indices, added_token_counts = splitter.split(batch["text"])
        vocabulary = pre_tokens.dictionary.cast("string")
        entries, frequency = np.unique(
            text_indices << 32 | pre_tokens.indices.to_numpy(), return_counts=True
        )
        text_indices, entries = np.divmod(entries, 2**32)
        vocabulary_piece_counts = map(
            known.value.get, vocabulary.to_pylist(), repeat(-1)
        )
        piece_counts = np.fromiter(vocabulary_piece_counts, np.int64)[entries]

        is_rare = piece_counts < 0
        token_counts = np.bincount(
            text_indices, frequency * piece_counts * ~is_rare, len(batch)
        ).astype(np.int64)
        rare_counts = np.bincount(text_indices[is_rare], minlength=len(batch))
        rare_entries = pa.StructArray.from_arrays(
            [vocabulary.take(entries[is_rare]), frequency[is_rare]],
            ["pre_token", "frequency"],
        )
        yield (
            batch.drop_columns("text")
            .append_column("tokens", pa.array(token_counts + added_token_counts))
            .append_column("entries", pa.array(rare_counts))
            .append_column(
                "rare",
                pa.ListArray.from_arrays(lengths_to_offsets(rare_counts), rare_entries),
            )
        )
