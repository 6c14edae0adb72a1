"""Exact top-k lexical search as maximum inner product search (LEMP; Teflioudi et al., 2015).

A document's score for a query is the inner product of the query's term weights with the document's
*impacts*, its saturated term frequencies. Both are integers, so scores are exact.

Documents are never shuffled. Queries are broadcast in blocks of bounded size, and for each block:

1. A single pass reduces every text to its length and its counts of the block's terms.
2. Aggregating those vectors gives the corpus size and each term's document frequency.
3. A sample of the vectors is searched first. A query's k-th best score in the sample is its
   *floor*, a lower bound on its k-th best score over all vectors.
4. Each task searches its own partition with those floors as initial thresholds (see
   ``norm_buckets``). Pruning therefore starts at the first bucket, and the total output is a small
   multiple of k hits per query, regardless of the number of tasks.
5. The per-task results are merged in two stages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.batches import (
    lengths_to_offsets,
    split_by_byte_class,
    get_bytes_and_offsets,
    offsets_to_text_indices,
    split_batches,
)
from shiftledger.llm.expressions import ascii_lower
from shiftledger.llm.norm_buckets import TopK, Vectors
from shiftledger.llm.tables import broadcast_with_code, whole_text
from shiftledger.operators.ordered import with_range_partitioned_sums
from shiftledger.sources.workspace import materialize_as_parquet

# Limit on the total number of query terms in a block. A block may exceed it by at most one query.
MAX_TERMS_PER_BLOCK = 200_000

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_MASK = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.int8
)

# Approximate number of term counts that a task sorts at a time.
_TERM_COUNTS_PER_SHARD = 2_000_000

# Score floors are computed from a 1-in-_THINNING sample, provided that the sample is expected to
# contain at least _SAMPLED_PER_HIT vectors per requested hit.
_THINNING, _SAMPLED_PER_HIT = 16, 20

_REDUCERS_PER_QUERY = 64
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring. ``k1`` is given in tenths and ``b`` as a percentage."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 cannot be negative, and b lies from 0 to 100 per cent")

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), scaled by 1,000."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation factor, scaled by 1,000.

        The factor is the term frequency at which a term reaches half its maximum impact.
        """
        length_term = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        )
        return self.k1_tenths * (100 - self.b_percent + length_term.astype(np.int64))

    def impacts(self, term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by 1,000,000."""
        return 10**9 * term_freqs // (1000 * term_freqs + damping)


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    terms_per_block: int = MAX_TERMS_PER_BLOCK,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's ``top`` documents.

    Queries have an ``item_id`` of any type and a ``text``. Matching is case-insensitive for ASCII
    letters only, and query terms are deduplicated. Only positive scores are returned, and ties are
    broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms: such a query has no hits, and such a document is excluded
    from both the results and the corpus statistics. Texts are never truncated. Duplicate document
    rows are counted and returned separately. Query rows that share an id, including null, are
    merged into one query. Other columns are ignored, and an empty input yields no rows.
    ``terms_per_block`` affects performance only.
    """
    if top < 1:
        raise ValueError("ask for at least one document")
    terms = F.explode(
        F.regexp_extract_all(ascii_lower(whole_text()), F.lit(_TERM_PATTERN), 0)
    )
    query_terms = queries.select("item_id", terms.alias("term")).groupBy("item_id")
    query_terms = query_terms.agg(
        F.collect_set("term").alias("terms"), F.lit(0).alias("all")
    )
    query_terms = with_range_partitioned_sums(
        materialize_as_parquet(query_terms, "queries"),
        ["all"],
        ["item_id"],
        {"query": F.size("terms")},
    )
    query_terms = materialize_as_parquet(query_terms, "numbered-queries")

    # The cumulative term count serves as the query's key and also determines its block.
    block_id = F.floor(F.col("query") / terms_per_block)
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    block_hits = [
        _search_block(texts, query_terms.filter(block_id == index), top, scoring)
        for (index,) in query_terms.select(block_id).distinct().collect() or [(0,)]
    ]
    top_hits = _merge_top_hits(reduce(DataFrame.union, block_hits), top)
    return top_hits.join(query_terms, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _merge_top_hits(hits: DataFrame, top: int) -> DataFrame:
    """Merge the per-task hits into the overall ``top`` hits for each query.

    Duplicate documents can tie in every task, so the first stage is salted to avoid sending all of
    a query's hits to a single reducer.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_REDUCERS_PER_QUERY))
    return _rank_top_hits(_rank_top_hits(hits, top, salt), top)


def _rank_top_hits(hits: DataFrame, top: int, *partition_cols: Column) -> DataFrame:
    sort_order = F.desc("score"), F.asc_nulls_last("doc_id")
    window = Window.partitionBy("query", *partition_cols).orderBy(*sort_order)
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top
    )


def _search_block(
    texts: DataFrame, query_block: DataFrame, top: int, scoring: Bm25
) -> DataFrame:
    """Return each task's top ``(query, doc_id, score)`` hits for one block of queries."""
    broadcast = partial(broadcast_with_code, texts.sparkSession)
    query_table = query_block.select("query", "terms").toArrow()
    term_lists = query_table["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().cast(pa.large_string()).dictionary_encode()
    doc_vectors = materialize_as_parquet(
        texts.mapInArrow(
            partial(_count_terms, broadcast(encoded_terms.dictionary)),
            "doc_id long, length long, terms array<int>, counts array<int>",
        ),
        "term-counts",
    )
    corpus = doc_vectors.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    freq_table = (
        doc_vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(encoded_terms.dictionary), np.int64)
    doc_freqs[freq_table["term"].to_numpy()] = freq_table["count"].to_numpy()

    term_ids = encoded_terms.indices.to_numpy()
    weights = np.where(doc_freqs > 0, scoring.weights(doc_freqs, corpus[0]), 0)[
        term_ids
    ]
    queries = Vectors(
        query_table["query"].to_numpy(),
        term_lists.offsets.to_numpy(),
        term_ids,
        weights,
    )
    search_partition = partial(
        _search_partition, broadcast(queries), top, scoring, tuple(corpus)
    )

    def search_vectors(vectors: DataFrame, estimated_rows: float) -> DataFrame:
        kth_scores = {}
        if estimated_rows / _THINNING >= top * _SAMPLED_PER_HIT:
            sample = materialize_as_parquet(
                vectors.sample(1 / _THINNING, seed=int(estimated_rows)),
                "sampled-counts",
            )
            sample_hits = _merge_top_hits(
                search_vectors(sample, estimated_rows / _THINNING), top
            )
            kth_scores = dict(
                sample_hits.filter(F.col("rank") == top)
                .select("query", "score")
                .collect()
            )
        floors = np.array(
            [kth_scores.get(query_id, 1) for query_id in queries.ids.tolist()], np.int64
        )
        return vectors.mapInArrow(
            partial(search_partition, broadcast(floors)),
            "query long, doc_id long, score long",
        )

    return search_vectors(doc_vectors.filter(F.size("terms") > 0), corpus[0])


def _count_terms(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``length`` in terms, and its vocabulary ``terms`` with their ``counts``."""
    vocab_size = max(len(vocabulary.value), 1)
    for batch in split_batches(batches):
        data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(batch["text"]))
        words, word_starts, _ = split_by_byte_class(data, text_offsets, _TERM_BYTE_MASK)
        text_indices = offsets_to_text_indices(word_starts, text_offsets).astype(
            np.int64
        )
        term_ids = pc.index_in(words, vocabulary.value).fill_null(-1).to_numpy()
        keys, counts = np.unique(
            (text_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        offsets = lengths_to_offsets(
            np.bincount(keys // vocab_size, minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": np.bincount(text_indices, minlength=len(batch)),
                "terms": pa.ListArray.from_arrays(
                    offsets, (keys % vocab_size).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )


def _search_partition(
    queries: Broadcast,
    top: int,
    scoring: Bm25,
    corpus: tuple[int, int],
    floors: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits within one partition.

    Documents with a null id are ranked separately, because any sentinel could also be a real id.
    """
    collectors = {
        has_id: TopK(queries.value, top, floors.value) for has_id in (True, False)
    }
    for shard in _iter_shards(batches):
        for has_id, collector in collectors.items():
            if len(rows := shard.filter(pc.equal(shard["doc_id"].is_valid(), has_id))):
                collector.offer(_build_impact_vectors(rows, scoring, corpus))
    for has_id, collector in collectors.items():
        query_ids, doc_ids, scores = collector.results()
        doc_ids = doc_ids if has_id else pa.nulls(len(doc_ids), pa.int64())
        yield pa.record_batch({"query": query_ids, "doc_id": doc_ids, "score": scores})


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            num_entries := num_entries + len(batch["counts"].flatten())
        ) >= _TERM_COUNTS_PER_SHARD:
            yield pa.concat_batches(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_impact_vectors(
    batch: pa.RecordBatch, scoring: Bm25, corpus: tuple[int, int]
) -> Vectors:
    terms_per_doc = batch["terms"].value_lengths().to_numpy()
    damping = np.repeat(
        scoring.damping(batch["length"].to_numpy(), *corpus), terms_per_doc
    )
    impacts = scoring.impacts(
        batch["counts"].flatten().to_numpy().astype(np.int64), damping
    )
    doc_ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    return Vectors(
        doc_ids,
        lengths_to_offsets(terms_per_doc),
        batch["terms"].flatten().to_numpy(),
        impacts,
    )
