"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two guaranteed copies of every document. For
the remaining 0.3, each document gets an inclusion probability ``p`` and a uniform draw ``u``, and
is ranked by ``u / (1 - u)`` divided by ``p / (1 - p)``. The sample is a prefix of that ranking. Its
size is measured in words rather than documents, so each source is within half a document of its
target even when document lengths are skewed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    deduplicate_packed_rows,
    pack_rows,
    replicate_rows,
    whole_text,
)
from shiftledger.operators.skew import broadcast_if_small
from shiftledger.sources.workspace import checkpoint_dataframe, materialize_as_parquet

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_SOURCE_KEY = "~"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` document to include in the mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources default to zero,
    or a sequence assigned round-robin to the sources in code point order, nulls last. The word
    budget, ``share`` times the total word count, is split across sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources. ``priority``, from 0 to 1, raises a document's probability of getting an extra copy; by
    default it favours short documents, which duplicate less text.

    The result has ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``,
    ``inclusion`` (the probability of an extra copy), ``copies``, ``taken`` (in words) and the
    sampling ``rank``. Documents without words are never selected, and long ones are never
    truncated. Duplicate rows are sampled independently. Draws are hashes of the id, text and
    ``seed``, so results are deterministic regardless of partitioning.
    """
    return _sample_documents(docs, weights, share, max_copies, priority, seed).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        "rank",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, replicated as per ``plan_mix``.

    Rows with the same id, text and source are treated as one document, represented by the row whose
    remaining columns sort first as JSON.
    """
    join_keys = [*DOCUMENT_KEY_COLUMNS, "source_key"]
    copy_counts = (
        _sample_documents(docs, weights, share, max_copies, priority, seed)
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    unique_rows = deduplicate_packed_rows(pack_rows(docs, _source_key()), join_keys)
    return replicate_rows(
        unique_rows.join(copy_counts, join_keys), "copies", "copy"
    ).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, nulls last."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit(_NULL_SOURCE_KEY)).alias("source_key")


def _sample_documents(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    doc_sizes = _compute_document_sizes(docs, priority)
    word_count = F.col("size") * F.col("rows")
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum(word_count).alias("source_size"),
        F.ceil(F.sqrt(F.sum("rows"))).alias("cells"),
        F.try_divide(F.sum(word_count * F.col("priority")), F.sum(word_count)).alias(
            "mean_priority"
        ),
    )
    sources, num_sources = _add_source_weights(sources, weights)
    targets = broadcast_if_small(
        _add_source_targets(sources, share, max_copies), num_sources
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    # Centre priorities on the word-weighted mean so that the expected word count is unchanged.
    priority_delta = (F.col("priority") - F.col("mean_priority")) / 1000
    inclusion = F.when(
        F.col("size") > 0, fraction + F.least(fraction, 1 - fraction) * priority_delta
    ).otherwise(0.0)
    row_hash = F.xxhash64(
        F.lit(seed), *DOCUMENT_KEY_COLUMNS, "source_key", "priority", "occurrence"
    )
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    ranked = (
        replicate_rows(doc_sizes, "rows", "occurrence")
        .join(targets, "source_key")
        .withColumns(
            {"certain": F.floor(rate), "rest": fraction, "inclusion": inclusion}
        )
        .withColumn("rank", F.try_divide(_odds(uniform), _odds(F.col("inclusion"))))
    )
    cutoffs = broadcast_if_small(
        checkpoint_dataframe(_find_cutoff_ranks(ranked)), num_sources
    )
    extra_copy = F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)).cast(
        "long"
    )
    return ranked.join(cutoffs, "source_key", "left").withColumn(
        "copies", F.when(F.col("size") > 0, F.col("certain") + extra_copy).otherwise(0)
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _compute_document_sizes(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return each distinct document's ``size``, count of ``rows`` and priority scaled by 1,000."""
    raw_priority = F.lit(None) if priority is None else priority
    default_priority = 500 / (500 + F.col("size"))
    clamped = F.least(
        F.greatest(F.coalesce("priority", default_priority), F.lit(0.0)), F.lit(1.0)
    )
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _source_key(),
        *build_document_key(),
        F.regexp_count(whole_text(), F.lit(_WORD_PATTERN)).cast("long").alias("size"),
        raw_priority.cast("double").alias("priority"),
    ).withColumn("priority", F.round(clamped * 1000).cast("long"))
    return materialize_as_parquet(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> tuple[DataFrame, int]:
    """Return the sources with a ``weight`` column added, and the number of sources."""
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        keys = [_NULL_SOURCE_KEY if name is None else f"={name}" for name in weights]
        mapped_weight = F.map_from_arrays(F.lit(keys), F.lit(values))[
            F.col("source_key")
        ]
        sources = checkpoint_dataframe(
            sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(0.0)))
        )
        return sources, sources.count()

    # Number the sources within range partitions so that no single task has to hold all of them.
    partitioned = checkpoint_dataframe(
        sources.repartitionByRange("source_key").withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))
        ),
    ]
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("source_key")) - 1
    )
    weight_index = (F.lit(offsets)[F.col("range")] + local_index) % len(values)
    weighted = partitioned.withColumn(
        "weight", F.lit(values)[weight_index.cast("int")]
    ).drop("range")
    return weighted, sum(partition_sizes.values())


def _add_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The number of words per unit of weight is increased until the sources below their cap absorb
    the remaining budget.
    """
    weight = F.col("weight")
    cap = (F.col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = cap < weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find each source's ``last_rank``, the cutoff with a sampled word count closest to the target.

    The ranking of n documents is split into about sqrt(n) buckets (``cell``). Cumulative sums over
    the buckets locate the one containing the cutoff, so only that bucket needs to be sorted.
    """
    rank = F.col("rank")
    words = F.col("words")
    words_before = F.col("before")
    quantile = 1 - 1 / (1 + rank * _odds(F.col("rest")))
    bucketed = ranked.filter(rank.isNotNull()).select(
        "source_key",
        "rank",
        "size",
        F.floor(quantile * F.col("cells")).alias("cell"),
        (F.col("rest") * F.col("source_size")).alias("wanted"),
    )
    bucket_window = Window.partitionBy("source_key").orderBy("cell")
    cutoff_buckets = checkpoint_dataframe(
        bucketed.groupBy("source_key", "wanted", "cell")
        .agg(F.sum("size").alias("words"), F.max(rank).alias("rank"))
        .withColumn("before", F.sum(words).over(bucket_window) - words)
        .withColumn("rank_before", F.lag(rank).over(bucket_window))
        .filter(
            (words_before <= F.col("wanted")) & (F.col("wanted") < words_before + words)
        )
        .select(
            "source_key",
            "cell",
            "rank_before",
            (F.col("wanted") - words_before).alias("missing"),
        )
    )
    midpoint = (
        F.sum(words).over(Window.partitionBy("source_key").orderBy(rank)) - words / 2
    )
    return (
        bucketed.join(broadcast_if_small(cutoff_buckets), ["source_key", "cell"])
        .groupBy("source_key", "rank_before", "missing", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("drawn", F.when(midpoint <= F.col("missing"), rank))
        .groupBy("source_key")
        .agg(F.max(F.coalesce("drawn", "rank_before")).alias("last_rank"))
    )
