"""Exact substring deduplication using a suffix order built by prefix-free parsing.

Suffixes with a common prefix of ``length`` bytes are adjacent in suffix order and share the same
first trigger string. The order is therefore built in shards, one per trigger, and no task ever
holds the whole corpus:

1. Parse texts into phrases. Only hashes are shuffled to find triggers that occur more than once.
2. Phrases that recur with the same following text match on every suffix. Mark them as duplicates
   and keep one representative, which makes highly repetitive text cheap to process.
3. For triggers that still have several distinct contexts, fetch the context bytes and combine the
   suffix arrays of their dictionary and parse to find byte-exact matches.

Boilerplate causes skew by giving one trigger many contexts, so oversized shards are split before
sorting. Suffixes that start at a similar distance from the trigger all cover a common byte range
around it, and can only match if those bytes are equal. Steps 2 and 3 are repeated for each
sub-shard, with narrower distance bands while it remains oversized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.expressions import merge_spans
from shiftledger.llm.prefix_free import PrefixFreeParser
from shiftledger.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    materialize_step,
    whole_text,
)
from shiftledger.operators.skew import build_lookup_table

# Maximum number of distinct contexts a shard can have and still be sorted without splitting.
SHARD_CONTEXTS = 500

# Number of sub-bands each split divides a distance band into.
_NUM_BANDS = 5

_SPAN_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start", "end", "length"]
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_CONTEXT_KEY = ["shard", "context"]


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    max_shard_contexts: int = SHARD_CONTEXTS,
    report_from: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are UTF-8. Occurrences may overlap or be in the same document, but never cross document
    boundaries; all occurrences are removed. The result has ``doc_id``, ``n_bytes``, the removed
    ``spans`` (maximal, half-open byte ranges) and the ``kept`` bytes, which may begin or end in the
    middle of a character. If ``report_from`` is set to a shorter length, the ``repeated`` column
    holds the duplicate spans for that length, computed from the same suffix order. These show what
    a stricter setting would remove.

    Null, empty and short texts lose no bytes, and long texts are parsed in full. Duplicate rows
    count as occurrences of each other, and each produces an output row. ``max_shard_contexts``
    affects performance only.
    """
    min_lengths = {"spans": length} | ({"repeated": report_from} if report_from else {})
    shortest, *longer = sorted(set(min_lengths.values()))
    parser = PrefixFreeParser(shortest, tuple(longer))
    texts = docs.select(
        "doc_id", *build_document_key(), whole_text().cast("binary").alias("text")
    )
    parsed = texts.drop("doc_id").mapInArrow(
        parser.parse, f"{_SPAN_SCHEMA}, lead long, shard long, context long"
    )
    parsed = materialize_step(parsed, "parse")
    duplicate_spans, unresolved = _resolve_duplicate_contexts(
        _filter_shared_shards(parsed.drop("length"))
    )
    span_dfs = [
        parsed.filter(F.isnotnull("length")).select(*_SPAN_COLUMNS),
        duplicate_spans,
    ]
    if not unresolved.isEmpty():
        runs = materialize_step(
            _with_context_text(texts, unresolved), "fetched-contexts"
        )
        span_dfs += _find_repeats_in_shards(runs, parser, max_shard_contexts)
    return _remove_spans(texts, reduce(DataFrame.union, span_dfs), min_lengths)


def _filter_shared_shards(runs: DataFrame) -> DataFrame:
    """Keep only the runs whose shard contains more than one run."""
    shared_shards = (
        runs.groupBy("shard").count().filter(F.col("count") > 1).select("shard")
    )
    return materialize_step(
        runs.join(materialize_step(shared_shards, "shared"), "shard", "left_semi"),
        "recurring",
    )


def _resolve_duplicate_contexts(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of runs with a duplicate context, and the runs that still need sorting.

    The latter has one run per context, along with the shard's ``size``, for shards that have
    several contexts of which at least one is unique.
    """
    contexts = runs.groupBy(*_CONTEXT_KEY).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*runs.drop(*_CONTEXT_KEY).columns)).alias("first"),
    )
    contexts = materialize_step(contexts, "contexts")
    shards = build_lookup_table(
        contexts, ["shard"], F.count("*").alias("size"), F.min("copies").alias("fewest")
    ).filter((F.col("size") > 1) & (F.col("fewest") == 1))
    unresolved = contexts.join(shards, "shard").select("first.*", "shard", "size")
    duplicates = runs.join(
        contexts.filter(F.col("copies") > 1), _CONTEXT_KEY, "left_semi"
    )
    spans = duplicates.withColumn("length", F.col("end") - F.col("start")).select(
        *_SPAN_COLUMNS
    )
    return spans, materialize_step(unresolved, "unsettled-contexts")


def _find_repeats_in_shards(
    runs: DataFrame, parser: PrefixFreeParser, max_shard_contexts: int
) -> list[DataFrame]:
    """Find repeated spans among runs with a ``text`` column, splitting oversized shards first."""
    is_oversized = F.col("size") > max_shard_contexts
    span_dfs = []
    sortable_dfs = []
    band_width = next(
        _NUM_BANDS**n
        for n in range(parser.length)
        if _NUM_BANDS**n > parser.longest_lead
    )
    lengths = F.explode(F.lit(list(parser.lengths)))
    oversized = runs.filter(is_oversized).select(
        "*", lengths.alias("length"), F.lit(0).alias("nearest")
    )
    while True:
        sortable_dfs.append(
            runs.filter(~is_oversized).select(
                *DOCUMENT_KEY_COLUMNS, "start", "lead", "shard", "text"
            )
        )
        if oversized.isEmpty():
            break
        band_width //= _NUM_BANDS
        duplicate_spans, runs = _resolve_duplicate_contexts(
            materialize_step(_split(oversized, band_width, parser), "split-shards")
        )
        span_dfs.append(duplicate_spans)
        oversized = runs.filter(is_oversized)

    # Deduplicate, because duplicate input rows fetch the same context more than once.
    shards = reduce(DataFrame.union, sortable_dfs).repartition("shard").distinct()
    matched_spans = shards.sortWithinPartitions("shard").mapInArrow(
        parser.repeats, _SPAN_SCHEMA
    )
    return [*span_dfs, materialize_step(matched_spans, "tied-suffixes")]


def _split(runs: DataFrame, band_width: int, parser: PrefixFreeParser) -> DataFrame:
    """Split each run into distance bands of ``band_width``, starting at ``nearest``, and reshard.

    At a width of one, the shard key covers the whole context, so nothing is left to sort.
    """
    lead, length, nearest, text = map(F.col, ("lead", "length", "nearest", "text"))
    band_starts = F.sequence(
        nearest, F.least(nearest + band_width * _NUM_BANDS - 1, lead), F.lit(band_width)
    )
    farthest = F.least(nearest + band_width - 1, F.lit(parser.longest_lead))
    offset = F.greatest(lead - farthest, F.lit(0))
    common_bytes = _slice_text(text, lead - nearest, length + nearest - farthest)
    context = _slice_text(text, offset, lead - nearest + length - offset)
    return (
        runs.withColumn("nearest", F.explode(band_starts))
        .filter(offset + length <= F.length(text))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            (F.col("start") + offset).alias("start"),
            (F.col("start") + offset + F.length(context)).alias("end"),
            (lead - offset).alias("lead"),
            "length",
            "nearest",
            context.alias("text"),
            F.xxhash64(length, nearest, common_bytes).alias("shard"),
            F.xxhash64(lead - offset, context).alias("context"),
        )
    )


def _join_texts(texts: DataFrame, per_document: DataFrame, how: str) -> DataFrame:
    """Join on the document key with a shuffle hash join, so texts are streamed and never sorted."""
    return texts.join(per_document.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, how)


def _slice_text(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def _with_context_text(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``text`` column to each run with the bytes its suffixes cover."""
    runs_by_document = build_lookup_table(
        runs,
        DOCUMENT_KEY_COLUMNS,
        F.collect_list(F.struct(*runs.drop(*DOCUMENT_KEY_COLUMNS).columns)).alias(
            "runs"
        ),
    )

    def with_context(run: Column) -> Column:
        return run.withField(
            "text", _slice_text(F.col("text"), run.start, run.end - run.start)
        )

    return _join_texts(texts, runs_by_document, "inner").select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.transform("runs", with_context))
    )


def _remove_spans(
    texts: DataFrame, repeated_spans: DataFrame, min_lengths: dict[str, int]
) -> DataFrame:
    """Merge spans into one column per ``min_lengths`` entry and remove ``spans`` from the text."""

    def collect_merged_spans(min_length: int) -> Column:
        return merge_spans(
            F.collect_set(
                F.when(F.col("length") >= min_length, F.struct("start", "end"))
            )
        )

    per_document = repeated_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *(collect_merged_spans(min_lengths[name]).alias(name) for name in min_lengths)
    )

    text, spans = F.col("text"), F.col("spans")
    kept_segments = F.zip_with(
        F.array_prepend(spans.end, 0),
        F.array_append(spans.start, F.length(text).cast("long")),
        lambda start, end: F.decode(
            _slice_text(text, start, end - start), "ISO-8859-1"
        ),
    )
    # array_join only accepts strings, and Latin-1 round-trips arbitrary bytes losslessly.
    kept_bytes = F.encode(F.array_join(kept_segments, ""), "ISO-8859-1")
    removed_spans, *report_columns = (
        F.coalesce(name, F.array()).alias(name) for name in min_lengths
    )
    return _join_texts(texts, materialize_step(per_document, "repeats"), "left").select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        removed_spans,
        F.when(F.size(spans) > 0, kept_bytes).otherwise(text).alias("kept"),
        *report_columns,
    )
