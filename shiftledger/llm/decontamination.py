"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum of every ``w`` consecutive k-gram hashes. The selection depends only
on those ``w + k - 1`` words, so two texts that share a run of that length share a fingerprint at
the same offset within it. Documents are joined to the benchmark on fingerprints; each candidate
match is expanded to its full window and verified exactly. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.expressions import (
    ascii_lower,
    let_bind,
    total_span_length,
    merge_spans,
)
from shiftledger.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    pack_rows,
    whole_text,
)
from shiftledger.operators.skew import broadcast_if_small, build_lookup_table
from shiftledger.sources.workspace import materialize_as_parquet

# Matches runs of digits, ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Find the spans of each document that match benchmark items ``(item_id, text)``.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter.
    Matching ignores ASCII case. ``gram`` is the winnowing k-gram size and affects only performance.
    The result has ``doc_id``, ``n_words``, ``n_hit`` (words inside a matched window), ``spans``
    (their half-open word ranges), ``item_ids`` (as sorted strings) and ``contaminated``.

    Null and empty texts have no words in either input. Duplicate item ids are listed once; an item
    with a null id still produces matches but is not listed. Duplicate documents each get a row.
    """
    windows = _build_benchmark_windows(benchmark, window)
    matches = _find_window_matches(docs, windows, gram)
    spans = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    matched_items = (
        build_lookup_table(matches, [*DOCUMENT_KEY_COLUMNS, "digest"])
        .join(build_lookup_table(windows, ["digest", "item_id"]), "digest")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.regexp_count(whole_text(), F.lit(_WORD_PATTERN)).cast("long")
    return (
        docs.select("doc_id", n_words.alias("n_words"), *build_document_key())
        .join(spans, DOCUMENT_KEY_COLUMNS, "left")
        .join(matched_items, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(total_span_length(F.col("spans")), F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated_keys = build_lookup_table(
        _find_window_matches(docs, _build_benchmark_windows(benchmark, window), gram),
        DOCUMENT_KEY_COLUMNS,
    )
    return (
        pack_rows(docs)
        .join(broadcast_if_small(contaminated_keys), DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def winnowed_positions(words: Column, guarantee: int, gram: int) -> Column:
    """Return the start positions of the selected k-grams, at least one in any ``guarantee`` words.

    The position is packed into the low bits of the hash, so ties go to the leftmost k-gram.
    """
    gram = min(gram, guarantee)
    width, position_bits = guarantee - gram + 1, 31

    def start_positions(length: int) -> Column:
        return F.sequence(F.lit(0), F.size(words) - length)

    def hash_with_position(i: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(words[i + j] for j in range(gram))), position_bits)
            + i
        )

    def sliding_min(hashes: Column) -> Column:
        if width == 1:
            return hashes
        return F.transform(
            start_positions(guarantee),
            lambda i: F.least(*(hashes[i + j] for j in range(width))),
        )

    min_hashes = F.array_distinct(
        let_bind(F.transform(start_positions(gram), hash_with_position), sliding_min)
    )
    positions = F.transform(
        min_hashes, lambda x: x.bitwiseAND(2**position_bits - 1).cast("int")
    )
    return F.when(F.size(words) >= guarantee, positions)


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(whole_text()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _digest(words: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(words, " "), 256)).alias("digest")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode benchmark items into sliding windows, each with its winnowing ``guarantee`` threshold.

    Short items need denser fingerprints. Thresholds are successive halvings of ``window``, so a few
    passes cover all item lengths.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    length = F.col("length")
    thresholds = [window >> shift for shift in range(window.bit_length())]
    windows = (
        benchmark.select(F.col("item_id").cast("string"), _tokenize_words())
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .filter(length > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .withColumn(
            "guarantee", F.coalesce(*(F.when(length >= n, n) for n in thresholds))
        )
        .select(
            "item_id",
            "length",
            "guarantee",
            _digest(F.slice("words", "first", "length")),
            F.slice("words", "first", "guarantee").alias("words"),
        )
    )
    return materialize_as_parquet(windows, "benchmark-windows")


def _compute_fingerprints(df: DataFrame, guarantees: list[int], gram: int) -> DataFrame:
    """Return one row per selected k-gram of ``words``, with its ``position`` and ``fingerprint``."""
    words = F.col("words")
    guarantee = F.col("guarantee")
    position_exprs = (
        F.when(guarantee == n, winnowed_positions(words, n, gram)) for n in guarantees
    )
    kgram = F.slice(words, F.col("position") + 1, F.least(guarantee, F.lit(gram)))
    # Use explode_outer: with explode, Catalyst infers a size filter that recomputes the positions.
    return (
        df.withColumn("positions", F.coalesce(*position_exprs))
        .withColumn("position", F.explode_outer("positions"))
        .filter(F.col("position").isNotNull())
        .withColumn("fingerprint", F.xxhash64(guarantee, kgram))
    )


def _find_window_matches(docs: DataFrame, windows: DataFrame, gram: int) -> DataFrame:
    """Return the document key, ``start``, ``end`` and ``digest`` of each benchmark window match."""
    n_windows, guarantees, max_length = windows.agg(
        F.count("*"), F.collect_set("guarantee"), F.max("length")
    ).first()
    guarantees = sorted(guarantees) or [1]
    max_length = max_length or 1
    benchmark_fingerprints = build_lookup_table(
        _compute_fingerprints(windows, guarantees, gram).withColumnRenamed(
            "position", "offset"
        ),
        ["fingerprint", "offset", "length"],
    )
    tokenized_docs = docs.select(*build_document_key(), _tokenize_words()).withColumn(
        "guarantee", F.explode(F.lit(guarantees))
    )
    # Attach the surrounding words to each fingerprint so that no join shuffles whole documents.
    position = F.col("position")
    start = F.col("start")
    context_start = F.greatest(position - max_length, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * max_length).alias("around")
    matches = (
        _compute_fingerprints(tokenized_docs, guarantees, gram)
        .select(*DOCUMENT_KEY_COLUMNS, "fingerprint", "position", context)
        .join(broadcast_if_small(benchmark_fingerprints, n_windows), "fingerprint")
        .withColumn("start", position - F.col("offset"))
        .filter(start >= 0)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            start.cast("long"),
            (start + F.col("length")).cast("long").alias("end"),
            _digest(
                F.slice(
                    "around", F.greatest(start - context_start, F.lit(0)) + 1, "length"
                )
            ),
        )
        .join(
            broadcast_if_small(build_lookup_table(windows, ["digest"]), n_windows),
            "digest",
            "left_semi",
        )
    )
    return materialize_as_parquet(matches, "benchmark-quotes")
