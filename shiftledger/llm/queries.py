"""Predefined corpus queries, each applying one operator to a full table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.chat_format import format_chats, decode_chats
from shiftledger.llm.chat_template import ChatTemplate, ChatVocabulary
from shiftledger.llm.decontamination import find_contamination
from shiftledger.llm.digests import hash_ordered_chunks
from shiftledger.llm.expressions import total_span_length
from shiftledger.llm.labels import is_held_out, get_training_labels
from shiftledger.llm.lexical_search import Bm25, search
from shiftledger.llm.minhash import MinHashConfig
from shiftledger.llm.mixing import plan_mix
from shiftledger.llm.near_duplicates import group_near_duplicates
from shiftledger.llm.pii import find_pii
from shiftledger.llm.quality import score_quality
from shiftledger.llm.repeated_spans import remove_repeated_spans
from shiftledger.llm.token_counts import count_tokens
from shiftledger.llm.toxicity import fit_toxicity_model, score_toxicity
from shiftledger.llm.url_filter import (
    SPAM_TERMS,
    UrlRule,
    label_pages_by_content,
    classify_urls,
    learn_bad_terms,
)
from shiftledger.sources.files import Folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table.

    A single small file often has only one row group, so it is repartitioned to use all cores.
    """
    docs = read_table(spark, folder, "documents")
    files = Folder(spark, folder)
    filename = "documents.parquet"
    if files.is_file(filename) and files.size(filename) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the content of its host's pages.

    Pages are flagged using the default spam terms plus terms learnt from documents labelled as
    toxic or low quality.
    """
    pages, docs, labels = (
        read_table(spark, folder, t) for t in ("pages", "documents", "labels")
    )
    bad_doc_labels = labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS label")
    terms = [*SPAM_TERMS, *learn_bad_terms(docs, bad_doc_labels)]
    return classify_urls(pages, label_pages_by_content(pages, terms), URL_RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark"), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a mix with source weights cycling 5, 2, 1."""
    plan = plan_mix(
        read_documents(spark, folder), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    minhash_config = MinHashConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_documents(spark, folder), minhash_config)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document, defaulting to the word tokenizer in TOKENIZER_DIR."""
    counts = count_tokens(
        read_documents(spark, folder), tokenizer_file or _get_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 400 bytes.

    ``n_repeated`` counts the bytes in repeats of at least 250 bytes (about 50 words), whether or
    not they were removed.
    """
    return remove_repeated_spans(
        read_documents(spark, folder), length=400, report_from=250
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_span_length(F.col("repeated")).alias("n_repeated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out fold."""
    labels = get_training_labels(read_table(spark, folder, "labels"), "quality")
    return _with_prediction(score_quality(read_documents(spark, folder), labels), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training without the held-out fold."""
    docs = read_documents(spark, folder)
    model = fit_toxicity_model(
        docs, get_training_labels(read_table(spark, folder, "labels"), "toxic")
    )
    return _with_prediction(score_toxicity(docs, model), 0.5)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents per benchmark item, ranked by BM25 with k1 = 2 and b = 0.5."""
    items = read_table(spark, folder, "benchmark")
    scoring = Bm25(k1_tenths=20, b_percent=50)
    return search(read_documents(spark, folder), items, top=50, scoring=scoring)


def chat_round_trip(
    turns_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Format conversations, decode the token IDs and loss mask, and return counts and digests.

    Compare the results with the source to verify that nothing was lost, added or wrongly masked.
    """
    template = ChatTemplate(learn_to_stop=False)
    vocabulary = ChatVocabulary(
        tokenizer_file or _get_tokenizer_path(CHAT_TOKENIZER), template
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    decoded_df = decode_chats(
        format_chats(turns_df, vocabulary), vocabulary
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "turns_sha256": F.array_join(lines, ""),
            "loss_chars": F.length("loss_text").cast("long"),
            "loss_sha256": F.col("loss_text"),
            "formatted_chars": F.length("formatted").cast("long"),
        }
    )
    hash_cols = ["turns_sha256", "loss_sha256"]
    sum_cols = ["n_turns", "loss_chars", "formatted_chars"]
    digests = hash_ordered_chunks(
        decoded_df,
        "conv_id",
        "first_turn",
        hash_cols,
        sum_cols,
        is_whole=F.col("is_whole"),
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer file, or set TOKENIZER_DIR to a folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scored_df.columns[2:],
    )
