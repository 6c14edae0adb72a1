"""Suggest a log entry's activity by classifying its comments.

The model is naive Bayes, stored as two tables: one row per activity, and one per co-occurring word
and activity. Comments are scored by joining against them. Activities are free text, so the number
of classes is unbounded, and rare classes are not dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.text import normalize_text, normalize_comment, words
from shiftledger.operators.skew import (
    broadcast_if_small,
    build_lookup_table,
    repartition_across_cores,
)
from shiftledger.operators.timelog import log_entries, with_entry_row_numbers
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.workspace import materialize_as_parquet

_SMOOTHING = 0.01

# Absolute discounting: the first co-occurrence of a word and an activity carries almost no weight.
# Otherwise an activity that was mistyped once would outscore the correct one on its own comment.
_DISCOUNT = 0.99

# Log probabilities are summed as fixed-point integers, so results do not depend on row order.
_FIXED_POINT_SCALE = 2**30


def suggest_activities(time_log: DataFrame, suggest_from: date) -> DataFrame:
    """Predict an activity and confidence for unlabelled entries and those from ``suggest_from`` on.

    The remaining entries are the training set. Each word counts once per comment, so a pasted alarm
    dump cannot outweigh the sentence before it. A comment is assigned the most likely activity
    among those it shares a word with, falling back to the most frequent activity.
    """
    entries = log_entries(time_log)
    activity = normalize_text("description").alias("activity")
    comment_words = F.sort_array(words(normalize_comment("combined_comments"))).alias(
        "words"
    )
    is_training = (F.col("shift_date") < suggest_from) & activity.isNotNull()

    # Append a null word to each entry so that the same aggregation yields the class frequencies.
    word = F.explode(F.array_append(comment_words, F.lit(None).cast("string"))).alias(
        "word"
    )
    counts = (
        entries.filter(is_training)
        .select(activity, word)
        .groupBy("activity", "word")
        .count()
    )
    counts = materialize_as_parquet(counts, "activity-words")

    entry_key = [*SHIFT_KEY, "row_no"]
    scoring_df = (
        with_entry_row_numbers(entries)
        .filter(~is_training)
        .select(*entry_key, activity, comment_words)
    )
    scoring_df = materialize_as_parquet(
        scoring_df.withColumn("comment", F.md5(F.concat_ws(" ", "words"))), "comments"
    )
    predictions = _predict_activities(
        scoring_df.select("comment", "words").dropDuplicates(["comment"]), counts
    )
    fallback_activity, fallback_confidence = _get_most_common_activity(counts)
    return scoring_df.join(predictions, "comment", "left").select(
        *entry_key,
        "activity",
        F.coalesce("predicted", F.lit(fallback_activity)).alias("predicted"),
        F.coalesce("confidence", F.lit(fallback_confidence)).alias("confidence"),
    )


def _get_most_common_activity(counts: DataFrame) -> tuple[str | None, float]:
    top_activity = F.min_by("activity", F.struct(-F.col("count"), "activity"))
    share = F.coalesce(F.max("count") / F.sum("count"), F.lit(0.0))
    return tuple(counts.filter(F.isnull("word")).agg(top_activity, share).first())


def _scaled_log(value: Column) -> Column:
    return F.round(F.log(value) * _FIXED_POINT_SCALE).cast("long")


def _predict_activities(comments: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``predicted`` and ``confidence`` per distinct ``comment`` that has a known word."""
    count = F.col("count")
    is_word = F.isnotnull("word")
    num_pairs, vocab_size = counts.agg(F.count("*"), F.count_distinct("word")).first()
    word_total = F.sum(F.when(is_word, count)) - _DISCOUNT * F.count("word")
    activities = build_lookup_table(
        counts,
        ["activity"],
        _scaled_log(F.sum(F.when(~is_word, count))).alias("prior"),
        _scaled_log(_SMOOTHING / (word_total + _SMOOTHING * vocab_size)).alias(
            "if_unseen"
        ),
    )
    word_weights = counts.filter(is_word).select(
        "word",
        "activity",
        _scaled_log(1 + (count - _DISCOUNT) / _SMOOTHING).alias("if_seen"),
    )
    tokens = repartition_across_cores(comments, "comment").select(
        "comment", F.explode("words").alias("word")
    )
    word_weights = broadcast_if_small(word_weights, num_pairs)
    known_word_counts = (
        tokens.join(word_weights, "word", "left_semi").groupBy("comment").count()
    )
    scores = (
        tokens.join(word_weights, "word")
        .groupBy("comment", "activity")
        .agg(F.sum("if_seen").alias("if_seen"))
        .join(known_word_counts, "comment")
        .join(broadcast_if_small(activities, num_pairs), "activity")
        .selectExpr(
            "comment", "activity", "prior + count * if_unseen + if_seen AS score"
        )
    )
    top_scores = scores.groupBy("comment").agg(
        F.min_by("activity", F.struct(-F.col("score"), "activity")).alias("predicted"),
        F.max("score").alias("best"),
    )
    odds = F.round(
        F.exp((F.col("score") - F.col("best")) / _FIXED_POINT_SCALE)
        * _FIXED_POINT_SCALE
    ).cast("long")
    return (
        scores.join(top_scores, "comment")
        .groupBy("comment", "predicted")
        .agg((_FIXED_POINT_SCALE / F.sum(odds)).alias("confidence"))
    )
